"""Connected components against a union-find computed in Python."""

from __future__ import annotations


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import pytest

from loanmart.operators import graphs
from loanmart.plans import jobs
from tests.conftest import duck, sample_dir


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def spark_components(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r.node: r.component for r in graphs.connected_components(df).collect()}


def test_long_chain_and_star(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("hub", f"leaf{i:02d}") for i in range(30)]
    edges = chain[::-1] + star + [("x", "x"), ("y", "z")]
    assert spark_components(spark, edges) == union_find([e for e in edges if e[0] != e[1]])


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_random_graphs(spark, pairs):
    edges = [(f"v{a:02d}", f"v{b:02d}") for a, b in pairs if a != b]
    if edges:
        assert spark_components(spark, edges) == union_find(edges)


def _norm(s):
    import re

    return re.sub(r"\s+", " ", s.strip()).upper()


def test_borrower_property_components(spark, data_root):
    folder = sample_dir(data_root, "sf0.01")
    con = duck(folder)
    from loanmart.operators.enrichment import BORROWERS_SQL_CTE, PROPERTY_LINKS_SQL_CTE
    from loanmart.operators.staging import STAGED_TABLES_SQL

    borrowers = con.execute(STAGED_TABLES_SQL + BORROWERS_SQL_CTE + " SELECT mortgage_id, borrower_name FROM borrowers").fetchall()
    links = con.execute(
        STAGED_TABLES_SQL + PROPERTY_LINKS_SQL_CTE
        + " SELECT DISTINCT mortgage_id, property_address_id FROM property_links WHERE property_address_id <> ''"
    ).fetchall()
    by_mortgage = {}
    for m, name in borrowers:
        if _norm(name):
            by_mortgage.setdefault(m, set()).add("1|" + _norm(name))
    edges = [(b, "0|" + p) for m, p in links for b in by_mortgage.get(m, ())]
    expected = union_find(edges)
    props = {n for e in edges for n in e if n.startswith("0|")}
    sizes = {}
    for node, comp in expected.items():
        k = sizes.setdefault(comp, [0, 0])
        k[0 if node.startswith("0|") else 1] += 1
    want = {p[2:]: (expected[p][2:], *sizes[expected[p]]) for p in props}
    got = {r.property_address_id: (r.component_id, r.num_properties, r.num_borrowers)
           for r in jobs.borrower_property_components(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_entity_signer_components(spark, data_root, sample):
    folder = sample_dir(data_root, sample)
    con = duck(folder)
    from loanmart.operators.staging import STAGED_TABLES_SQL

    rows = con.execute(
        STAGED_TABLES_SQL + " SELECT unnest(signing_on_behalf_of_array), signer_full_name_normalized FROM stage_signers"
    ).fetchall()
    rows = [(entity, name) for entity, name in rows if entity is not None]
    entities = {"0|" + _norm(e) for e, _ in rows if _norm(e)}
    edges = [("1|" + _norm(s), "0|" + _norm(e)) for e, s in rows if s is not None and _norm(s) and _norm(e)]
    expected = union_find(edges)
    for e in entities:
        expected.setdefault(e, e)
    sizes = {}
    for node, comp in expected.items():
        k = sizes.setdefault(comp, [0, 0])
        k[0 if node.startswith("0|") else 1] += 1
    want = {e[2:]: (expected[e][2:], *sizes[expected[e]]) for e in entities}
    got = {r.entity: (r.component_id, r.num_entities, r.num_signers) for r in jobs.entity_signer_components(spark, folder).collect()}
    assert got == want


def test_edges_of_a_hub_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        # Half of the rows belong to one node.
        rows = spark.range(0, 200_000, 1, 8).select(
            F.when(F.col("id") % 2 == 0, F.lit("hub")).otherwise(F.col("id").cast("string")).alias("u"), F.col("id").alias("v")
        )
        joined = graphs.join_per_key(rows, rows.groupBy("u").agg(F.min("v").alias("m")), "u")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
