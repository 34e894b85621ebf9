"""Connected components of large graphs, and the ownership and signing networks built on them.

``connected_components`` implements the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014) with DataFrame aggregations and joins.  Every round shrinks the
graph towards one star per component centred on its smallest node, in
O(log^2 n) rounds.  Each round's edges are written as a Parquet table under
the session's shared checkpoint folder and read back, which cuts the
lineage (a lost executor recomputes only the current round) without
computing the round twice, as an RDD checkpoint of an uncached plan would.
Two folders are used in turn, so the disk holds at most two rounds.  No step
gathers a component, a node's neighbours or any pairs of them in one place: a
high-degree node is reduced by map-side ``min`` aggregation, and its edges are
joined in a way that adaptive execution can split (see ``join_per_key``).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.text import normalize_name
from loanmart.sources.tables import work_dir


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Join ``per_key``, an aggregate with one row per ``key``, to ``rows``.

    Adaptive execution splits a key that holds a large share of the rows only
    where both sides of the join come straight from a shuffle.  An aggregate
    by the join key does not, as it is already partitioned; under a computed
    copy of the key it is shuffled once more, which costs one row per key.
    """
    others = [c for c in per_key.columns if c != key]
    copy = per_key.select(F.greatest(key, key).alias("_key"), *others)
    return rows.join(copy, F.col(key) == F.col("_key")).drop("_key")


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as distinct (a, b) with a < b; self-loops dropped."""
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour (itself included).

    The output may repeat edges; the small-star step that always follows
    removes the repeats, which saves one shuffle per round.
    """
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    moved = join_per_key(both.where(F.col("v") > F.col("u")), smallest, "u")
    return moved.where(F.col("v") != F.col("m")).select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smaller = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    smallest = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = join_per_key(smaller, smallest, "u").select(F.col("v").alias("x"), F.col("m").alias("y")).unionByName(
        smallest.select(F.col("u").alias("x"), F.col("m").alias("y"))
    )
    return _canonical(moved, "x", "y")


def _signature(edges: DataFrame) -> tuple:
    """Edge count and an order-independent sum of edge hashes, in one aggregation."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; the component is its smallest node.

    Node ids are strings compared in code-point order.  The rounds stop when
    a round leaves the edge set unchanged (same count and hash sum).
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components")

    def store(df: DataFrame, round_no: int) -> DataFrame:
        folder = f"{root}/round-{round_no % 2}"
        df.write.mode("overwrite").parquet(folder)
        return spark.read.parquet(folder)

    current = store(_canonical(edges, src, dst), 0)
    signature = _signature(current)
    for round_no in count(1):
        current = store(_small_star(_large_star(current)), round_no)
        previous, signature = signature, _signature(current)
        if signature == previous:
            break
    # At convergence every component is a star around its smallest node.
    centres = current.select(F.col("a").alias("node"), F.col("a").alias("component"))
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return centres.unionByName(leaves).distinct()


def _components_with_counts(nodes: DataFrame, edges: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Label every node (isolated ones label themselves) and count nodes of each kind per component."""
    labels = connected_components(edges, "src", "dst")
    labelled = nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    counts = labelled.groupBy("component").agg(
        *[F.count_if(F.startswith(F.col("node"), F.lit(prefix))).alias(name) for name, prefix in kinds.items()]
    )
    return join_per_key(labelled, counts, "component")


def entity_signer_components(signers: DataFrame) -> DataFrame:
    """Networks of represented companies and trusts connected through the people who sign for them.

    Nodes are normalised entity names and normalised signer full names (two
    kinds, kept apart by a prefix that sorts entities first, so a
    component's smallest node is its smallest entity).  A signer row links its
    own name to its own entities; signer ids repeat with other content.
    """
    entity_of = signers.select(
        F.concat(F.lit("1|"), normalize_name(F.col("signer_full_name_normalized"))).alias("src"),
        F.explode("signing_on_behalf_of_array").alias("entity"),
    ).select("src", F.concat(F.lit("0|"), normalize_name(F.col("entity"))).alias("entity_node")).where(F.col("entity_node") != "0|")
    edges = entity_of.where(F.col("src") != "1|").select("src", F.col("entity_node").alias("dst"))
    nodes = entity_of.select(F.col("entity_node").alias("node")).unionByName(edges.select(F.col("src").alias("node"))).distinct()
    result = _components_with_counts(nodes, edges, {"num_entities": "0|", "num_signers": "1|"})
    return result.where(F.startswith(F.col("node"), F.lit("0|"))).select(
        F.substring("node", 3, 1 << 30).alias("entity"),
        F.substring("component", 3, 1 << 30).alias("component_id"),
        F.col("num_entities").cast("bigint"),
        F.col("num_signers").cast("bigint"),
    )


def borrower_property_components(borrowers: DataFrame, links: DataFrame) -> DataFrame:
    """Properties connected through borrowers who share mortgages on them.

    A borrower and a property are linked when some mortgage carries both.
    Instead of pairing every borrower of a mortgage with every property of
    it, each such mortgage links all its borrowers and properties to its
    smallest property id, which gives the same components with edges linear
    in the input (a mortgage with borrowers but no property, or the reverse,
    links nothing).
    """
    borrower_of = borrowers.select(
        "mortgage_id", F.concat(F.lit("1|"), normalize_name(F.col("borrower_name"))).alias("node")
    ).where(F.col("node") != "1|").distinct()
    property_of = links.where(F.col("property_address_id").isNotNull() & (F.col("property_address_id") != "")).select(
        "mortgage_id", F.concat(F.lit("0|"), F.col("property_address_id")).alias("node")
    ).distinct()
    anchors = property_of.groupBy("mortgage_id").agg(F.min("node").alias("anchor")).join(
        borrower_of.select("mortgage_id").distinct(), "mortgage_id", "left_semi"
    )
    edges = (
        borrower_of.unionByName(property_of)
        .join(anchors, "mortgage_id")
        .select(F.col("anchor").alias("src"), F.col("node").alias("dst"))
    )
    nodes = edges.select(F.col("dst").alias("node")).distinct()
    result = _components_with_counts(nodes, edges, {"num_properties": "0|", "num_borrowers": "1|"})
    return result.where(F.startswith(F.col("node"), F.lit("0|"))).select(
        F.substring("node", 3, 1 << 30).alias("property_address_id"),
        F.substring("component", 3, 1 << 30).alias("component_id"),
        F.col("num_properties").cast("bigint"),
        F.col("num_borrowers").cast("bigint"),
    )
