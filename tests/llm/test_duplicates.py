"""Similarity joins and neighbour search against brute force over small made-up rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from loanmart.llm.embeddings import similar_embeddings
from loanmart.llm.jaccard import similar_documents
from loanmart.llm.neighbours import nearest_embeddings


def reachable(ids, linked):
    """Smallest id that each row reaches by links."""
    label = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            if label[a] != least or label[b] != least:
                label[a] = label[b] = least
                changed = True
    return label


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for group in range(12):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(rng.choice([1, 3, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [rows[0], rows[0].upper(), "Two words.", "two, words", "two others", "", None, "... !!", None]
    rng.shuffle(rows)
    table = [(3 * k + 1, text, "x", k) for k, text in enumerate(rows)]
    found = {r.doc_id: r for r in similar_documents(spark.createDataFrame(table, "doc_id long, text string, node string, component long")).collect()}

    def shingles(text):
        said = re.findall(r"\w+", (text or "").lower())
        return {tuple(said[k : k + 5]) for k in range(max(1, len(said) - 4))} if said else set()

    sets = [shingles(text) for text in rows]
    linked = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    label = reachable([r[0] for r in table], linked)
    for k, (doc, *_) in enumerate(table):
        assert found[doc].n_links == sum(k in pair for pair in linked)
        assert found[doc].class_id == label[k]
        assert found[doc].kept == (label[k] == doc)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_without_an_id_keep_their_links(spark):
    texts = [" ".join(f"{letter}{k}" for k in range(100)) for letter in "ab"]
    rows = [(None, texts[0]), (7, texts[0]), (5, texts[0] + " more"), (None, texts[1]), (None, texts[1]), (None, texts[1] + " more")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.n_links == 2 for r in found)
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in found) == [(0, 0)] * 3 + [(0, 5), (5, 5), (7, 5)]
    assert sorted(r.class_id or 0 for r in found if r.kept) == [0, 5]


def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    rows = [centres[k % 40] + rng.normal(size=24) * rng.choice([0.02, 0.3, 2]) for k in range(400)]
    made = [(k, [float(x) for x in row], 0) for k, row in enumerate(rows)]
    made += [(500 + k, made[3][1], 0) for k in range(9)]  # equal vectors
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    return made, [(600 + k, row, None) for k, row in enumerate(odd)]


def test_similar_embeddings_equal_brute_force(spark):
    made, odd = vectors()
    found = {r.vec_id: r for r in similar_embeddings(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, component long")).collect()}
    rows = np.array([row[1] for row in made])
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    near = rows @ rows.T >= 0.9
    linked = [(a, b) for a, b in zip(*np.nonzero(near)) if a != b]
    label = reachable([row[0] for row in made], linked)
    for k, (vec, *_) in enumerate(made):
        assert (found[vec].n_links, found[vec].component_id) == (near[k].sum() - 1, label[k])
    for vec, *_ in odd:
        assert (found[vec].n_links, found[vec].component_id, found[vec].kept) == (0, vec, True)


def test_nearest_embeddings_against_brute_force(spark):
    made, odd = vectors()
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, shard long")
    found = nearest_embeddings(table, F.col("vec_id") % 10 == 0).collect()
    rows = np.array([row[1] for row in made])
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    ids = np.array([row[0] for row in made])
    hits = asked = 0
    for at in np.flatnonzero(ids % 10 == 0):
        scores = (rows @ rows[at]).round(12)
        scores[at] = -9
        best = ids[np.lexsort((ids, -scores))[:5]]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == ids[at])
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len(set(best) & {vec for _, vec in own})
        asked += 5
    assert hits >= 0.9 * asked
    assert nearest_embeddings(table.limit(0), F.lit(True)).count() == 0
    assert nearest_embeddings(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_repeated_ids_ties_and_widths_of_neighbours(spark):
    rng = np.random.default_rng(3)
    wide = {k: rng.normal(size=8) for k in range(40)} | {40 + k: np.ones(8) * 2.0**k for k in range(8)}
    narrow = {100 + k: rng.normal(size=3) for k in range(4)}
    rows = [(k, v.tolist()) for k, v in {**wide, **narrow}.items()]
    rows += rows[:3] + rows[40:44] + [(None, [1.0] * 8)]
    found = nearest_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect()
    for group in (wide, narrow):
        units = {k: v / np.linalg.norm(v) for k, v in group.items()}
        for query, own in units.items():
            scores = sorted((-round(float(own @ v), 9), k) for k, v in units.items() if k != query)[:5]
            mine = sorted((r.rank, r.vec_id, round(r.score, 9)) for r in found if r.query_id == query)
            assert mine == [(rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
