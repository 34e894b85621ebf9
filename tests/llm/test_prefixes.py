"""The prefix tree of conversations against a tree built turn by turn."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from loanmart.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(turns: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Rows of the tree for {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, said in turns.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
    rows = []
    for node, convs in members.items():
        under = [x for x in members if x[: len(node)] == node]
        children = [x for x in under if len(x) == len(node) + 1]
        leaves = [x for x in under if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in under)]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in under if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def tree(spark, rows) -> list[tuple]:
    found = prefixes.prefix_tree(prefixes.conversation_turns(spark.createDataFrame(rows, SCHEMA)))
    return sorted(tuple(r) for r in found.select(COLUMNS).collect())


def invented(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations with common openings, copies, and a few very long ones."""
    rnd = random.Random(seed)
    out = {}
    for conv in range(n):
        if out and rnd.random() < 0.3:
            out[conv * 7] = list(rnd.choice(list(out.values())))
        else:
            length = 60 if conv % 50 == 9 else rnd.randint(1, 6)
            out[conv * 7] = [(rnd.choice(["user", "assistant"]), rnd.choice(["", "a b", "c d  e", "f"])) for _ in range(length)]
    return out


def test_matches_a_tree_built_turn_by_turn(spark):
    said = invented(1, 300)
    rows = [(conv, t, role, text) for conv, turns in said.items() for t, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    assert tree(spark, rows) == plain_tree(said)


def test_many_rounds_give_the_same_tree(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "LAST_PATHS", 12)
    monkeypatch.setattr(prefixes, "ID_BLOCK", 100)
    said = invented(3, 200)
    rows = [(conv, t, role, text) for conv, turns in said.items() for t, (role, text) in enumerate(turns)]
    assert tree(spark, rows) == plain_tree(said)


def test_odd_conversations(spark):
    rows = [
        (1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (None, 0, "user", "nobody"),
        (2, 5, "user", "first"), (2, 9, "", ""), (3, 1, "userfirst", ""), (4, 1, "user", "x " * 500_000),
    ]
    said = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")], 3: [("userfirst", "")], 4: [("user", "x " * 500_000)]}
    assert tree(spark, rows) == plain_tree(said)
    assert tree(spark, []) == []


def test_conversations_without_turns_end_at_the_root(spark):
    some = prefixes.conversation_turns(spark.createDataFrame([(3, 0, "user", "a")], SCHEMA))
    none = some.selectExpr("2L AS conv_id", "slice(turns, 1, 0) AS turns")
    found = sorted(tuple(r) for r in prefixes.prefix_tree(some.unionByName(none)).select(COLUMNS).collect())
    assert found == plain_tree({2: [], 3: [("user", "a")]})


def test_subtree_sums_of_deep_and_wide_forests():
    rnd = np.random.default_rng(5)
    for shape in ("chain", "star", "random"):
        n = 400
        parent = np.array([-1, *({"chain": i - 1, "star": 0, "random": int(rnd.integers(-1, i))}[shape] for i in range(1, n))])
        # Number the nodes as a walk through the forest meets them.
        children = defaultdict(list)
        for i, p in enumerate(parent):
            children[p].append(i)
        order, stack = [], children[-1][::-1]
        while stack:
            order.append(stack.pop())
            stack += children[order[-1]][::-1]
        place = np.argsort(order)
        walked = np.array([place[parent[i]] if parent[i] >= 0 else -1 for i in order])
        size, values = np.ones(n, np.int64), rnd.integers(0, 9, (n, 2))
        want = values.copy()
        for i in range(n - 1, -1, -1):
            if walked[i] >= 0:
                size[walked[i]] += size[i]
                want[walked[i]] += want[i]
        assert (prefixes.subtree_sums(walked, size, values) == want).all()
