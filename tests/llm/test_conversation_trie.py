"""The conversation tree and subtree totals against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tillstar.llm import conversation_trie
from tillstar.llm.conversation_trie import conversation_tree, id_digests
from tillstar.llm.tree_contraction import subtree_totals

CONVERSATIONS = "conv_id long, turn int, role string, text string, node string"


def brute_force(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, said in turns.items():
        said = tuple(t[2:] for t in sorted(said))
        turns[conv] = said
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    return sorted((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path],
                   leaves[path], saved[path], hashlib.sha256(",".join(
                       str(c) for c in sorted(convs) if turns[c] == path).encode()).hexdigest())
                  for path, convs in members.items())


def test_tree_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE_CHARS", 20)
    random.seed(5)
    # Made-up chat turns: few words, so that conversations share beginnings.
    rows = [(conv, turn or None, random.choice(["user", None]), random.choice(["yes", "no and\tno", "", None]), "x")
            for conv in range(80) for turn in range(random.randint(1, 5))]
    rows += [(conv, turn, "user", "the same again", "x") for conv in range(90, 190) for turn in range(12)]
    rows += [(None, 1, "user", "of no conversation", "x"), (-7, 1, "user", "yes", "x")]
    got = conversation_tree(spark.createDataFrame(rows, CONVERSATIONS).repartition(6)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], CONVERSATIONS)).collect() == []


def test_totals_of_chains_stars_and_random_trees(spark):
    random.seed(1)
    parent = {0: None, **{i: i - 1 for i in range(1, 60)}, 100: None, **{i: 100 for i in range(101, 200)},
              300: None, **{i: random.randint(max(300, i - 4), i - 1) for i in range(301, 420)}}
    kids = Counter(parent.values())
    want = defaultdict(int)
    for node in parent:
        above = node
        while above is not None:
            want[above] += node * node
            above = parent[above]
    tree = spark.createDataFrame([(n, p, kids[n], n * n) for n, p in parent.items()],
                                 "node long, parent long, n_children long, size long")
    assert {r.node: r["size"] for r in subtree_totals(tree, ["size"]).collect()} == want


def test_circle_is_an_error(spark):
    tree = spark.createDataFrame([(1, 2, 1, 1), (2, 1, 1, 1)], "node long, parent long, n_children long, size long")
    with pytest.raises(ValueError, match="circle"):
        subtree_totals(tree, ["size"]).collect()


def test_digest_of_ids_spread_over_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE_CHARS", 50)
    members = spark.range(2000).selectExpr("id % 2 * id % 3 AS node", "id AS conv_id")
    got = {r.node: r.digest for r in id_digests(members.repartition(9)).collect()}
    ids = defaultdict(list)
    for i in range(2000):
        ids[i % 2 * i % 3].append(str(i))
    assert got == {n: hashlib.sha256(",".join(v).encode()).hexdigest() for n, v in ids.items()}
