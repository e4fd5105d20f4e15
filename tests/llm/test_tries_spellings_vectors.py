"""The conversation trie, spelling variants and near duplicates of vectors, compared with plain computations."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicland.llm import conversation_trie, spelling, vector_copies

TURNS = "conv_id long, turn long, role string, text string, TURN_NOTE string"


def _trie(conversations):
    """The expected nodes from {conv_id: [(role, text), ...]}."""
    nodes, kids, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(c)
    kids.update(node[:-1] for node in nodes if node)
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not kids[node]
            saved[node[:depth]] += (len(members) - 1) * (len(node[-1][1].encode()) if node else 0)
    ends = lambda node, members: ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
    return {
        (min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), kids[n], leaves[n], saved[n], hashlib.sha256(ends(n, m).encode()).hexdigest())
        for n, m in nodes.items()
    }


def _nodes(spark, rows, silent=()):
    named = spark.createDataFrame([(c,) for c in {*silent, *(r[0] for r in rows)}], "conv_id long")
    return [tuple(r) for r in conversation_trie.build(spark.createDataFrame(rows, TURNS), named).collect()]


def test_trie_equals_brute_force_with_deep_chains_and_shared_openings(spark):
    # Chat turns made up for the test.
    draw = random.Random(4)
    conversations = {c: [("u", draw.choice("abé")) for _ in range(draw.randrange(1, 6))] for c in range(60)}
    conversations[60] = [("u", "deep")] * 70
    conversations[61] = [("u", "deep")] * 45 + [("v", "")]
    rows = [(c, t, role, text, None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    found = _nodes(spark, rows, silent=[99])
    assert set(found) == _trie({**conversations, 99: []}) and len(found) == len(set(found))


def test_trie_of_odd_rows(spark):
    # Chat turns made up for the test: nulls, ties, repeated turns and a turn without a conversation.
    rows = [(1, 1, None, "b", "x"), (1, None, "u", None, None), (2, 0, "", "b", None), (2, 0, "", "a", None), (2, 0, "", "a", None), (None, 0, "u", "lost", None)]
    assert set(_nodes(spark, rows)) == _trie({1: [("u", ""), ("", "b")], 2: [("", "a"), ("", "a"), ("", "b")]})
    assert _nodes(spark, []) == []


def test_a_conversation_over_several_parts_of_the_sorted_table_keeps_its_order(spark):
    turns = spark.range(50).select(F.lit(7).alias("conv_id"), ((F.col("id") * (1 << 30)).alias("place")))
    found = conversation_trie.positions(turns).select("place", "depth").collect()
    assert sorted((r.place, r.depth) for r in found) == [(k << 30, k + 1) for k in range(50)]


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _variants(counts):
    near, form = {w: [v for v in counts if v != w and _near(v, w)] for w in counts}, {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 10 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("task", [spelling.TASK, 200])  # one task for each length, then regions and blocks
def test_spelling_variants_equal_brute_force(spark, monkeypatch, task):
    monkeypatch.setattr(spelling, "TASK", task)
    draw = random.Random(8)
    counts = {"".join(draw.choice("abç") for _ in range(draw.randrange(7, 10))): draw.choice([2, 3, 30, 400]) for _ in range(500)}
    counts |= {"planets": 300, "planet": 900, "planetz": 30, "plametz": 2, "once": 1, "x" * 3000: 2, "x" * 3001: 20}
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long").withColumn("NOTE", F.lit(1))
    words = words.select("word", "note", F.explode(F.sequence(F.lit(1), "n")))
    found = [tuple(r) for r in spelling.variants(words).collect()]
    assert set(found) == _variants({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}) and len(found) == len(set(found))


def test_words_are_runs_of_letters(spark):
    texts = spark.createDataFrame([(1, "Été À-B, don't"), (2, None), (None, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words_of(texts).collect()] == [(1, w) for w in ("Été", "À", "b", "don", "t")]
    assert spelling.variants(spelling.words_of(texts.where("doc_id = 2"))).collect() == []


def _links(rows, least):
    """Rows of (vec_id, label, vector) with links, component and whether they are kept."""
    usable = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    size, group = [0] * len(rows), list(range(len(rows)))
    for (i, (_, a, x)), (j, (_, b, y)) in itertools.combinations(enumerate(rows), 2):
        if a is not None and a == b and usable(x) and usable(y) and len(x) == len(y):
            x, y = np.array(x) / np.abs(x).max(), np.array(y) / np.abs(y).max()
            if x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                size[i], size[j] = size[i] + 1, size[j] + 1
                group = [group[i] if g == group[j] else g for g in group]
    smallest = lambda i: min((r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None), default=None)
    return sorted([(r[0], size[i], smallest(i), r[0] == smallest(i)) for i, r in enumerate(rows)], key=str)


@pytest.mark.parametrize("task", [vector_copies.TASK, 16 * 20])  # whole labels, then regions and parts of them
def test_vector_links_equal_brute_force(spark, task):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 16))
    rows = [(k, int(k % 2), (centres[k % 6] + draw.normal(size=16) * draw.choice([0.03, 0.1, 0.2])).tolist()) for k in range(240)]
    rows += [(300, 1, rows[1][2]), (1, 1, rows[1][2]), (None, 1, rows[3][2]), (301, None, rows[1][2])]
    rows += [(302, 0, None), (303, 0, []), (304, 0, [0.0] * 16), (305, 0, [float("nan")] * 16), (306, 0, [None] * 16), (307, 0, [1.0]), (308, 0, [2.0])]
    rows += [(309, 0, [1e300] * 16), (310, 0, [1e-300] * 16), (311, 0, [float("inf")] * 16)]
    table = spark.createDataFrame([(*r, "n") for r in rows], "vec_id long, label int, embedding array<double>, VECTOR string")
    found = [tuple(r) for r in vector_copies.link(table, task=task).collect()]
    assert sorted(found, key=str) == _links(rows, 0.98)
    assert vector_copies.link(table.limit(0), task=task).collect() == []
