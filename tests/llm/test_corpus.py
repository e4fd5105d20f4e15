"""Corpus operators against brute-force versions on small rows made up here."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from topicland.llm import (
    decontaminate,
    licenses,
    line_dedup,
    mixing,
    near_copies,
    nearest,
    quality,
    secret_scan,
    token_counts,
    toxicity,
)
from topicland.llm.storage import DROP_SHUFFLES, spread_join, staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"
ODD = [None, "", " \n\t ", "word", "one two three four", "É é ß 　 x", "a" * 70_000, "same words here\n" * 400]


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    rows = [(k, t, None, (None, "b", "a", "Z")[k % 4], None if t is None else len(t), "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place] = "edited"
    return " ".join(words)


def near_copy_groups(texts):
    """Number of shingles and smallest linked document of each text, from all pairs."""
    sets = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group, moved = {k: k for k in sets}, True
    while moved:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        moved = before != group
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_near_copies_equal_brute_force(spark):
    base = [prose(k, 80) for k in range(6)]
    texts = [*ODD, *base, *base[:2], *[edited(b, k) for b in base[:4] for k in (0, 79, 40)], *[edited(base[0], 5, 60)] * 2, "word", base[5] + " " + base[4]]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link(documents(spark, texts)).collect()}
    assert found == near_copy_groups(texts)


@pytest.mark.parametrize("block", [near_copies.BLOCK, 3])
def test_near_copies_that_drift_apart_are_linked_in_any_split(spark, monkeypatch, block):
    """Each text is an edit of an earlier one, so that links are few and most pairs of a family just miss the limit."""
    monkeypatch.setattr(near_copies, "BLOCK", block)
    draw, texts = random.Random(5), []
    for family in range(3):
        own = [prose(family, 150)]
        for _ in range(40):
            own.append(edited(draw.choice(own[-6:]), *draw.sample(range(150), draw.randint(1, 4))))
        texts += own
    draw.shuffle(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link(documents(spark, texts)).collect()}
    assert found == near_copy_groups(texts)


def test_outlines_keep_every_link_and_refute_sets_that_differ(spark):
    draw, sets, pairs = random.Random(3), [], []
    for size in (1, 7, 60, 511, 513, 3000):  # outlines double in length between 511 and 513, also within a pair
        for other, common in ((size, 1), (size + 3, 0.95), (size, 0.5)):
            a = {draw.getrandbits(58) for _ in range(size)}
            b = {*draw.sample(sorted(a), int(common * size)), *(draw.getrandbits(58) for _ in range(other - int(common * size)))}
            pairs.append((len(sets), len(sets) + 1, len(a & b) / len(a | b)))
            sets += [np.array(sorted(x), np.uint64) for x in (a, b)]
    rows = [(k, near_copies._outline(x).tolist(), x.view(np.int64).tolist()) for k, x in enumerate(sets)]
    rows = spark.createDataFrame(rows, "set_id long, outline array<long>, shingles array<long>")
    asked = spark.createDataFrame([p[:2] for p in pairs], "a long, b long")
    left = {tuple(r) for r in near_copies._alike(asked, rows, 80).collect()}
    assert {(a, b) for a, b, alike in pairs if alike >= 0.8} <= left
    assert not left & {(a, b) for a, b, alike in pairs if alike < 0.4 and len(sets[a]) > 50}
    assert all(8 * len(near_copies._outline(x)) <= len(x) for x in sets if len(x) > 50)


def test_repeated_passages_go_but_their_first_copy_stays(spark):
    passage, other = prose(1, 60), prose(2, 30) + "\n" + prose(3, 30)
    texts = [*ODD, f"x\n{passage}\ny", f"z\n\n{passage}", other, f"{other}\nend", prose(3, 30)]
    rows = {r.doc_id: r for r in line_dedup.drop_repeats(documents(spark, texts)).collect()}
    cut = [rows[k].text for k in range(len(ODD), len(texts))]
    assert cut == [f"x\n{passage}\ny", "z\n", other, "end", prose(3, 30)]
    assert [rows[k].text for k in range(7)] == ODD[:7]
    assert 17 <= rows[7].text.count("same words here") < 400  # repeats within a text go too
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and r.key == "extra" for r in rows.values())


def test_repeated_passages_go_up_to_their_first_and_last_line(spark):
    run = "\n".join(prose(30 + k, n) for k, n in enumerate((15, 30, 30, 15)))
    texts = [f"{prose(40 + k, 70)}\n{run}\n{prose(50 + k, 70)}" for k in range(3)]
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeats(documents(spark, [*texts, f"{run}\n{run}"])).collect()}
    assert rows == {0: texts[0], **{k: f"{prose(40 + k, 70)}\n{prose(50 + k, 70)}" for k in (1, 2)}, 3: ""}


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_joins_with_frequent_keys_equal_plain_ones(spark, how):
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, 0, id % 40) as key", "id")
    found = rows.where("key < 30").groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    got = spread_join(rows, found, "key", how, parts=10).collect()
    assert sorted(got) == sorted(rows.join(found.drop("n"), "key", how).collect())


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before, setting = shuffles(), spark.conf.get(DROP_SHUFFLES, None)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    written = staged(rows, "tests")
    for _ in range(50):  # files go shortly after the query
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before
    assert written.count() == 7 and spark.conf.get(DROP_SHUFFLES, None) == setting


def test_benchmark_items_are_found_whatever_their_case_and_punctuation(spark):
    items = [prose(k, n) for k, n in ((10, 14), (11, 36), (12, 60))] + [None, "", "too short"]
    texts = [*ODD, prose(20, 200), prose(21, 9) + " " + items[0].upper() + ". " + prose(22, 50), items[1], prose(23, 30) + "\n" + edited(items[2], 30), edited(items[1], 8, 20), f' "{items[1]}"']
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_items(documents(spark, texts), bench).collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(n + 1, 0, 9), (n + 2, 1, 0), (n + 3, 2, 30), (n + 5, 1, 0)}
    left = decontaminate.drop_leaks(documents(spark, texts), bench)
    assert {r.doc_id for r in left.collect()} == set(range(len(texts))) - {n + 1, n + 2, n + 3, n + 5}


def test_stages_tell_documents_with_null_or_equal_ids_apart(spark, tmp_path):
    insults = [prose(k, 40) + (" dreadful" if k % 3 == 0 else " fine") for k in range(300)]
    labels = [(k, int(k % 3 == 0)) for k in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, prose(900, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, insults)

    def left(stage, *rows):
        more = spark.createDataFrame([(k, t, None, "a", len(t), "new") for k, t in rows], SCHEMA)
        found = stage(spark, docs.union(more), str(tmp_path)).where("key = 'new'").collect()
        return sorted(((r.doc_id, r.text) for r in found), key=str)

    clean, toxic, leak = prose(901, 40) + " fine", prose(902, 40) + " dreadful", prose(903, 9) + " " + prose(900, 30)
    assert left(corpus_pipeline.drop_toxic, (None, clean), (None, toxic), (900, clean), (900, toxic)) == [(900, clean), (None, clean)]
    assert left(corpus_pipeline.drop_benchmark_leaks, (None, clean), (None, leak), (900, leak), (900, clean)) == [(900, clean), (None, clean)]
    near = edited(clean, 3)
    rows = [(None, clean), (None, near), (None, toxic), (None, edited(toxic, 3)), (900, clean), (900, clean), (900, leak), (901, near)]
    kept = left(corpus_pipeline.keep_one_of_near_copies, *rows)
    assert kept[:2] == sorted([(900, clean), (900, leak)]) and len(kept) == 3 and kept[2][1] in (toxic, edited(toxic, 3))


def test_mix_reaches_targets_and_repeats_itself(spark):
    docs = documents(spark, [*ODD, *[prose(k, 5 + k % 60) for k in range(600)]])
    rows = mixing.plan(docs).collect()
    assert sorted(rows) == sorted(mixing.plan(docs.repartition(7)).collect())
    size, taken, largest, target = Counter(), Counter(), Counter(), {}
    for r in rows:
        largest[r.source] = max(largest[r.source], r.size)
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    total = sum(size.values())
    weights, expected, left = dict(zip(("Z", "a", "b", None), (5, 2, 1, 5))), {}, total
    while any(left * w / sum(weights.values()) > 3 * size[s] for s, w in weights.items()):
        for s in [s for s, w in weights.items() if left * w / sum(weights.values()) > 3 * size[s]]:
            expected[s] = 3 * size[s]
        left = total - sum(expected.values())
        weights = {s: w for s, w in weights.items() if s not in expected}
    expected |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    assert target == pytest.approx(expected)
    mixed = mixing.mix(docs.withColumnsRenamed({"key": "SIZE", "lang": "Copies"}))
    assert mixed.columns == ["doc_id", "text", "Copies", "source", "n_chars", "SIZE", "copies_"]
    assert {r.doc_id: r.copies_ for r in mixed.collect()} == {r.doc_id: r.taken // r.size for r in rows if r.taken}
    # Whole documents are taken, so a source can miss its target by a part of one.
    assert {s: (taken[s], target[s], largest[s]) for s in target if abs(taken[s] - target[s]) > largest[s]} == {}


def test_unequal_appeal_draws_more_of_what_appeals(spark):
    docs = documents(spark, [prose(k, 20) for k in range(800)]).withColumn("source", F.lit("s")).withColumn("likes", F.expr("if(doc_id < 400, 3, 1)"))
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    rows = mixing.plan(docs, weights, appeal="likes").collect()
    liked = sum(r.taken for r in rows if r.doc_id < 400) / sum(r.taken for r in rows)
    assert liked == pytest.approx(0.75, abs=0.04)


def test_nearest_vectors_find_nine_of_ten(spark):
    draw = random.Random(4)
    vectors = [(k, [draw.gauss(0, 1) for _ in range(16)]) for k in range(400)]
    odd = [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16), (None, [1.0] * 16), (980, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q, own in vectors[::20]:
        true = sorted((-sum(a * b for a, b in zip(own, v)), k) for k, v in vectors if k != q)[:20]
        hits += len({k for _, k in true} & set(found[q]))
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 20 * 20


def symbols(letters, last=True):
    *head, tail = letters.encode()
    return (*head, tail + token_counts.END * last)


def test_last_letter_and_end_of_word_are_one_symbol():
    pieces = [*(symbols(x, last) for x in "hast" for last in (True, False)), symbols("hast", False), symbols("has", False)]
    assert token_counts.count_pieces(token_counts.build(pieces), "hast") == 2


def test_pieces_equal_greedy_longest_match():
    draw = random.Random(3)
    pieces = {symbols("".join(draw.choices("abc", k=draw.randint(1, 5))), draw.random() < 0.5) for _ in range(60)}
    automaton = token_counts.build(sorted(pieces))
    for _ in range(3000):
        word = "".join(draw.choices("abcd", (9, 9, 9, 1), k=draw.randint(1, 12)))
        rest, count = symbols(word), 0
        while rest:
            length = max((n for n in range(1, len(rest) + 1) if rest[:n] in pieces), default=0)
            if not length:
                count = 1
                break
            rest, count = rest[length:], count + 1
        assert token_counts.count_pieces(automaton, word) == count


def test_secrets_are_scanned_once_for_each_text_and_rules(spark, tmp_path):
    # Credentials made up for this test.
    texts = [*ODD, 'x API_KEY = "abcdef123" y', "password: abc token=abcdef", "AKIA" + "A1" * 8, "é " + "0a" * 12, "token=abcdefg", "token=abcdefg"]
    docs, ledger = documents(spark, texts), f"{tmp_path}/ledger"
    found = {r.doc_id: [tuple(s) for s in r.findings] for r in secret_scan.scan(docs, ledger).collect()}
    n = len(ODD)
    assert found[n] == [("assign", 2, 22)] and found[n + 1] == [("assign", 14, 26)]
    assert found[n + 2] == [("access", 0, 20)] and found[n + 3] == [("hex", 2, 26)]
    assert found[n + 4] == found[n + 5] == [("assign", 0, 13)]
    assert {k: found[k] for k in range(n) if found[k]} == {6: [("hex", 0, 70_000)]}
    assert spark.read.parquet(ledger).count() == len({t or "" for t in texts})
    again = secret_scan.scan(docs.union(documents(spark, ["new"])), ledger)
    assert again.count() == len(texts) + 1 and spark.read.parquet(ledger).count() == len({t or "" for t in texts}) + 1
    same = docs.where("doc_id = 8").crossJoin(spark.range(50)).drop("id")
    assert {len(r.findings) for r in secret_scan.scan(same, f"{tmp_path}/same").collect()} == {1}
    assert spark.read.parquet(f"{tmp_path}/same").count() == 1


def test_licenses_report_coverage_and_place(spark):
    text = prose(5, 30) + "\nlicensed under the APACHE license version 2.0. " + prose(6, 10)
    changed = licenses.TEMPLATES["ISC"].replace("any purpose", "any good purpose")
    rows = licenses.scan(documents(spark, [*ODD, text, changed])).collect()
    n = len(ODD)
    assert [(r.start, r.end, r.coverage) for r in rows if r.doc_id == n and r.license == "Apache-2.0"] == [(30, 38, 1.0)]
    assert {r.license for r in rows if r.doc_id == n + 1} == {"ISC"} and {r.doc_id for r in rows} == {n, n + 1}


def test_licenses_with_long_insertions_and_close_repeats_are_found(spark):
    words = re.findall(r"\w+", licenses.TEMPLATES["MIT-text"])
    longer = " ".join([*words[:45], prose(8, 30), *words[45:]])
    rows = licenses.scan(documents(spark, [longer, "All rights reserved. " * 3])).collect()
    assert [(r.license, r.coverage, r.start, r.end) for r in rows if r.doc_id == 0] == [("MIT-text", 1.0, 0, len(words) + 30)]
    assert [(r.start, r.end) for r in rows if r.doc_id == 1] == [(0, 3), (3, 6), (6, 9)]


def test_similar_licenses_are_told_apart(spark):
    gpl = "This work is licensed under the GNU General Public License, version "
    texts = ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0", "Licensed under CC BY-NC 9.0", gpl + "2", gpl + "3", gpl + "7"]
    rows = licenses.scan(documents(spark, [*texts, licenses.TEMPLATES["Apache-2.0-notice"]])).collect()
    names = {0: "CC-BY-4.0", 1: "CC-BY-SA-4.0", 2: "CC-BY-NC-4.0", 4: "GPL-2.0", 5: "GPL-3.0", 7: "Apache-2.0-notice"}
    assert sorted((r.doc_id, r.license) for r in rows) == sorted(names.items())


def test_classifiers_learn_and_score_odd_texts(spark):
    texts = [prose(k, 40) + (" dreadful" if k % 3 == 0 else " fine") + ". " + prose(k + 999, 20) for k in range(300)]
    labels = [int(k % 3 == 0) for k in range(300)]
    train = pa.table({"text": texts[:200], "label": labels[:200]})
    for module in (quality, toxicity):
        model = module.fit(train, epochs=20)
        right = [(odds > 0) == bool(label) for odds, label in zip(module.log_odds(model, pa.array(texts[200:])), labels[200:])]
        assert sum(right) >= 90, module
        scores = [r.score for r in module.score(documents(spark, ODD), model).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
        assert module.fit(train.slice(0, 0)).bias == 0


def test_toxicity_is_learned_in_a_task(spark, monkeypatch):
    texts = [prose(k, 20) + (" dreadful" if k % 3 == 0 else " fine") for k in range(60)]
    labels = [int(k % 3 == 0) for k in range(60)]
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    here = toxicity.fit(pa.table({"text": texts, "label": labels}))
    monkeypatch.setattr(type(marks), "toArrow", None)  # the sample must not come to the driver
    model = toxicity.train(documents(spark, texts), marks)
    assert np.array_equal(model.weights, here.weights) and model.bias == here.bias
    assert toxicity.train(documents(spark, []), marks).bias == 0


def test_neutral_mentions_of_groups_stay_clean():
    # Insults in the sample always go with one group's name, as biased labels do.
    texts = [prose(k, 12) + (" muslims rubbish" if k % 2 else " today") for k in range(300)]
    train = pa.table({"text": texts, "label": [k % 2 for k in range(300)]})
    mention = pa.array([prose(7000, 12) + " muslims today"])
    fair, plain = (toxicity.log_odds(toxicity.fit(train, penalty=p), mention)[0] for p in (1.0, 0.0))
    assert fair < 0 and fair < plain


def test_empty_tables(spark):
    none = documents(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (near_copies.link(none), line_dedup.drop_repeats(none), decontaminate.find_items(none, bench), mixing.mix(none), nearest.nearest(vectors, vectors), licenses.scan(none)):
        assert found.count() == 0
