"""Near duplicates, mixing, fingerprints and quality on small tables with odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollgate.llm import quality, syncmers
from tollgate.llm.components import connected_components
from tollgate.llm.mixture import mix_sources
from tollgate.llm.near_duplicates import _links, _ties, linked_groups, near_duplicates, without_near_duplicates

DOCS = "doc_id long, text string, source string, score double"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def made_up_documents():
    """Random words made up for these tests: copies, near copies, short, blank, null and very long texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(3000)]
    base = [rng.choices(words, k=rng.choice([30, 60, 200])) for _ in range(12)]
    texts = [None, "", " \n\t ", "One two", "one  TWO", "one two three four five", "ÉCOLE", "école", " ".join(rng.choices(words, k=60000))]
    for text in base:
        texts += [" ".join(text)] * 3
        for _ in range(12):
            edited = list(text)
            for at in rng.sample(range(len(text)), rng.randint(1, 3)):
                edited[at] = rng.choice(words)
            texts.append("\n".join(edited).upper() if rng.random() < 0.3 else " ".join(edited))
    return [(i, t, rng.choice(["a", "b", None, "c"]), 0.5) for i, t in enumerate(texts)]


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_documents()
    sets, root = {i: shingles(t) for i, t, *_ in rows}, {i: i for i, *_ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in sets}
    assert len(found) == len(rows)


def test_near_duplicates_of_repeated_rows_and_no_rows(spark):
    rows = [(5, "a b c d e f", None, None), (5, "a b c d e f", None, None), (None, "a b c d e f", None, None)]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert [r.component_id for r in found if r.doc_id == 5] == [5, 5] and len(found) == 3
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    rare, other = " ".join(f"rare{i}" for i in range(40)), " ".join(f"other{i}" for i in range(40))
    rows = [(5, rare, "x"), (5, other, "y"), (2, rare + " end", "z"), (None, rare, "n"), (5, other, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string")
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {(5, 36, 2, False), (5, 36, 5, True), (2, 37, 2, True), (None, 36, None, True)}
    kept = without_near_duplicates(docs.withColumn("text_hash", F.lit("own")))
    assert kept.columns == ["doc_id", "text", "_text", "text_hash"]
    assert sorted(r._text + r.text_hash for r in kept.collect()) == ["nown", "yown", "zown"]


def test_near_duplicates_are_tied_whatever_else_shares_their_band(spark):
    """Made-up sketches in one band: 2 is like 1 and 3, which are unlike; 900 and 901 are only like each other."""
    rng = np.random.default_rng(6)
    sketches = {i: rng.integers(0, 256, 36, dtype=np.uint8) for i in range(1, 902)}
    sketches[3] = np.concatenate([sketches[1][:12], sketches[3][12:]])
    sketches[2] = np.concatenate([sketches[1][:24], sketches[3][24:]])
    sketches[901] = np.concatenate([sketches[900][:30], sketches[901][30:]])
    rows = [(i, bytearray(s.tobytes()), [7]) for i, s in sketches.items()]
    ties = _ties(spark.createDataFrame(rows, "member long, sketch binary, bands array<long>"))
    assert {(r.node, r.root) for r in connected_components(ties, "hub", "member").collect()} == {
        (1, 1), (2, 1), (3, 1), (900, 900), (901, 900)}


def test_family_members_are_not_broadcast(spark):
    families = spark.range(1, 700).select(F.col("id").alias("node"), F.lit(1).cast("long").alias("root"))
    texts = spark.range(900).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b c d e "), F.col("id") % 2).alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hashed = texts.withColumn("text_hash", F.xxhash64("text"))
        links = _links(families, hashed.withColumn("member", F.col("doc_id")), hashed)
        assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
        groups = connected_components(links, "member", "root").groupBy("root").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(map(tuple, groups)) == [(1, 350), (2, 349)]


def test_exact_links_in_column_steps():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(40)]
    link = [[100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)) for b in sets] for a in sets]
    group = list(range(40))
    for _ in range(40):
        group = [min(group[j] for j in range(40) if link[i][j]) for i in range(40)]
    assert linked_groups(sets, columns=7).tolist() == group


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    names = rng.sample(range(10000), 60)
    edges = list(zip(names[:30], names[1:30])) + [(names[30], n) for n in names[31:45]] + [(names[50], names[50]), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "b", "a").collect())
    assert found == {n: min(names[:30]) for n in names[:30]} | {n: min(names[30:45]) for n in names[30:45]}


def test_mix_comes_near_its_targets(spark):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, DOCS)
    found = mix_sources(df).collect()
    size = {i: len((t or "").encode().split()) for i, t, *_ in rows}
    assert {r.doc_id: r.size for r in found} == size and len(found) == len(rows)
    assert all(r.taken == r.epochs * r.size and r.epochs <= 2 for r in found)
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert all(target[s] <= 2 * sizes[s] for s in target)
    most = {s: max(r.size for r in found if r.source == s) for s in target}
    assert all(abs(taken[s] - target[s]) <= most[s] for s in target)
    assert sorted(map(tuple, mix_sources(df.repartition(7)).collect()), key=str) == sorted(map(tuple, found), key=str)
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_empty_texts_are_never_drawn(spark):
    """Made-up sources of which one is mostly empty texts: none of them is taken more often than its source."""
    rows = [(i, "" if i % 4 else "word " * (i % 40 + 1), "ab"[i % 3 == 0], None) for i in range(400)]
    found = mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    whole = {r.source: r.target // r.source_size for r in found}
    assert all(r.epochs == whole[r.source] <= 2 for r in found if r.size == 0)


def closed_runs(text):
    """Positions where the smallest of three word hashes isn't in the middle alone, from hashes that Spark gives."""
    return {i for i in range(len(text) - 2) if text[i + 1] >= min(text[i], text[i + 2])}


@pytest.mark.parametrize("text, n", [("鲁迅的原名是周树人他出生在浙江绍兴一九三六年在上海去世", 27), ("one two three four one two five six seven", 9),
                                     ("カタカナ mixed ひらがな words ไทย", 13)])
def test_anchors_equal_a_plain_version(spark, text, n):
    df = spark.createDataFrame([(text, "kept")], "text string, _words string")
    row = (syncmers.with_anchors(df, "text").withColumn("letters", F.transform(syncmers.letters(F.col("text")), lambda w: F.xxhash64(w)))
           .withColumn("written", syncmers.fingerprint(F.col("anchors"))).first())
    assert len(row.letters) == n and row._words == "kept"
    assert {a.position for a in row.anchors} == closed_runs(row.letters) and len(row.anchors) > n / 3
    assert row.written.split() == [f"{a.position}:{a.hash % 2 ** 64:X}" for a in row.anchors]
    assert syncmers.with_anchors(df.limit(0), "text").count() == 0


def test_anchors_do_not_depend_on_their_surroundings(spark):
    rng = random.Random(3)
    passage, *around = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30)) for _ in range(3))
    rows = [(passage,), (f"{around[0]}  {passage}\n{around[1]}",), ("",), (None,), ("one two",), ("x " * 50000,)]
    found = [r.anchors for r in syncmers.with_anchors(spark.createDataFrame(rows, "text string"), "text").collect()]
    assert {(a.position + 30, a.hash) for a in found[0]} <= {(a.position, a.hash) for a in found[1]}
    assert 12 <= len(found[0]) <= 26 and found[2] == found[3] == [] and len(found[4]) == 1 and found[5]


def test_likeness(spark):
    cases = [([1, 2, 3], [1, 2, 3], 1.0), ([1, 2], [3], 0.0), ([], [], 1.0), ([], [1], 0.0), ([1, 2, 3], [2, 3, 4], 0.5)]
    df = spark.createDataFrame(cases, "a array<long>, b array<long>, want double")
    anchors = lambda c: F.transform(c, lambda h, i: F.struct(i.alias("position"), h.alias("hash")))
    assert df.filter(syncmers.likeness(anchors("a"), anchors("b")) != F.col("want")).count() == 0


def test_likeness_sees_a_short_passage_of_long_texts(spark):
    rng = random.Random(8)
    passage, *around = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)) for n in (12, 3000, 3000))
    df = spark.createDataFrame([(f"{around[0]} {passage}", f"{passage} {around[1]}")], "a string, b string")
    both = syncmers.with_anchors(syncmers.with_anchors(df, "a", "x"), "b", "y")
    row = both.select("x", "y", syncmers.likeness(F.col("x"), F.col("y")).alias("likeness")).first()
    x, y = ({a.hash for a in anchors} for anchors in (row.x, row.y))
    assert len(x) > 1000 and row.likeness == len(x & y) / len(x | y) > 0


def test_quality_on_held_out_texts(spark):
    """Prose against texts of shouted words and symbols, all made up for this test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeinrst", k=rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(rng.randint(5, 90))) for _ in range(300)]
    bad = [" ".join(rng.choice([word().upper() + "!!", word() + "%%%", "|"]) for _ in range(rng.randint(5, 90))) for _ in range(100)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    learnt = df.filter("doc_id % 2 = 0")
    machine = quality.train(df, learnt)
    again = quality.train(df.union(df), learnt.union(learnt))
    assert np.allclose(machine.weights, again.weights)
    scored = quality.score(df.filter("doc_id % 2 = 1"), machine).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.97
    odd = spark.createDataFrame([(1, None, 7.0), (2, "", None), (2, " ", None), (3, "a " * 90000, 1.0)], "doc_id long, text string, score double")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, machine).collect())
    assert quality.score(odd.limit(0), quality.train(df, df.limit(0))).count() == 0


def test_pairwise_terms_equal_all_pairs():
    rng = np.random.default_rng(0)
    machine = quality.Machine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    columns, values = np.array([1, 4, 7, 8]), rng.normal(size=4)
    pairs = sum(machine.factors[columns[i]] @ machine.factors[columns[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert np.isclose(machine.raw(columns, values, np.array([0]))[0], 0.3 + machine.weights[columns] @ values + pairs)


@pytest.mark.parametrize("stage", range(4))
def test_pipeline_stages_take_odd_and_empty_tables(spark, sf001, stage):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a b", None, None, 3, 9), (1, "a b", None, None, 3, 9), (2, None, "x", "en", None, 9),
                                  (None, "", None, None, 0, 9)],
                                 "doc_id long, text string, source string, lang string, n_chars long, epochs long")
    name, function = corpus_pipeline.STAGES[stage]
    for table in (docs, docs.limit(0)):
        out = function(spark, table, sf001)
        assert out.count() >= 0 and (stage == 3 or out.columns == docs.columns)


def test_pipeline_keeps_rows_without_an_id_and_rows_that_share_one(spark, sf001):
    import corpus_pipeline

    text = lambda c: " ".join(c + str(i) for i in range(20))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")), (4, text("e")),
            (9, text("e")), (9, text("f"))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(rows[:4] + rows[5:7] + rows[8:])
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_to_weights(spark, docs, sf001).collect())
    assert 13 <= sum(mixed.values()) <= 14 and set(mixed) == set(rows)
    assert all(n <= 2 * rows.count(row) for row, n in mixed.items())
