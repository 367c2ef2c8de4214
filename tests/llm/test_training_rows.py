"""Toxicity, fill-in-the-middle and hard negatives on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollgate.llm import hard_negatives as mining
from tollgate.llm import toxicity
from tollgate.llm.middle import RankIndex, fill_in_middle, original_text


def made_up_texts(n=1500):
    """Sentences of invented words; in every fourth text one of two made-up insults stands somewhere."""
    rng = random.Random(9)
    parts = "ta ro mi len sa pu ved kol nir esh um dra ty wen of lis gar hem bo nut jas ik per sto".split()
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(1500)]
    texts = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(8, 80))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(["grobzak", "fiezwik"])
        texts.append(" ".join(text) + ".")
    return texts


def test_toxicity_finds_insults_and_their_disguises(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)] + [(None, 1), (9000, 1), (2, None)], "doc_id long, label int")
    machine = toxicity.train(docs, labels)
    odd = [(401, "miro sa GROBZAK tami", 1.0), (402, "miro g.r-o.b.z.a.k tami", 1.0), (403, "sa f i e z w i k len", 1.0),
           (404, "ta ro milen sapu", 0.0), (405, None, 0.0), (406, "", 0.0), (None, " \n", 0.0),
           (407, "milen " * 40000 + "grobbzak", 1.0), (407, "milen " * 40000 + "grobbzak", 1.0)]
    given = spark.createDataFrame(odd, "doc_id long, text string, toxicity double")
    found = toxicity.with_toxicity(given.withColumnRenamed("toxicity", "expected"), machine).collect()
    assert len(found) == len(odd)
    assert all((r.toxicity >= toxicity.TOXIC) == bool(r.expected) for r in found)
    assert all(r.toxicity == 0 and r.worst_part is None for r in found if not (r.text or "").strip())
    assert {r.worst_part for r in found if r.doc_id == 402} == {"miro g.r-o.b.z.a.k tami"}
    scored = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, machine).filter("doc_id >= 1200").collect()}
    assert np.mean([(score >= toxicity.TOXIC) == (i % 4 == 0) for i, score in scored.items()]) > 0.95
    again = toxicity.with_toxicity(given, machine)
    assert again.columns == ["doc_id", "text", "toxicity", "worst_part"]
    assert toxicity.with_toxicity(given.limit(0), machine).count() == 0


def test_toxicity_without_examples_flags_nothing(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    clean = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, label int")
    for labels in (none, clean):
        assert all(r.toxicity < toxicity.TOXIC for r in toxicity.with_toxicity(docs, toxicity.train(docs, labels)).collect())


def test_a_text_scores_alike_wherever_it_stands():
    texts = made_up_texts(60)
    machine = toxicity.fit(texts, np.arange(60) % 4 == 0)
    together = toxicity.worst_sentences(*toxicity._joined(["", *texts, " "]), machine.table())[0]
    alone = [toxicity.worst_sentences(*toxicity._joined([t]), machine.table())[0][0] for t in texts]
    assert np.allclose(together[1:-1], alone, atol=1e-4)
    assert together[0] == together[-1] == -np.inf


@pytest.mark.parametrize("max_error", [0, 3, 8191])
def test_rank_index_gives_back_all_offsets(max_error):
    rng = np.random.default_rng(2)
    offsets = np.concatenate([[0], np.cumsum(np.where(rng.random(5000) < 0.01, 40000, rng.integers(1, 90, 5000)))])
    index = RankIndex(offsets, max_error)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert np.abs(index.residuals).max() <= max_error + 1
    assert len(RankIndex(np.arange(0, 50000, 5), max_error).first) == 1


def expected_cut(doc_id, text, seed=7):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, _, order = (int(drawn[k:k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_a_plain_version_and_can_be_undone(spark):
    rng = random.Random(3)
    texts = [None, "", "\n", "\n\n\n", "no line feed", "a <P> in it\nb", "<S", "P>\n<", "<<\n>P>\n<M", "ü\r\n漢字\n  x", "long " * 50000]
    texts += ["".join(rng.choices(["a", "é", "\n", "<", "P", ">", " "], k=rng.randint(1, 60))) for _ in range(300)]
    texts += ["".join("x" * rng.randint(0, 9000) + "\n" for _ in range(100))]
    rows = [(i, text, 5) for i, text in enumerate(texts)] + [(None, "one\ntwo\nthree", 5), (3, texts[3], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int")
    found = fill_in_middle(docs).withColumn("restored", original_text(F.col("text"), F.col("form"))).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.text) for r in found) == sorted(
        (str(i), *expected_cut(i, text)) for i, text, _ in rows)
    assert sorted((str(r.doc_id), r.restored) for r in found) == sorted((str(i), text or "") for i, text, _ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}


def brute_force_negatives(rows, anchors, least_percent=80):
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v)})
    out = []
    for anchor, label, vector in sorted({(i, label, tuple(v)) for i, label, v in anchors if None not in (i, label, v)}):
        ranked = sorted((-sum(a * b for a, b in zip(v, vector)), i, other) for i, other, v in rows)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            near = [r for r in ranked if r[2] != label and least_percent * -score <= 100 * -r[0] <= 100 * -score][:5]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_VECTORS", 400)
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 40, (6, 12))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 6] + rng.normal(0, 9, 12)).astype(int).tolist()) for i in range(1500)]
    rows += [(i + 1500, 1, [3, -2] * 6) for i in range(200)]
    rows += [(5, *rows[5][1:]), (None, 1, [1] * 12), (9001, None, [1] * 12), (9002, 2, None), (9003, 3, [90] * 5), (9004, 7, [60] * 12)]
    anchors = [r for r in rows if r[0] is not None and r[0] % 50 == 0 or r[0] in (9003, 9004, None)]
    frame = lambda data: spark.createDataFrame([(*r, "x") for r in data], "vec_id long, label int, vector array<long>, score string")
    found = mining.hard_negatives(frame(rows), frame(anchors))
    assert sorted(map(tuple, found.collect())) == brute_force_negatives(rows, anchors)
    assert mining.hard_negatives(frame(rows).limit(0), frame(anchors)).count() == 0
    assert mining.hard_negatives(frame(rows), frame(anchors).limit(0)).count() == 0


def test_tree_search_leaves_out_leaves():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(c, 4, (2000, 3)) for c in (-200, 0, 200)]).astype(int)
    tree = mining.RTree(points, np.arange(len(points)), np.zeros(len(points), int))
    vector = np.array([9, 8, 7])
    bounds = [(low[0], high[0]) for low, high in tree.bounds(vector[None])]
    window = mining.ScoreWindow(None, -np.inf, np.inf, 5)
    read = mining.search(tree, vector, bounds, [window], lambda leaf: np.ones(len(tree.ids[leaf]), bool))
    best = sorted(zip((-(points @ vector)).tolist(), range(len(points))))[:5]
    assert window.best == best
    assert read < len(tree.levels[0][0]) / 3
