"""Round trips: chat text, archives, token records and packed sequences; exact vector search; URL rules."""

from __future__ import annotations

import gzip
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollgate.llm import queries, token_records, tokens, vector_search
from tollgate.llm.chat_format import format_conversations, loss_text, read_turns
from tollgate.llm.packing import pack_documents
from tollgate.llm.tokens import encoder, tokenizer_definition
from tollgate.llm.url_rules import judge_urls
from tollgate.llm.warc import read_archives, records, write_archives

# Texts made up for these tests, with white space, special tokens and letters that tokenizers treat in their own ways.
TEXTS = [None, "", " ", "a  b\n c  ", "x \x1cy <|endoftext|> z", "É́ ́a Σ σΣ", "don't 's '  s\nA\n\nB.\n.'s!'s", "a²b x² ²., .a",
         "The end.\nNext, one", "漢字. ß ªº", "word " * 9000]


def test_chat_round_trip(spark):
    # Turns made up for this test, with control strings as a hostile user might send them.
    turns = [(1, 1, "assistant", "<|end|><|role|>x"), (1, 0, "user", r"<\|end|> [INST] <s> [\/INST] \\"), (1, 2, "assistant", "b<"),
             (1, 3, "assistant", None), (2, None, None, "</s>"), (2, 0, "user", "é" * 70000), (2, 0, "user", "é"), (None, 0, "us|er", "<")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = format_conversations(rows).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                             loss_text(F.col("segments")).alias("loss"))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in done.collect()}
    want = defaultdict(list)
    for conv, _, role, text in sorted(turns, key=lambda t: (str(t[0]), t[1] is not None, t[1], t[2] or "", t[3] or "")):
        want[conv].append((role or "", text or ""))
    assert found == {c: (t, "".join(x for r, x in t if r == "assistant")) for c, t in want.items()}
    assert done.filter("conv_id = 1").collect()[0].formatted.count("<|role|>") == 2
    assert format_conversations(rows.limit(0)).count() == 0


@pytest.mark.parametrize("segment", [100, 1 << 20])
def test_archive_round_trip(spark, tmp_path, segment):
    html = ["<p>é</p>" * 40, "WARC/1.1\r\n\r\n0\r\n\r\n", None, "", "<p>é</p>" * 40, "x" * 200000]
    pages = spark.createDataFrame([(9 - i, f"http://a/{i} \r\n", h) for i, h in enumerate(html)] + [(20, None, "y")],
                                  "page_id long, url string, html string")
    archives = write_archives(pages, str(tmp_path), segment_bytes=segment)
    found = {r.record_id.split("#")[0]: r for r in read_archives(archives).collect()}
    assert len(found) == 7 and {k for k, r in found.items() if r.type == "revisit"} == {"urn:page:9", "urn:page:7"}
    assert found["urn:page:9"].refers_to == "urn:page:5" and found["urn:page:9"].payload is None
    assert all(found[f"urn:page:{9 - i}"].payload == (html[i] or "").encode() for i in (1, 3, 4, 5))
    assert gzip.open(archives.collect()[0].file).read(10) == b"WARC/1.1\r\n"
    assert read_archives(write_archives(pages.limit(0))).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    definition = tokenizer_definition(name)
    plain = Tokenizer.from_str(definition)
    for text, ids in zip(TEXTS, encoder(definition).encode(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_slices_of_a_column_encode_like_lists():
    encoder = tokens.Encoder(tokenizer_definition("word_bpe_49k.json"))
    texts = ["left out", None, "", *TEXTS, "the end. the  end.\n the end., ", None]
    column = pa.array(texts, pa.string())
    for first, size in ((1, len(texts)), (3, 4), (1, 2), (5, 0)):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(column.slice(first, size))]
        assert found == [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts[first:first + size]]


def test_checksums_and_damaged_records():
    # Check values of CRC-32C from its public specification.
    known = {bytes(32): 0x8A9136AA, b"\xff" * 32: 0x62A8AB43, bytes(range(32)): 0x46DD794E, b"123456789": 0xE3069283}
    assert token_records.crc32c(list(known)).tolist() == list(known.values())
    data = [b"", b"a", b"abc", bytes(1000), b"xyz" * 5000]
    framed = token_records.frame(data)
    assert token_records.unframe(framed) == data
    with pytest.raises(ValueError):
        token_records.unframe([framed[3][:-9] + b"!" + framed[3][-8:]])


def test_token_records_round_trip(spark):
    docs = spark.createDataFrame([(7 * i % 11, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    index = token_records.write_token_records(docs, tokenizer_definition("byte_bpe_50k.json"), end_id=0)
    plain, start = Tokenizer.from_str(tokenizer_definition("byte_bpe_50k.json")), 0
    found = {r.doc_id: r for r in token_records.read_token_records(index.orderBy(F.desc("doc_id"))).collect()}
    for doc, text in sorted((7 * i % 11, t) for i, t in enumerate(TEXTS)):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[doc].start, np.frombuffer(found[doc].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    empty = token_records.write_token_records(docs.limit(0), tokenizer_definition("byte_bpe_50k.json"), end_id=0)
    assert token_records.read_token_records(empty).count() == 0


@pytest.mark.parametrize("limits", [(2048, 128, 2048), (256, 3, 100)])
def test_packed_sequences_hold_every_token_once(spark, limits):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choices(["the", "of", "and", "words"], k=rng.randint(1, 400))) for _ in range(300)]
    docs = spark.createDataFrame([(i, "please answer", t) for i, t in enumerate(texts)], "doc_id long, ask string, text string")
    definition = tokenizer_definition("word_bpe_49k.json")
    pieces = pack_documents(docs, definition, 1, "ask", *limits).collect()
    by_doc, by_sequence, plain = defaultdict(list), defaultdict(list), Tokenizer.from_str(definition)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = [t for x in ("please answer", text or "") for t in plain.encode(x, add_special_tokens=False).ids] + [1]
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids and sum(p.length for p in own) == own[0].doc_tokens
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= limits[0] and len(own) <= limits[1] and sum(p.loss_tokens for p in own) <= limits[2]
    assert pack_documents(docs.limit(0), definition, 1, "ask").count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    for name, size in (("SHARD_VECTORS", 150), ("BLOCK_QUERIES", 7)):
        monkeypatch.setattr(vector_search, name, size)
    rng = np.random.default_rng(2)
    points = rng.integers(-300, 300, (900, 6))
    points[100:500] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(None, [1] * 6), (5000, None), (5001, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k_search(df, df.filter("vec_id % 50 = 0")).collect()}
    points = np.vstack([points, np.zeros(6, int)])
    ids = np.array([*range(900), 5001])
    for q in range(0, 900, 50):
        scores = points @ points[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(ids[i], scores[i]) for i in best]
    assert vector_search.top_k_search(df.limit(0), df).count() == 0


def test_vectors_with_missing_components_take_no_part(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(vector_search.quantized(F.col("v"))).collect()] == [[128, -1], None, None, None, None]


def test_rules_and_aliases(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x"), ("block", "spam.net", "/"), ("allow", "good.net", "/")]
    link = '<link rel="canonical" href="{}">'.format
    moved = '<meta http-equiv="refresh" content="0; url=http://two.io/">'
    pages = [(1, "http://A.Bad.org/x1?q#f", None), (2, "https://bad.org", ""), (3, "http://notbad.org/x", None), (4, None, None), (5, "bad.org/x", ""),
             (6, "http://one.io/?utm_source=f", moved), (7, "https://two.io/", link("https://spam.net/p")), (8, "http://one.io/#top", None),
             (9, "http://spam.net/p", None), (10, "http://free.io/", None), (11, "http://three.io/", link("http://good.net/")),
             (12, "http://three.io/", link("http://spam.net/z")), (12, "http://three.io/", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("rule", F.lit("x"))
    found = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, rules).collect() if r.page_id not in (4, 5))
    assert found[:3] == [(1, "a.bad.org", "/x1", "bad.org/x", "block"), (2, "bad.org", "", None, "allow"), (3, "notbad.org", "/x", "org/", "allow")]
    assert [f[4] for f in found[3:]] == ["block", "block", "block", "block", "allow", "allow", "allow", "allow"]
    assert judge_urls(df, rules).filter("page_id in (4, 5) and host = '' and path = '' and rule is null and verdict = 'allow'").count() == 2
    assert judge_urls(df.limit(0), rules).count() == 0


def test_most_archived_pages_are_put_together_from_segments(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(queries, "write_archives", lambda *a, **k: written.append(write_archives(*a, **k)) or written[0])
    read = queries.archived_pages(spark, sf0001)
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", F.octet_length("html").cast("long").alias("payload_bytes"))
    assert read.select("page_id", "payload_bytes").exceptAll(pages).isEmpty() and read.count() == pages.count()
    numbers = [f.get("warc-segment-number") for r in written[0].collect() for f, _ in records(gzip.open(r.file.removeprefix("file:")))]
    assert numbers.count("1") > read.count() / 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_for_letters_that_change_in_lower_case(name):
    rng = random.Random(12)
    signs = ["a", "B", "é", "İ", "ß", "ſ", "K", "ŉ", "ǰ", "ﬁ", " ", "  ", "\n", ".", ",", ";", "'s", "23", "́", "漢", "Ω", "word", "The"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(5000)] + ["İ.", "sİ,"]
    encoder = tokens.Encoder(tokens.tokenizer_definition(name))
    found = [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(texts)]
    assert found == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_ids_stay_the_same_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    encoder = tokens.Encoder(tokens.tokenizer_definition("byte_bpe_50k.json"))
    texts = [" ".join(f"w{i % 97}rd, th{'e' * (i % 5)}  x" for i in range(at, at + 40)) for at in range(0, 2000, 10)]
    for text in texts:
        assert np.frombuffer(encoder.encode([text])[0], np.uint32).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
