"""Document fingerprints from closed syncmers, in Spark expressions only.

The letters are words; in scripts that are written without spaces, each character is one.  Of
three letters in a row, the run is an anchor when the smallest of their hashes lies at its
first or last letter.  That depends on the three letters alone, so a passage has the same anchors
wherever it stands.  All anchors of a text with their positions are its fingerprint, so a short
passage can be found, and located, in a long text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thai and Lao; Myanmar; Khmer; Hiragana and Katakana; Han.
UNSPACED = (r"\u0E00-\u0EFF" r"\u1000-\u109F" r"\u1780-\u17FF" r"\u3040-\u30FF"
            r"\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}")


def letters(text: Column) -> Column:
    """The words of a text, or its single characters where words aren't parted by spaces."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    mixed = F.regexp_extract_all(text, F.lit(rf"([{UNSPACED}]|[^\s{UNSPACED}]+)"), F.lit(1))
    return F.when(text.rlike(r"[\u0E00-\x{10FFFF}]"), mixed).otherwise(words)


def with_anchors(df: DataFrame, text: str, anchors: str = "anchors") -> DataFrame:
    """Add the anchors of a text as an array of (position, hash), by position in letters.

    A text of one or two letters is a single anchor; null, empty and blank texts have none.
    Repeated rows get equal anchors, other columns stay as they are (one called like the new one is
    replaced), and an empty table gives an empty result.
    """
    hashes = F.transform(letters(F.coalesce(F.col(text), F.lit(""))), lambda w: F.xxhash64(w))
    return df.withColumn(anchors, F.get(F.transform(F.array(hashes), _closed), F.lit(0)))


def _closed(found: Column) -> Column:
    """The anchors among all runs of three hashes."""
    a, b, c = (lambda i, k=k: F.get(found, i + k) for k in range(3))
    runs = F.filter(F.sequence(F.lit(0), F.size(found) - 3), lambda i: b(i) >= F.least(a(i), c(i)))
    return (F.when(F.size(found) > 2, F.transform(runs, lambda i: _anchor(i, F.xxhash64(a(i), b(i), c(i)))))
            .when(F.size(found) > 0, F.array(_anchor(F.lit(0), F.xxhash64(found))))
            .otherwise(F.array().cast("array<struct<position:int,hash:bigint>>")))


def _anchor(position: Column, value: Column) -> Column:
    return F.struct(position.cast("int").alias("position"), value.alias("hash"))


def fingerprint(anchors: Column) -> Column:
    """All anchors as one string of positions and hexadecimal hashes, such as ``0:9F3A 4:77B1``."""
    return F.array_join(F.transform(anchors, lambda a: F.concat(a["position"].cast("string"), F.lit(":"), F.hex(a["hash"]))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchor hashes of two texts' anchors, 0 to 1; repeated hashes count once.

    Two texts without anchors are alike (1); one with and one without are not (0).
    """
    a, b = a["hash"], b["hash"]
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(F.size(F.array_union(a, b)), F.lit(0)), F.lit(1.0))
