"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from libvault.operators.components import component_stars
from libvault.session import saved, ship_package

_BLOCK = 255 * 256


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        part = hashes[start:start + _BLOCK].astype(">u8")
        bits = np.unpackbits(part.view(np.uint8)).reshape(-1, 64)
        whole = len(bits) // 255 * 255
        # Groups of 255 rows can be added up in single bytes.
        counts += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as an unsigned 64-bit value (0 without words).

    A to Z are lower-cased; shingles are runs of ``shingle_words`` words joined
    by one space, repeats included, each hashed with XXH64 (seed 42). A text
    with fewer words has one shingle, its whole word sequence.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    shingles = map(joined.__getitem__, map(slice, starts[:len(words) - k + 1].tolist(),
                                           (ends[k - 1:] - 1).tolist()))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    return majority_bits(np.fromiter(hashes, np.uint64, len(words) - k + 1))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp): each document's SimHash, its 64 bits held in a signed bigint."""
    ship_package(docs.sparkSession)

    @pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", fingerprint(F.col("text").cast("string")).alias("fp"))


def _segments(fp: Column, count: int) -> list[tuple[int, Column]]:
    """Cut the fingerprint into ``count`` segments: (width in bits, value)."""
    cuts = [64 * i // count for i in range(count + 1)]
    return [(hi - lo, fp if hi - lo == 64 else
             F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)))
            for lo, hi in zip(cuts, cuts[1:])]


def _ball(segment: int, width: int, value: Column) -> Column:
    """Look-up keys of one segment: its value, and the value with one more bit set."""
    bits = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for b in range(width)])
    unset = F.filter(bits, lambda bit: value.bitwiseAND(bit) == 0)
    keys = F.concat(F.array(value), F.transform(unset, lambda bit: value.bitwiseOR(bit)))
    return F.transform(keys, lambda key: F.struct(
        F.lit(segment).alias("segment"), key.alias("key"), (key == value).alias("same")))


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b): every pair of different fingerprints at most ``max_bits`` bits apart.

    Multi-index hashing: with ``max_bits // 2 + 1`` segments, two such
    fingerprints differ in at most one bit within some segment. Each fingerprint
    is entered once per segment under the segment's value and looked up under
    that value and those with one more bit set, which finds a pair with one
    differing bit from exactly one of its sides. Matches are then compared over
    all 64 bits. ``distinct`` holds each fingerprint (column ``fp``) once, so
    copies of a document add nothing to any bucket.
    """
    segments = _segments(F.col("fp"), max_bits // 2 + 1)
    tables = [F.struct(F.lit(i).alias("segment"), value.alias("key"))
              for i, (_, value) in enumerate(segments)]
    probes = [_ball(i, width, value) for i, (width, value) in enumerate(segments)]
    entered = distinct.select(F.col("fp").alias("b"), F.inline(F.array(*tables)))
    looked_up = distinct.select(F.col("fp").alias("a"), F.inline(F.concat(*probes)))
    return (looked_up.join(entered, ["segment", "key"])
            .filter((~F.col("same") | (F.col("a") < F.col("b")))
                    & F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents linked, directly or through others, by close fingerprints.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the least ``doc_id`` of its group. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Repeated rows
    each give a row; a null ``doc_id`` is never a group's id unless the group has
    no other. Other columns of ``docs`` are ignored.
    """
    found = saved(fingerprints(docs, shingle_words), "fingerprints")
    classes = saved(found.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint-classes")
    stars = component_stars(fingerprint_links(classes.select("fp"), max_bits))
    grouped = classes.join(stars.withColumnRenamed("id", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("label", "fp").alias("label"))
    least = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    ids = grouped.join(least, "label").select("fp", "component_id")
    return found.join(ids, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents of ``docs``, all columns, that have their group's least ``doc_id``.

    Rows that repeat a ``doc_id`` are one document, of which one row stays. A
    document without an id stands for itself and stays.
    """
    known = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    groups = saved(near_duplicate_groups(known, shingle_words, max_bits), "groups")
    later = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    repeated = (groups.filter(F.col("doc_id") == F.col("component_id"))
                .groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    single = docs.join(later.unionByName(repeated), "doc_id", "left_anti")
    one_of_many = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    names = [f"`{name.replace('`', '``')}`" for name in docs.columns]
    return single.select(*names).unionByName(one_of_many.select(*names))
