"""Finding benchmark passages in training texts, even with a few words exchanged."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from libvault.llm.words import Words, by_parts, split_words, window_hashes, windows_inside
from libvault.session import ship_package

# Word positions that each seed compares; the gaps may hold any words. Wherever the exchanged
# words lie, one of these seeds fits between them in every passage of 12 or more equal words
# with at most one word in five exchanged.
SEEDS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 5, 6, 7), (0, 1, 5, 8, 9, 11), (0, 3, 6, 9, 12, 13))
_FOUND = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64()),
                    ("n_equal", pa.int64())])
_MISMATCH = 4


def _best_stretch(equal: np.ndarray, least: int) -> tuple[int, int] | None:
    """Start and end of the best stretch with ``least`` equal words, if one is good enough.

    An equal word gains one, any other costs four; a stretch that costs more than it
    gains, so has over a fifth of its words exchanged, is not good enough.
    """
    count = np.concatenate([[0], np.cumsum(equal)])
    score = count - _MISMATCH * (np.arange(len(count)) - count)
    latest = np.searchsorted(count, count - least, "right") - 1
    ends = np.flatnonzero(latest >= 0)
    if not len(ends):
        return None
    gain = score[ends] - np.minimum.accumulate(score)[latest[ends]]
    best = int(np.argmax(gain))
    return (int(np.argmin(score[:latest[ends[best]] + 1])), int(ends[best])) if gain[best] >= 0 else None


class BenchmarkIndex:
    """Seed hashes of a block of test items, for look-ups by batches of texts."""

    def __init__(self, ids: list[int], texts: list[str | None], least_words: int):
        self.ids, self.least_words = ids, least_words
        words = split_words(pa.array(texts, pa.string()), plain=True)
        self.words, self.first = words.hash, words.first
        self.tables = []
        for number, seed in enumerate(SEEDS):
            at = windows_inside(words, seed[-1] + 1)
            keys = window_hashes(words.hash, list(seed), number)[at]
            order = np.argsort(keys, kind="stable")
            self.tables.append((keys[order], at[order]))

    def _alignments(self, words: Words) -> np.ndarray:
        """Distinct (text, item, word of the batch where the item would begin)."""
        found, text = [np.zeros((0, 3), np.int64)], words.text
        for number, (seed, (keys, places)) in enumerate(zip(SEEDS, self.tables)):
            at = windows_inside(words, seed[-1] + 1)
            sought = window_hashes(words.hash, list(seed), number)[at]
            low, high = np.searchsorted(keys, sought), np.searchsorted(keys, sought, "right")
            hit = np.flatnonzero(high > low)
            count = (high - low)[hit]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place = places[np.repeat(low[hit], count) + step]
            item = np.searchsorted(self.first, place, "right") - 1
            where = np.repeat(at[hit], count)
            found.append(np.stack([text[where], item, where - (place - self.first[item])], 1))
        return np.unique(np.concatenate(found), axis=0)

    def find(self, texts: pa.Array) -> pa.Array:
        """For each text, the passages it shares with an item, in order of their start."""
        words = split_words(texts, plain=True)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, item, begin in self._alignments(words).tolist():
            size = int(self.first[item + 1] - self.first[item])
            low, high = max(begin, int(words.first[row])), min(begin + size, int(words.first[row + 1]))
            shift = int(self.first[item]) - begin
            equal = words.hash[low:high] == self.words[low + shift:high + shift]
            if stretch := _best_stretch(equal, min(self.least_words, size)):
                a, b = stretch
                found[row].append({"item_id": self.ids[item], "start": low + a - int(words.first[row]),
                                   "n_words": b - a, "n_equal": int(equal[a:b].sum())})
        return pa.array([sorted(f, key=lambda x: (x["start"], x["item_id"] or 0)) for f in found],
                        pa.list_(_FOUND))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = 12,
                            block_bytes: int = 32 << 20) -> DataFrame:
    """The rows of ``docs`` with a column ``passages``: what they share with test items.

    ``benchmark`` has ``item_id`` and ``text``. Case and ASCII punctuation do not count.
    Texts and items are looked up by spaced seeds, hashes of six words at fixed
    places within up to 14, so an exchanged word between them does no harm. Each
    hit's whole alignment is then compared. It counts if any stretch of it has
    ``least_words`` equal words, or all words of a shorter item, and at most a fifth
    of its words exchanged; the best such stretch (an unequal word costs as much as
    four equal ones gain) is reported. Each passage has ``item_id``, ``start`` (in
    words), ``n_words`` and ``n_equal``.

    Test items are sent to the workers in blocks of about ``block_bytes`` of text,
    each looked up in turn, so a benchmark of any size fits. Items under six words
    say too little to be found. Null and empty texts share nothing; repeated rows
    are judged alike; an existing column ``passages`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil(total / block_bytes) or 1
    found: list[Column] = []
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).distinct().collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows],
                                                            least_words))
        find = arrow_udf(lambda texts, index=index: by_parts(index.value.find, texts),
                         returnType="array<struct<item_id: bigint, start: bigint, n_words: bigint, n_equal: bigint>>")
        found.append(find(F.col("text").cast("string")))
    return docs.withColumn("passages", F.concat(*found))
