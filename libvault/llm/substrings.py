"""Removing passages that an earlier document already has, word for word."""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libvault.llm.words import Words, split_words, window_hashes, windows_inside
from libvault.session import ship_package

# Every difference modulo 7 is a difference of two of these residues.
COVER_PERIOD = 7
COVER = (0, 1, 3)

_NO_ID = np.iinfo(np.int64).max


def _sorted_block(block: pa.Table) -> pa.Table:
    """The documents of a block by id, those without an id last."""
    return block.sort_by([("doc_id", "ascending")])


def _ids(block: pa.Table) -> np.ndarray:
    return pc.fill_null(block["doc_id"], _NO_ID).to_numpy()


def _anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the anchor windows: those at cover positions."""
    size = width - COVER_PERIOD + 1
    starts = windows_inside(words, size)
    starts = starts[np.isin(words.position[starts] % COVER_PERIOD, COVER)]
    return starts, window_hashes(words.hash, list(range(size)), 1)[starts].view(np.int64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of ``keys`` and where each run of equal keys begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(keys)])


def _lists(keys: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal buckets together, the buckets, and the list offsets."""
    order, heads = _runs(buckets)
    return order, buckets[order][heads], np.append(heads, len(keys)).astype(np.int32)


def _list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def list_values(table: pa.Table, name: str) -> np.ndarray:
    """All values of a list column."""
    return _flat(table, name)[0]


def _flat(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row each comes from."""
    column = table[name].combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    return (column.flatten().to_numpy(zero_copy_only=False),
            np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy(zero_copy_only=False)))


def block_of(key: str, text: str, n_blocks: int) -> Column:
    """The block of a row; rows that share an id, or have none, are spread by their text."""
    return F.pmod(F.xxhash64(key, text), F.lit(n_blocks))


BLOCK_KEYS = "bucket bigint, block bigint, keys array<bigint>"
SHARED_KEYS = "block bigint, keys array<bigint>"


def block_keys(block: int, keys: np.ndarray, owner: np.ndarray, n_buckets: int) -> pa.Table:
    """The distinct ``keys`` of a block by bucket; those of two owners or more are sent twice."""
    order, heads = _runs(keys)
    ends = np.append(heads[1:], len(keys))
    by_run = owner[order]
    shared = (np.maximum.reduceat(by_run, heads) != np.minimum.reduceat(by_run, heads)
              if len(keys) else np.zeros(0, bool))
    found = keys[order[ends - 1]] if len(keys) else keys
    found = np.concatenate([found, found[shared]])
    order, buckets, offsets = _lists(found, found.view(np.uint64) % np.uint64(n_buckets))
    return pa.table({"bucket": pa.array(buckets.astype(np.int64)),
                     "block": pa.array(np.full(len(buckets), block, np.int64)),
                     "keys": _list_column(found[order], offsets)})


def shared_keys(bucket: pa.Table) -> pa.Table:
    """Tell every block which of its keys were sent more than once in all."""
    keys, _ = _flat(bucket, "keys")
    _, heads = _runs(keys)
    return _tell(bucket, np.diff(np.append(heads, len(keys))) > 1)


def _tell(bucket: pa.Table, wanted: np.ndarray) -> pa.Table:
    """Send the ``wanted`` ones of the distinct keys, in order, back to the blocks they came from."""
    keys, row = _flat(bucket, "keys")
    order, heads = _runs(keys)
    shared = np.zeros(len(keys), bool)
    shared[order] = np.repeat(wanted, np.diff(np.append(heads, len(keys))))
    order, rows, offsets = _lists(keys[shared], row[shared])
    return pa.table({"block": bucket["block"].take(pa.array(rows)),
                     "keys": _list_column(keys[shared][order], offsets)})


OWNED_KEYS = "bucket bigint, block bigint, keys array<bigint>, owners array<bigint>"


def owned_keys(block: int, keys: np.ndarray, owner: np.ndarray, n_buckets: int) -> pa.Table:
    """The distinct ``keys`` of a block by bucket, with the range of their owners.

    An owner is a row of two 32-bit numbers. A key is sent with the least of each
    number, and again with the greatest of each if they differ.
    """
    order, heads = _runs(keys)
    least = np.minimum.reduceat(owner[order], heads) if len(keys) else owner
    most = np.maximum.reduceat(owner[order], heads) if len(keys) else owner
    several = (least != most).any(axis=1)
    found = keys[order][heads]
    found, owner = np.concatenate([found, found[several]]), np.concatenate([least, most[several]])
    order, buckets, offsets = _lists(found, found.view(np.uint64) % np.uint64(n_buckets))
    return pa.table({"bucket": pa.array(buckets.astype(np.int64)),
                     "block": pa.array(np.full(len(buckets), block, np.int64)),
                     "keys": _list_column(found[order], offsets),
                     "owners": _list_column(owner[order].view(np.int64).ravel(), offsets)})


def keys_of_several(bucket: pa.Table) -> pa.Table:
    """Tell every block which of its keys have owners that differ in both numbers."""
    keys, _ = _flat(bucket, "keys")
    if not len(keys):
        return _tell(bucket, np.zeros(0, bool))
    order, heads = _runs(keys)
    owner = _flat(bucket, "owners")[0].view(np.int32).reshape(-1, 2)[order]
    return _tell(bucket, (np.minimum.reduceat(owner, heads) != np.maximum.reduceat(owner, heads)).all(axis=1))


def remove_repeated_passages(docs: DataFrame, width: int = 13, block_bytes: int = 4 << 20,
                             bucket_words: int = 1 << 20) -> DataFrame:
    """Remove every word covered by a window that also starts in an earlier document.

    A window is ``width`` consecutive words of one document (at least 8); earlier
    means a smaller ``doc_id``. All windows are judged on the input. Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by one space.

    Documents are dealt into blocks of about ``block_bytes`` of text by a hash of
    their id and text, and every exchange is between a block and the buckets of a hash, so
    a passage that a third of all documents share counts once per block.

    1. Anchors are windows of ``width - 6`` words at positions whose remainder by 7
       is in the difference cover. Two equal windows of ``width`` words always hold
       an anchor at the same distance from their starts, so windows without an
       anchor known elsewhere are unique and go no further.
    2. The rest extend to full windows, for which each bucket finds the least
       ``doc_id``.

    Windows are compared by a 64-bit hash within a bucket chosen by a second,
    independent hash, so the number of compared bits grows with the corpus.
    Null and empty texts give an empty text. Rows that repeat a ``doc_id`` are one
    document and do not remove each other. Documents without an id count as
    later than all others.
    """
    if width < COVER_PERIOD + 1:
        raise ValueError("width must be at least 8 words")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil(total / block_bytes) or 1
    n_buckets = math.ceil(total / (6 * bucket_words)) or 1
    blocks = texts.withColumn("block", block_of("doc_id", "text", n_blocks)).groupBy("block")

    def block_anchors(block: pa.Table) -> pa.Table:
        words = split_words(block["text"])
        starts, keys = _anchors(words, width)
        return block_keys(block["block"][0].as_py(), keys, _ids(block)[words.text[starts]], n_buckets)

    def window_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts = windows_inside(words, width)
        return starts, window_hashes(words.hash, list(range(width)), 2)[starts].view(np.int64)

    def block_windows(block: pa.Table, anchors: pa.Table) -> pa.Table:
        if not block.num_rows or not anchors.num_rows:
            return windows_type.empty_table()
        block = _sorted_block(block)
        words = split_words(block["text"])
        at, keys = _anchors(words, width)
        at = at[np.isin(keys, _flat(anchors, "keys")[0])]
        near = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(near, np.maximum(at - COVER_PERIOD + 1, 0), 1)
        np.add.at(near, at + 1, -1)
        starts, keys = window_keys(words)
        touched = np.cumsum(near)[starts] > 0
        starts, keys = starts[touched], keys[touched]
        order, heads = _runs(keys)
        first = order[heads]
        starts, keys = starts[first], keys[first]
        second = window_hashes(words.hash, list(range(width)), 3)[starts]
        order, buckets, offsets = _lists(keys, second % np.uint64(n_buckets))
        owner = _ids(block)[words.text[starts]]
        return pa.table({"bucket": pa.array(buckets.astype(np.int64)),
                         "block": pa.array(np.full(len(buckets), block["block"][0].as_py())),
                         "keys": _list_column(keys[order], offsets),
                         "owners": _list_column(owner[order], offsets)})

    def earliest_owners(bucket: pa.Table) -> pa.Table:
        keys, row = _flat(bucket, "keys")
        owners = _flat(bucket, "owners")[0]
        order = np.lexsort((owners, keys))
        heads = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])[:len(keys)])
        least = np.empty(len(keys), np.int64)
        least[order] = np.repeat(owners[order][heads], np.diff(np.append(heads, len(keys))))
        news = least < owners
        order, rows, offsets = _lists(keys[news], row[news])
        return pa.table({"block": bucket["block"].take(pa.array(rows)),
                         "keys": _list_column(keys[news][order], offsets),
                         "owners": _list_column(least[news][order], offsets)})

    def cut(block: pa.Table, earlier: pa.Table) -> pa.Table:
        if not block.num_rows:
            return kept_type.empty_table()
        block = _sorted_block(block)
        words, ids = split_words(block["text"]), _ids(block)
        starts, keys = window_keys(words)
        owner = ids[words.text[starts]]
        order, heads = _runs(keys)
        least = np.empty(len(keys), np.int64)
        least[order] = np.repeat(owner[order[heads]], np.diff(np.append(heads, len(keys))))
        if earlier.num_rows:
            known, _ = _flat(earlier, "keys")
            owners, _ = _flat(earlier, "owners")
            by_key = np.argsort(known)
            known, owners = known[by_key], owners[by_key]
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            least = np.where(known[place] == keys, np.minimum(least, owners[place]), least)
        repeated = starts[least < owner]
        cover = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + width, -1)
        keep = np.cumsum(cover)[:-1] == 0
        kept = []
        for i, text in enumerate(block["text"].to_pylist()):
            mine = keep[words.first[i]:words.first[i + 1]]
            tokens = (text or "").encode("utf-8").split()
            kept.append(b" ".join(tokens if mine.all() else compress(tokens, mine)).decode("utf-8"))
        count = np.diff(words.first)
        left = np.add.reduceat(np.append(keep, False), words.first[:-1]) * (count > 0)
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(count, pa.int64()),
                         "n_removed": pa.array(count - left, pa.int64()), "text": pa.array(kept, pa.string())})

    longs = pa.list_(pa.int64())
    windows_type = pa.schema({"bucket": pa.int64(), "block": pa.int64(), "keys": longs, "owners": longs})
    kept_type = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(),
                           "text": pa.string()})
    anchors = (blocks.applyInArrow(block_anchors, BLOCK_KEYS)
               .groupBy("bucket").applyInArrow(shared_keys, SHARED_KEYS))
    earliest = (blocks.cogroup(anchors.groupBy("block"))
                .applyInArrow(block_windows,
                              "bucket bigint, block bigint, keys array<bigint>, owners array<bigint>")
                .groupBy("bucket")
                .applyInArrow(earliest_owners, "block bigint, keys array<bigint>, owners array<bigint>"))
    return blocks.cogroup(earliest.groupBy("block")).applyInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")
