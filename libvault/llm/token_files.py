"""Writing token ids as packed matrices that a training loader can read row by row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault.llm.packing import cut_documents
from libvault.llm.tokens import END_OF_DOCUMENT, encoder, tokenizer_file
from libvault.session import saved, ship_package

_LAYOUT = ("ids binary, cumulative_lengths array<int>, position_resets array<int>, "
           "doc_ids array<bigint>, starts array<bigint>")
_ROWS_AT_ONCE = 512


class CapacityTree:
    """A segment tree over room left: which is the least room that still fits a piece?

    Leaf ``c`` holds the open rows with room for ``c`` ids; inner nodes count them.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node //= 2

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``need``."""
        node = need + self.size
        if not self.count[node]:
            # Climb to the first right neighbour with rows, then go down to its least leaf.
            while node > 1 and (node % 2 or not self.count[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put pieces, longest first, into the fullest row that has room; rows of piece numbers."""
    tree, rows = CapacityTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[piece])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(piece)
        if room > lengths[piece]:
            tree.add(room - lengths[piece], row)
    return rows


def write_token_matrices(docs: DataFrame, length: int = 2048, tokenizer: str | None = None,
                         path: str | None = None, block_pieces: int = 4096) -> DataFrame:
    """Pack documents into rows of ``length`` ids, write them as Parquet, and return the table.

    Each row has ``ids`` (``length`` little-endian unsigned 32-bit values, filled up
    with id 0), ``cumulative_lengths`` (0, then the end of each segment; the last is
    where filling starts), ``position_resets`` (where positions restart at 0: the
    start of each segment), and ``doc_ids`` and ``starts``, which say what part of
    which document a segment is. ``row_id`` is unique.

    Documents longer than a row are cut, without loss. Every task packs its own
    documents by best fit decreasing in blocks of ``block_pieces``, so a block's
    memory is bounded and no document moves between tasks. Null and empty texts
    are a lone final id; repeated rows are packed again; an empty table gives none.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_file())
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple] = []
        for table in cut_documents(batches, encoder(definition.value), length):
            pieces += zip(*(table[c].to_pylist() for c in ("doc_id", "start", "length", "ids")))
            while len(pieces) >= block_pieces:
                yield from matrix(pieces[:block_pieces])
                pieces = pieces[block_pieces:]
        if pieces:
            yield from matrix(pieces)

    def matrix(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        fill = np.full(length, END_OF_DOCUMENT, "<u4").tobytes()
        packed = best_fit_decreasing([p[2] for p in pieces], length)
        # A few rows at a time go back to Spark, which holds each batch more than once.
        for at in range(0, len(packed), _ROWS_AT_ONCE):
            yield rows_of(pieces, packed[at:at + _ROWS_AT_ONCE], fill)

    def rows_of(pieces: list[tuple], rows: list[list[int]], fill: bytes) -> pa.RecordBatch:
        ends = [np.cumsum([0] + [pieces[i][2] for i in row]).tolist() for row in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array([b"".join(pieces[i][3] for i in row) + fill[4 * end[-1]:]
                       for row, end in zip(rows, ends)], pa.binary()),
             pa.array(ends, pa.list_(pa.int32())), pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
             pa.array([[pieces[i][0] for i in row] for row in rows], pa.list_(pa.int64())),
             pa.array([[pieces[i][1] for i in row] for row in rows], pa.list_(pa.int64()))],
            ["ids", "cumulative_lengths", "position_resets", "doc_ids", "starts"])

    packed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                         ).mapInArrow(pack, _LAYOUT)
    return saved(packed.withColumn("row_id", F.monotonically_increasing_id()), "token-matrices", path)


def segments(matrices: DataFrame) -> DataFrame:
    """One row per segment of written matrices: ``doc_id``, ``start``, ``length``, ``row_id``, ``offset``, ``ids``."""
    parts = F.arrays_zip(F.col("doc_ids").alias("doc_id"), F.col("starts").alias("start"),
                         F.col("position_resets").alias("offset"),
                         F.slice("cumulative_lengths", 2, F.size("doc_ids")).alias("end"))
    rows = matrices.select("row_id", "ids", F.inline(parts))
    size = F.col("end") - F.col("offset")
    return rows.select("doc_id", "start", size.cast("bigint").alias("length"), "row_id",
                       F.col("offset").cast("bigint").alias("offset"),
                       F.substring("ids", 4 * F.col("offset") + 1, 4 * size).alias("ids"))
