"""Packing documents into fixed-length training sequences with hardly any padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault.llm.tokens import END_OF_DOCUMENT, Encoder, encoder, tokenizer_file
from libvault.llm.words import parts_of
from libvault.session import ship_package

PIECE = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_PART_BYTES = 1 << 20


def cut_documents(batches: Iterator[pa.RecordBatch], encode: Encoder, length: int) -> Iterator[pa.Table]:
    """Cut documents (``doc_id``, ``text``) into pieces of ``length`` ids and a shorter last one.

    A document is its text's ids and a final id 0; a null text has that id only. Pieces have
    the columns of ``PIECE``, with ids as little-endian unsigned 32-bit values.
    """
    for batch in batches:
        for part in parts_of(batch["text"], _PART_BYTES) if batch.num_rows else ():
            docs, (found, bounds) = batch[part], encode(batch["text"][part])
            n = np.arange(docs.num_rows)
            ids = np.full(len(found) + len(n), END_OF_DOCUMENT, "<u4")
            ids[np.arange(len(found)) + np.repeat(n, np.diff(bounds))] = found
            first = bounds + np.arange(len(bounds))
            tokens = np.diff(first)
            pieces = -(-tokens // length)
            row = np.repeat(n, pieces)
            start = length * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            at = np.append(first[row] + start, len(ids))
            yield pa.table({
                "doc_id": docs["doc_id"].take(pa.array(row)), "start": start, "length": np.diff(at), "doc_tokens": tokens[row],
                "ids": pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(4 * at), pa.py_buffer(ids)])})


def fillings(length: int) -> np.ndarray:
    """Every way to fill a window with two or three pieces, as rows of lengths (0: none).

    Triples take their least piece from every sixteenth of the window only, which
    keeps the table small; the solver needs pairs far more often.
    """
    a = np.arange(1, length // 2 + 1)
    pairs = np.stack([a, length - a, 0 * a], 1)
    step = max(1, length // 16)
    triples = [np.stack([np.full(len(b), s), b, length - s - b], 1)
               for s in range(step, length // 3 + 1, step) for b in [np.arange(s, (length - s) // 2 + 1)]]
    return np.concatenate([pairs, *triples])


def solve_counts(ways: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each way to meet the histogram.

    Multiplicative updates keep every count at zero or above and never raise the
    squared error.
    """
    def met(x: np.ndarray) -> np.ndarray:
        out = np.bincount(ways.ravel(), np.repeat(x, ways.shape[1]), len(histogram))
        out[0] = 0
        return out

    wanted = histogram.astype(float).copy()
    wanted[0] = 0
    goal = wanted[ways].sum(1)
    x = np.where(goal > 0, 1.0, 0.0) * wanted.sum() / max(len(ways), 1)
    for _ in range(rounds):
        x *= goal / np.maximum(met(x)[ways].sum(1), 1e-12)
    return x


class PackingPlan:
    """Where the pieces of each length go, by their rank among pieces of that length.

    ``runs`` has a row (length, first rank, first sequence, offset) for each slot of
    each way in use: consecutive ranks take the slot in consecutive sequences.
    Pieces beyond their length's runs are laid end to end, cut where a window ends.
    """

    def __init__(self, length: int, histogram: np.ndarray):
        self.length = length
        left = histogram.astype(np.int64).copy()
        used = np.zeros_like(left)
        runs, sequence = [(length, 0, 0, 0)], int(left[length])
        used[length], left[length] = left[length], 0
        ways = fillings(length)
        counts = solve_counts(ways, left)
        for w in np.argsort(-counts, kind="stable"):
            way = ways[w][ways[w] > 0]
            sizes, times = np.unique(way, return_counts=True)
            n = int(min(np.ceil(counts[w]), (left[sizes] // times).min()))
            if n <= 0:
                continue
            offset = 0
            for size in way.tolist():
                runs.append((size, int(used[size]), sequence, offset))
                used[size] += n
                left[size] -= n
                offset += size
            sequence += n
        self.used = used
        self.runs = np.array(sorted(runs), np.int64)
        self.rest_sequence = sequence
        # Tokens of shorter leftover pieces come after those of longer ones.
        tokens = (left * np.arange(len(left)))[::-1]
        self.rest_start = (np.cumsum(tokens) - tokens)[::-1]

    def place(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        span = np.int64(1) << np.int64(44)
        run = np.searchsorted(self.runs[:, 0] * span + self.runs[:, 1], size * span + rank, "right") - 1
        run = self.runs[np.maximum(run, 0)]
        at = self.rest_start[size] + (rank - self.used[size]) * size
        rest = rank >= self.used[size]
        return (np.where(rest, self.rest_sequence + at // self.length, run[:, 2] + rank - run[:, 1]),
                np.where(rest, at % self.length, run[:, 3]))


def place_pieces(pieces: pa.Table, length: int) -> pa.Table:
    """Put pieces into sequences, cutting some at window ends; adds ``sequence_id`` (from 0) and ``offset``."""
    size = pieces["length"].to_numpy()
    plan = PackingPlan(length, np.bincount(size, minlength=length + 1))
    order = np.argsort(size, kind="stable")
    ordered = size[order]
    rank = np.empty_like(size)
    rank[order] = np.arange(len(size)) - np.searchsorted(ordered, ordered)
    sequence, offset = plan.place(size, rank)
    first = np.minimum(size, length - offset)
    cut = np.flatnonzero(first < size)
    row = np.concatenate([np.arange(len(size)), cut])
    skipped = np.concatenate([np.zeros(len(size), np.int64), first[cut]])
    kept = np.concatenate([first, (size - first)[cut]])
    ids = pieces["ids"].to_pylist()
    return pa.table({
        "doc_id": pieces["doc_id"].take(pa.array(row)), "start": pieces["start"].to_numpy()[row] + skipped, "length": kept,
        "doc_tokens": pieces["doc_tokens"].take(pa.array(row)),
        "ids": pa.array([ids[i][4 * a:4 * (a + n)] for i, a, n in zip(row.tolist(), skipped.tolist(), kept.tolist())], pa.large_binary()),
        "sequence_id": np.concatenate([sequence, sequence[cut] + 1]),
        "offset": np.concatenate([offset, np.zeros(len(cut), np.int64)])})


def pack_documents(docs: DataFrame, length: int = 1024, tokenizer: str | None = None,
                   special_as_text: bool = False, block_ids: int = 2_000_000) -> DataFrame:
    """Pack all documents into sequences of ``length`` ids; only the last one of each task can have room left.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset`` in the sequence.
    ``tokenizer`` is a definition as :func:`tokenizer_file` returns it; ``special_as_text`` is
    explained at :func:`~libvault.llm.tokens.encoder`.

    Every task packs the documents it reads, ``block_ids`` ids at a time, so no text or id moves
    between tasks and memory is bounded. Whole windows of a document fill sequences of their own.
    The lengths of the last pieces form a histogram, for which each two- or three-piece filling
    gets a count by non-negative least squares. What rounding leaves over is laid end to end
    and cut at window ends; what does not fill a sequence goes on into the next block.
    Sequence ids are unique and grow within a task, with gaps between tasks.

    Null and empty texts are packed as a lone final id; repeated rows and rows
    without an id are packed like any others.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_file())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        held: list[pa.Table] = []

        def place(last: bool) -> pa.Table:
            nonlocal next_id
            placed = place_pieces(pa.concat_tables(held), length)
            held.clear()
            sequence = placed["sequence_id"].to_numpy()
            open_ = placed["length"].to_numpy()[sequence == sequence.max()].sum() < length
            if open_ and not last:
                full = sequence < sequence.max()
                held.append(placed.filter(pa.array(~full)).drop(["sequence_id", "offset"]))
                placed, sequence = placed.filter(pa.array(full)), sequence[full]
            placed = placed.set_column(5, "sequence_id", pa.array(sequence + next_id))
            next_id += int(sequence.max(initial=-1)) + 1
            return placed.cast(pa.schema([f.with_type(pa.binary()) if f.name == "ids" else f for f in placed.schema]))

        for pieces in cut_documents(batches, encoder(definition.value, special_as_text), length):
            held.append(pieces)
            if sum(pc.sum(table["length"]).as_py() for table in held) >= block_ids:
                yield from place(False).to_batches()
        if held:
            yield from place(True).to_batches()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(pack, PIECE + ", sequence_id bigint, offset bigint")
