"""Mining hard negatives: rows of another label that score nearly as high as an anchor's positives."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libvault.session import saved, scratch_path, ship_package

_LEAF_ROWS, _FANOUT, _TILED = 64, 16, 3
_PACKED = "ids binary, labels binary, vectors binary, kind string"
_FOUND = "query int, vec_id bigint, score bigint"


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` with all rows of ``b``."""
    most = [max(-float(x.min(initial=0)), float(x.max(initial=0))) for x in (a, b)]
    if most[0] * most[1] * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def tile_order(labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = _LEAF_ROWS) -> np.ndarray:
    """Sort-tile-recursive order: by label, then in slabs along the coordinates that vary most."""
    axes = np.argsort(-vectors.astype(np.float64).var(0), kind="stable")[:_TILED] if len(vectors) else []
    order = np.argsort(labels, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
    for k, axis in enumerate(axes):
        tiles = []
        for rows in groups:
            rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
            slabs = math.ceil((len(rows) / leaf_rows) ** (1 / (len(axes) - k))) or 1
            size = math.ceil(len(rows) / slabs / leaf_rows) * leaf_rows or 1
            tiles += [rows[i:i + size] for i in range(0, len(rows), size)]
        groups = tiles
    return np.concatenate(groups)


@dataclass
class _Node:
    """A minimum bounding box over vectors and labels; leaves have rows, the others have children."""

    low: np.ndarray
    high: np.ndarray
    labels: tuple[int, int]
    children: list["_Node"]
    rows: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None


def build_tree(leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> _Node:
    """Stack packed leaves (ids, labels, vectors) under boxes of ``_FANOUT`` until one is left."""
    nodes = [_Node(v.min(0), v.max(0), (int(l.min()), int(l.max())), [], (i, l, v)) for i, l, v in leaves]
    while len(nodes) > 1:
        parts = [nodes[i:i + _FANOUT] for i in range(0, len(nodes), _FANOUT)]
        nodes = [_Node(np.min([n.low for n in p], 0), np.max([n.high for n in p], 0),
                       (min(n.labels[0] for n in p), max(n.labels[1] for n in p)), p) for p in parts]
    return nodes[0]


class Queries:
    """Query vectors that each seek the ``k`` best rows of their own, or of another, label in a score window."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool, k: int,
                 low: np.ndarray | None = None, high: np.ndarray | None = None):
        self.ids, self.labels, self.vectors, self.same_label, self.k = ids, labels, vectors, same_label, k
        extreme = np.iinfo(np.int64)
        self.low = np.full(len(ids), extreme.min) if low is None else low
        self.high = np.full(len(ids), extreme.max) if high is None else high

    def start(self) -> None:
        """Forget what was found; an empty place has the least score there is."""
        self.up, self.down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        self.score = np.full((len(self.ids), self.k), np.iinfo(np.int64).min)
        self.found = np.full((len(self.ids), self.k), np.iinfo(np.int64).max)

    def _worth(self, nodes: list[_Node], active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest score each box allows each query, and whether the box may hold a result."""
        low, high = np.stack([n.low for n in nodes]), np.stack([n.high for n in nodes])
        most = _products(self.up[active], high) + _products(self.down[active], low)
        least = _products(self.up[active], low) + _products(self.down[active], high)
        first, last = (np.array([n.labels[i] for n in nodes]) for i in (0, 1))
        own = self.labels[active][:, None]
        label = (first <= own) & (own <= last) if self.same_label else (first != own) | (last != own)
        # A row that ties with the last one found may have a smaller id, so only less is pruned.
        return most, (label & (most >= self.low[active][:, None]) & (least <= self.high[active][:, None])
                      & (most >= self.score[active, -1][:, None]))

    def _look_into(self, leaf: _Node, active: np.ndarray) -> None:
        ids, labels, vectors = leaf.rows
        score, own = _products(self.vectors[active], vectors), self.labels[active][:, None]
        fits = (labels == own) & (ids != self.ids[active][:, None]) if self.same_label else labels != own
        fits &= (score >= self.low[active][:, None]) & (score <= self.high[active][:, None])
        fits &= score >= self.score[active, -1][:, None]
        hit = np.flatnonzero(fits.any(1))
        if not len(hit):
            return
        rows = active[hit]
        score = np.concatenate([self.score[rows], np.where(fits[hit], score[hit], np.iinfo(np.int64).min)], 1)
        found = np.concatenate([self.found[rows], np.where(fits[hit], ids, np.iinfo(np.int64).max)], 1)
        # Bitwise complement reverses the order of all integers without overflow.
        best = np.lexsort((found, ~score), axis=1)[:, :self.k]
        self.score[rows] = np.take_along_axis(score, best, 1)
        self.found[rows] = np.take_along_axis(found, best, 1)

    def search(self, root: _Node) -> None:
        """Best-first: open the box with the highest possible score next, for the queries it can still serve."""
        count, queue = 0, [(0, 0, root, np.arange(len(self.ids)))]
        while queue:
            _, _, node, active = heapq.heappop(queue)
            active = active[self._worth([node], active)[1][:, 0]]
            if not len(active):
                continue
            if node.rows is not None:
                self._look_into(node, active)
                continue
            most, worth = self._worth(node.children, active)
            for i, child in enumerate(node.children):
                if worth[:, i].any():
                    count += 1
                    heapq.heappush(queue, (-int(most[worth[:, i], i].max()), count, child, active[worth[:, i]]))

    def results(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.found != np.iinfo(np.int64).max)
        return pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(self.found[query, place]), pa.array(self.score[query, place])],
            ["query", "vec_id", "score"])


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of rows without a null or non-finite value in them."""
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        vector.alias("embedding"))


def pack_vectors(rows: DataFrame, width: int, scale: float = 256.0, tree_rows: int = 65_536) -> DataFrame:
    """Pack usable vectors of up to ``width`` components into R-tree leaves, in sort-tile-recursive order.

    Each task orders up to ``tree_rows`` rows at a time. A component becomes
    ``floor(scale * x)``; shorter vectors are filled up with zeros.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, tree_rows):
                part = batch.slice(at, tree_rows)
                if held and sum(b.num_rows for b in held) + part.num_rows > tree_rows:
                    yield leaves(held)
                    held = []
                held.append(part)
        if held:
            yield leaves(held)

    def leaves(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        lists = table["embedding"].combine_chunks()
        size = lists.value_lengths().to_numpy(zero_copy_only=False)
        vectors = np.zeros((len(ids), width), np.int64)
        vectors[np.repeat(np.arange(len(ids)), size),
                np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = np.floor(
            scale * lists.flatten().to_numpy(zero_copy_only=False))
        small = np.result_type(np.min_scalar_type(vectors.min(initial=-1)), np.min_scalar_type(-abs(vectors.max(initial=0)) - 1))
        vectors = vectors.astype(small)
        order = tile_order(labels, vectors)
        cuts = [order[i:i + _LEAF_ROWS] for i in range(0, len(order), _LEAF_ROWS)]
        return pa.RecordBatch.from_arrays(
            [*[pa.array([x[c].tobytes() for c in cuts], pa.binary()) for x in (ids, labels, vectors)],
             pa.array([small.str] * len(cuts))], ["ids", "labels", "vectors", "kind"])

    return rows.mapInArrow(pack, _PACKED)


def _leaf_arrays(ids: bytes, labels: bytes, vectors: bytes, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(labels, np.int64), np.frombuffer(vectors, kind).reshape(len(found), -1)


def _best_rows(packed: DataFrame, queries: Queries) -> DataFrame:
    """(query, vec_id, score, place): the best rows of each query over all leaves, place 1 first."""
    shared = packed.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        own.start()
        for batch in batches:
            if batch.num_rows:
                own.search(build_tree([_leaf_arrays(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]))
        yield own.results()

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (packed.mapInArrow(search, _FOUND).withColumn("place", F.row_number().over(best))
            .filter(F.col("place") <= queries.k))


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        window: tuple[int, int] = (80, 100), block_anchors: int = 8192) -> DataFrame:
    """The best-scoring rows of other labels within a score window below each anchor's positives.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` has the ``vec_id`` of
    the rows to search for. A score is the inner product with the anchor, in integers
    (see :func:`pack_vectors`). Higher scores come first, ties by smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label. Negatives of a
    positive are the first ``negatives`` rows of other labels with a score between the two
    percentages of ``window`` of the positive's. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    The rows are packed once, by sort-tile-recursive order, into R-trees whose boxes
    bound every coordinate, and so every inner product. A best-first search skips boxes
    without the label sought, outside the window, or strictly below the last result so
    far; it is exact. Anchors are searched in blocks of about ``block_anchors``, the only
    rows that reach the driver; each block passes over all trees once for positives and
    once for negatives.

    Rows with a null id, label or vector, or a null or non-finite component, take no
    part. An anchor listed twice, or with several rows, is searched once, by the row with
    the greatest label, then vector. Other repeated rows count as often as they occur.
    An empty table gives no rows. Scores must fit 64 bits.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = usable_vectors(rows)
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    packed = saved(pack_vectors(usable, width), "packed-vectors")
    asked = anchors.select(F.col("vec_id").cast("bigint").alias("vec_id")).distinct()
    known = usable.join(asked, "vec_id", "left_semi").groupBy("vec_id").agg(
        F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    chosen = saved(pack_vectors(known, width), "anchors")
    total = chosen.agg(F.sum(F.octet_length("ids") / 8)).first()[0] or 0
    n_blocks = math.ceil(total / block_anchors) or 1
    target = scratch_path(spark, "hard-negatives")
    for block in range(n_blocks):
        own = chosen.filter(F.pmod(F.xxhash64("ids"), F.lit(n_blocks)) == block).collect()
        found = _mine_block(packed, [_leaf_arrays(*row) for row in own], positives, negatives, window)
        found.write.mode("append").parquet(target)
    return spark.read.schema(found.schema).parquet(target)


def _mine_block(packed: DataFrame, own: list[tuple[np.ndarray, np.ndarray, np.ndarray]], positives: int,
                negatives: int, window: tuple[int, int]) -> DataFrame:
    none = np.zeros(0, np.int64)
    ids, labels, vectors = (np.concatenate([leaf[i] for leaf in own]) if own else none for i in range(3))
    near = none, none, none
    if own:
        rows = _best_rows(packed, Queries(ids, labels, vectors, True, positives)).collect()
        near = tuple(np.array([r[c] for r in rows], np.int64) for c in ("query", "vec_id", "score"))
    of, positive, score = near
    spark = packed.sparkSession
    pairs = spark.createDataFrame(pa.table({
        "query": pa.array(range(len(of)), pa.int32()), "anchor_id": ids[of], "positive_id": positive,
        "positive_score": score}))
    low, high = (window[0] * score + 99) // 100, window[1] * score // 100
    found = (_best_rows(packed, Queries(ids[of], labels[of], vectors[of], False, negatives, low, high)) if len(of)
             else spark.createDataFrame([], _FOUND + ", place int"))
    return found.join(F.broadcast(pairs), "query").select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
