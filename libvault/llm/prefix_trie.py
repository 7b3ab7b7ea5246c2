"""The trie of shared conversation beginnings, and how many tokens sharing them would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libvault.llm.words import mix
from libvault.operators.common import with_sequence
from libvault.session import saved, ship_package

_LEAD = 64
_PARTIAL = "d1 bigint, d2 bigint, p1 bigint, p2 bigint, depth bigint, words bigint, conv_id bigint, n_convs bigint"
_ENDS = pa.schema([("d1", pa.int64()), ("d2", pa.int64()), ("ends_sha256", pa.string())])
_SUMS = "d1 bigint, d2 bigint, n_leaves bigint, saved_tokens bigint"


class SlotTable:
    """A minimal perfect hash: ``n`` distinct 128-bit digests take the slots 0 to ``n - 1``.

    Each level hashes what is left into twice as many places; digests alone in their
    place get the next slots, the others go on to the next level. Every slot keeps
    its digest, so a look-up is verified and an unknown digest is told from a known one.
    """

    def __init__(self, digests: np.ndarray):
        self.keys = np.zeros((len(digests), 2), np.uint64)
        self.levels: list[np.ndarray] = []
        left, used = digests, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(place, minlength=2 * len(left) + 1) == 1
            slot = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.levels.append(slot)
            settled = alone[place]
            self.keys[slot[place[settled]]] = left[settled]
            left, used = left[~settled], used + int(alone.sum())

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = mix(digests[:, 0] ^ mix(digests[:, 1] + np.uint64(level)))
        return (mixed % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for unknown ones."""
        out = np.full(len(digests), -1, np.int64)
        open_ = np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            if not len(open_):
                break
            slot = slots[self._place(digests[open_], level, len(slots))]
            right = (slot >= 0) & (self.keys[slot] == digests[open_]).all(1)
            out[open_[right]] = slot[right]
            open_ = open_[~right]
        return out


def _pairs(table: pa.Table, first: str, second: str) -> np.ndarray:
    return np.stack([table[c].to_numpy().astype(np.int64).view(np.uint64) for c in (first, second)], 1)


class _Shard:
    """The nodes that one shard's stretches of conversations pass through, in numbered slots."""

    def __init__(self, rows: pa.Table):
        conv, chunk, place = (rows[c].to_numpy() for c in ("conv_id", "chunk", "position"))
        order = np.lexsort((place, chunk, conv))
        conv, chunk, place = conv[order], chunk[order], place[order]
        running = np.bitwise_xor.accumulate(_pairs(rows, "x1", "x2")[order], axis=0)
        head = np.concatenate([[True], (conv[1:] != conv[:-1]) | (chunk[1:] != chunk[:-1])])
        before = np.concatenate([np.zeros((1, 2), np.uint64), running[:-1]])
        digest = running ^ before[np.flatnonzero(head)][np.cumsum(head) - 1]
        parent = np.concatenate([np.zeros((1, 2), np.uint64), digest[:-1]])
        parent[head] = 0
        # What an earlier stretch of the conversation hands on is a parent here, but no node.
        own = ~rows["carried"].to_numpy()[order]
        self.conv, self.depth, self.digest = conv[own], place[own] + 1, digest[own]
        self.parent, words = parent[own], rows["words"].to_numpy()[order][own]
        distinct = self.digest[np.lexsort(self.digest.T)]
        distinct = distinct[np.concatenate([[True], (distinct[1:] != distinct[:-1]).any(1)])[:len(distinct)]]
        self.table = SlotTable(distinct)
        self.slot = self.table.find(self.digest)
        n = len(distinct)
        # Any conversation through a node tells its depth, words and parent.
        self.node_depth, self.node_words = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.node_parent = np.zeros((n, 2), np.uint64)
        self.node_depth[self.slot], self.node_words[self.slot] = self.depth, words
        self.node_parent[self.slot] = self.parent

    def counts(self) -> pa.Table:
        least = np.full(len(self.table.keys), np.iinfo(np.int64).max)
        np.minimum.at(least, self.slot, self.conv)
        keys, parent = self.table.keys.view(np.int64), self.node_parent.view(np.int64)
        return pa.table({"d1": keys[:, 0], "d2": keys[:, 1], "p1": parent[:, 0], "p2": parent[:, 1],
                         "depth": self.node_depth, "words": self.node_words, "conv_id": least,
                         "n_convs": np.bincount(self.slot, minlength=len(least)).astype(np.int64)})

    def subtree_sums(self, added: pa.Table, chunk_turns: int) -> pa.Table:
        """Sums of ``added`` values over each node's subtree, as far as this shard has it."""
        keys = self.table.keys.view(np.int64)
        sums = np.zeros((len(keys), 2), np.int64)
        at = self.table.find(_pairs(added, "d1", "d2"))
        np.add.at(sums, at, np.stack([added[c].to_numpy() for c in ("n_leaves", "saved_tokens")], 1))
        # Above a stretch's first node, what the stretch adds up to is handed on separately.
        up = np.where((self.node_depth - 1) % chunk_turns == 0, -1, self.table.find(self.node_parent))
        order = np.argsort(-self.node_depth, kind="stable")
        bounds = np.flatnonzero(np.diff(self.node_depth[order])) + 1
        for level in np.split(order, bounds):
            level = level[up[level] >= 0]
            np.add.at(sums, up[level], sums[level])
        return pa.table({"d1": keys[:, 0], "d2": keys[:, 1], "n_leaves": sums[:, 0], "saved_tokens": sums[:, 1]})


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each group's comma-joined ids; rows come sorted, so one state is kept at a time."""
    key, state = None, hashlib.sha256()
    done: list[tuple] = []

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_pylist([{"d1": a, "d2": b, "ends_sha256": text} for a, b, text in done], _ENDS)
        done.clear()
        return out

    for batch in batches:
        if not batch.num_rows:
            continue
        d = np.stack([batch["d1"].to_numpy(), batch["d2"].to_numpy()], 1)
        cuts = np.flatnonzero((d[1:] != d[:-1]).any(1)) + 1
        ids = batch["conv_id"].to_pylist()
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            text, own = ",".join(map(str, ids[a:b])).encode(), tuple(d[a].tolist())
            if own == key:
                state.update(b"," + text)
                continue
            if key is not None:
                done.append((*key, state.hexdigest()))
            key, state = own, hashlib.sha256(text)
        yield rows()
    if key is not None:
        done.append((*key, state.hexdigest()))
        yield rows()


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """Digests and word counts of all turns with their ``position`` in the conversation, from 0."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    small = saved(turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"),
        F.substring(text, 1, _LEAD).alias("lead"), F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit("second"), text, role).alias("h2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words")), "turns")
    numbered = with_sequence(small, ["conv_id", "turn", "role", "lead", "h1", "h2"]).select(
        "conv_id", "seq", "h1", "h2", "words")
    first = numbered.groupBy("conv_id").agg(F.min("seq").alias("first"))
    position = F.col("seq") - F.col("first")
    return numbered.join(first, "conv_id").select(
        "conv_id", position.alias("position"), F.xxhash64(position, "h1").alias("x1"),
        F.xxhash64("h2", position).alias("x2"), "words")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = 4096,
                      shard_rows: int = 200_000) -> DataFrame:
    """Every distinct beginning of a conversation as a node of a trie, with what sharing it saves.

    ``turns`` has ``conv_id``, ``turn`` (of any type with an order), ``role`` and ``text``;
    ``conversations`` may name further ``conv_id`` that have no turns. Per node:

    * ``conv_id``: the least conversation that begins so; ``depth``: turns from the root;
      ``parent_conv_id``: the same of the node above (null for the root);
    * ``n_convs``: conversations that begin so; ``n_children``: distinct next turns;
      ``n_leaves``: nodes without children in the subtree, which includes its top;
    * ``saved_tokens``: words that need not be stored or computed again in the subtree:
      each node's words for all its conversations but one;
    * ``ends_sha256``: SHA-256 of the conversations that end there, ascending, comma-joined.

    A beginning is known by a 128-bit digest, the exclusive or of its turns' digests with
    their positions. Conversations, cut into stretches of ``chunk_turns`` turns, are dealt
    into shards of about ``shard_rows`` turns. Each shard numbers its distinct beginnings
    by a minimal perfect hash, counts in flat arrays by slot, and adds values up from
    parent to parent, deepest first; Spark adds up the shards. So neither a very common
    first turn nor a very long conversation ends up in one task. Ids that end at one node
    are streamed through one digest in order, with one state in memory.

    A null role or text counts as empty. A null ``turn`` comes first. Turns with the same
    number are taken by role, then by the first characters of their text, then by digest;
    repeated rows are turns of their own. Rows without ``conv_id`` form one conversation
    without an id and are left out. No conversations give no nodes, not even a root.
    """
    ship_package(turns.sparkSession)
    chunk = F.floor(F.col("position") / chunk_turns).cast("bigint")
    rows = saved(_numbered_turns(turns.filter("conv_id is not null")).withColumn("chunk", chunk), "numbered-turns")
    n_shards = rows.count() // shard_rows + 1

    def shard(conv: Column, part: Column) -> Column:
        return F.pmod(F.xxhash64(conv, part), F.lit(n_shards)).alias("shard")

    # Long conversations: each later stretch starts from the digest of all turns before it.
    in_turn = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    many = rows.filter(F.col("chunk") > 0).select("conv_id").distinct()
    carried = saved(rows.join(many, "conv_id", "left_semi").groupBy("conv_id", "chunk")
                    .agg(F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2"))
                    .select("conv_id", "chunk", F.bit_xor("x1").over(in_turn).alias("x1"),
                            F.bit_xor("x2").over(in_turn).alias("x2")).filter("chunk > 0"), "stretches")
    stretches = rows.withColumn("carried", F.lit(False)).unionByName(carried.select(
        "conv_id", (F.col("chunk") * chunk_turns - 1).alias("position"), "x1", "x2", F.lit(0).cast("bigint").alias("words"),
        "chunk", F.lit(True).alias("carried"))).withColumn("shard", shard(F.col("conv_id"), F.col("chunk")))

    partial = stretches.groupBy("shard").applyInArrow(lambda table: _Shard(table).counts(), _PARTIAL)
    nodes = saved(partial.groupBy("d1", "d2").agg(
        *[F.min(c).alias(c) for c in ("p1", "p2", "depth", "words", "conv_id")], F.sum("n_convs").alias("n_convs")), "nodes")
    children = (nodes.filter("depth > 1").groupBy(F.col("p1").alias("d1"), F.col("p2").alias("d2"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = saved(nodes.join(children, ["d1", "d2"], "left").fillna(0, ["n_children"]), "node-table")

    own_chunk = F.floor((F.col("depth") - 1) / chunk_turns).cast("bigint")
    own = nodes.select("d1", "d2", "conv_id", own_chunk.alias("chunk"),
                       (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
                       ).filter("n_leaves > 0 or saved_tokens > 0")
    from_below = Window.partitionBy("conv_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, 0)
    later = own.filter("chunk > 0").groupBy("conv_id", "chunk").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    handed_up = carried.join(later, ["conv_id", "chunk"], "left").select(
        F.col("x1").alias("d1"), F.col("x2").alias("d2"), "conv_id", (F.col("chunk") - 1).alias("chunk"),
        *[F.coalesce(F.sum(c).over(from_below), F.lit(0)).alias(c) for c in ("n_leaves", "saved_tokens")])
    added = own.unionByName(handed_up).withColumn("shard", shard(F.col("conv_id"), F.col("chunk")))

    def add_up(table: pa.Table, values: pa.Table) -> pa.Table:
        return _Shard(table).subtree_sums(values, chunk_turns)

    sums = (stretches.groupBy("shard").cogroup(added.groupBy("shard")).applyInArrow(add_up, _SUMS)
            .groupBy("d1", "d2").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    ends = rows.groupBy("conv_id").agg(F.bit_xor("x1").alias("d1"), F.bit_xor("x2").alias("d2"))
    if conversations is not None:
        silent = (conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id is not null")
                  .distinct().join(ends.select("conv_id"), "conv_id", "left_anti"))
        zero = F.lit(0).cast("bigint")
        ends = ends.unionByName(silent.select("conv_id", zero.alias("d1"), zero.alias("d2")))
    ends = saved(ends, "conversation-ends")
    ending = (ends.repartition("d1", "d2").sortWithinPartitions("d1", "d2", "conv_id")
              .mapInArrow(_digest_ids, "d1 bigint, d2 bigint, ends_sha256 string"))

    top = nodes.filter("depth = 1").agg(F.count(F.lit(1)).alias("n_children"))
    whole = own.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_leaves", "saved_tokens")])
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
            .join(F.broadcast(top)).join(F.broadcast(whole)))
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    root = root.select(zero.alias("d1"), zero.alias("d2"), "conv_id", zero.alias("depth"), none.alias("parent_conv_id"),
                       "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")
    above = nodes.filter("n_children > 0").select(F.col("d1").alias("p1"), F.col("d2").alias("p2"),
                                                  F.col("conv_id").alias("above"))
    least = F.broadcast(ends.agg(F.min("conv_id").alias("least")))
    below = (nodes.join(sums, ["d1", "d2"]).join(above, ["p1", "p2"], "left").join(least)
             .withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.col("least")).otherwise(F.col("above"))))
    return (below.select(*root.columns).unionByName(root).join(ending, ["d1", "d2"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())))
            .drop("d1", "d2"))
