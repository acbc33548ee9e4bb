"""The trie of turn sequences that conversations begin with.

A node stands for a distinct sequence of first turns; its digest is a chain over
the turns' digests, so texts are read once and never shuffled. Counts of members and
children are plain aggregates over digests. Sums over subtrees need the tree: every
node belongs to the smallest conversation that reaches it, and that conversation
carries the node's values up its own path. A task works through its conversations in
shards of bounded size. Each shard gives its distinct digests slots by a minimal
perfect hash, scatters the values into flat arrays and adds them up through the
parents' slots, deepest nodes first. Shards of one subtree may lie in different
tasks; their partial sums are added by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.codes import mix
from encore.llm.storage import stored

ROOT = bytes(16)
SHARD_STEPS = 1 << 18
IDS_TOGETHER_BITS = 12


class SlotTable:
    """A minimal perfect hash: each of n distinct 16-byte keys has its own slot in 0..n-1.

    On every level the remaining keys are hashed into twice as many places. A key that
    is alone in its place keeps it; the others go on to the next level. Slots count
    the kept places in order. The keys are stored by slot, so a lookup can tell a
    foreign key from its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.empty_like(keys)
        left, taken = keys, 0
        while len(left):
            at = self._place(left, len(self.levels), 2 * len(left))
            kept = np.bincount(at, minlength=2 * len(left)) == 1
            slots = taken + np.cumsum(kept) - 1
            alone = kept[at]
            self.keys[slots[at[alone]]] = left[alone]
            self.levels.append((kept, slots))
            left, taken = left[~alone], taken + int(alone.sum())

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the table doesn't hold."""
        out = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        for level, (kept, slots) in enumerate(self.levels):
            at = self._place(keys[pending], level, len(kept))
            hit = kept[at]
            found = slots[at[hit]]
            same = (self.keys[found] == keys[pending[hit]]).all(axis=1)
            out[pending[hit]] = np.where(same, found, -1)
            pending = pending[~hit]
        return out


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def subtree_sums(
    nodes: list[bytes], parents: list[bytes], depths: np.ndarray, values: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Distinct nodes of a shard and, for each, the values of its subtree (rows of ``values``) added up."""
    distinct = list(dict.fromkeys(nodes))
    table = SlotTable(_words(distinct))
    slot = table.slots(_words(nodes))
    sums = np.zeros((len(distinct), values.shape[1]), np.int64)
    np.add.at(sums, slot, values)
    parent_slot = np.full(len(distinct), -1, np.int64)
    parent_slot[slot] = table.slots(_words(parents))
    depth = np.zeros(len(distinct), np.int64)
    depth[slot] = depths
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        inner = level[parent_slot[level] >= 0]
        np.add.at(sums, parent_slot[inner], sums[inner])
    by_slot: list[bytes] = [b""] * len(distinct)
    for digest, at in zip(distinct, table.slots(_words(distinct)).tolist()):
        by_slot[at] = digest
    return by_slot, sums


def _walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and node on its path; rows come sorted by conversation and turn."""
    current, depth, node = None, 0, ROOT
    for batch in batches:
        nodes, parents, depths = [], [], []
        for conv, said in zip(batch["conv_id"].to_pylist(), batch["said"].to_pylist()):
            if said is None:  # the row that opens a conversation stands for the root
                current, depth, node, parent = conv, 0, ROOT, None
            else:
                depth, parent = depth + 1, node
                node = hashlib.blake2b(node + said, digest_size=16).digest()
            nodes.append(node)
            parents.append(parent)
            depths.append(depth)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(depths, pa.int32()), pa.array(nodes, pa.binary()),
             pa.array(parents, pa.binary()), batch["chars"]],
            ["conv_id", "depth", "node", "parent", "chars"],
        )


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, depth, node, parent and the last text's length for every prefix of every conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"), 256))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("kind"), "turn", said.alias("said"), F.length(text).cast("long").alias("chars")
    )
    openings = conversations.select("conv_id").where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(None).cast("binary").alias("said"), F.lit(0).cast("long").alias("chars"),
    )
    in_order = rows.unionByName(openings).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "said")
    return in_order.mapInArrow(_walk, "conv_id bigint, depth int, node binary, parent binary, chars bigint")


def _carry_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial subtree sums per node; rows come sorted by conversation, deepest node first.

    A conversation may be longer than a shard. What its own nodes have added so far
    then goes on to its next node up, in the next shard.
    """

    def shard(rows: pa.Table, conv, above):
        values = np.column_stack([rows[c].to_numpy() for c in ("saved", "leaf")])
        convs = rows["conv_id"].to_numpy()
        own = values[convs == convs[-1]].sum(axis=0)
        if conv == convs[0]:
            values[0] += above
            if conv == convs[-1]:
                own = own + above
        nodes, sums = subtree_sums(
            rows["node"].to_pylist(), [p or b"\xff" * 16 for p in rows["parent"].to_pylist()],
            rows["depth"].to_numpy(), values,
        )
        out = pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.binary()), pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["node", "saved", "leaves"]
        )
        return out, convs[-1], own

    waiting, conv, above = [], None, np.zeros(2, np.int64)
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= SHARD_STEPS:
            out, conv, above = shard(pa.Table.from_batches(waiting), conv, above)
            waiting = []
            yield out
    if waiting:
        yield shard(pa.Table.from_batches(waiting), conv, above)[0]


def _hash_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined lists, read in order, one after the other."""
    current, running = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node != current:
                if running:
                    nodes.append(current)
                    hashes.append(running.hexdigest())
                current, running = node, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends"])
    if running:
        yield pa.RecordBatch.from_arrays(
            [pa.array([current], pa.binary()), pa.array([running.hexdigest()], pa.string())], ["node", "ends"]
        )


def end_hashes(walked: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    Ids are joined in ranges of 4096 first, so even a node at which a large part of
    all conversations ends sends only a few short texts to the task that hashes them.
    """
    ends = walked.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = ends.groupBy("node", F.shiftright("conv_id", IDS_TOGETHER_BITS).alias("range")).agg(
        F.array_join(ids, ",").alias("ids")
    )
    in_order = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return in_order.mapInArrow(_hash_lists, "node binary, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has conv_id (an integer), turn, role and text; other columns are ignored.
    Turns are ordered by turn, null first, and by a digest of their content where the
    number repeats; repeated rows are repeated turns. Null roles and texts equal empty
    ones. Rows without conv_id are left out. ``conversations`` may name further conv_ids
    that have no turns; they count at the root. Without any conversation there is no row.

    Returns conv_id (the smallest conversation that begins so), depth, parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens
    (characters that need no second prefill: over the subtree, the length of each
    node's last text times all conversations but one) and ends_sha256, a hash of the ids
    that end at the node.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    walked = stored(paths(turns, ids), "conversation_paths")
    nodes = stored(
        walked.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("parent").alias("parent"),
            F.first("chars").alias("chars"),
            F.count(F.lit(1)).alias("n_convs"),
        ),
        "trie_nodes",
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    own = nodes.join(children, "node", "left").select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        F.col("n_children").isNull().cast("long").alias("leaf"),
    )
    # (conv_id, depth) is a key on both sides, so no hot node meets in this join.
    steps = (
        walked.join(own, ["conv_id", "depth"], "left")
        .select("conv_id", "depth", "node", "parent", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("saved", "leaf")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.desc("depth"))
    )
    partial = steps.mapInArrow(_carry_up, "node binary, saved bigint, leaves bigint")
    sums = partial.groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(children, "node", "left")
        .join(sums, "node", "left")
        .join(end_hashes(walked), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
