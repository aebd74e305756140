"""The prefix trie of all conversations: which openings are shared, how often, and what that saves.

A node is a distinct sequence of first turns. Conversations are sorted by their
turns, cut into ranges, and each range is aggregated depth by depth on a padded
matrix of turn numbers. Nodes that reach beyond a range are put together from
the parts of every range that holds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solum.llm.staging import staged

WIDTH = 32  # turns in one padded matrix; longer conversations take several
NO_ENDS = hashlib.sha256(b"").hexdigest()
MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PARTS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, ends string, node binary, parent binary, shard int"
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` for every conversation of ``conv_id, turn, role, text`` rows.

    ``turns`` lists each turn's ``id``, a 128-bit digest of role and text, and
    its ``size`` in code points, so that texts are not shuffled. Turns are
    ordered by ``turn``, null first, and equal ones by role and digest; repeated
    rows are turns of their own. A null role or text is empty. Rows without
    ``conv_id`` are left out, other columns are ignored.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = F.concat_ws(":", F.length(role), role, text)
    turn = F.struct(
        F.col("turn").isNotNull().alias("known"),
        F.col("turn"),
        role.alias("role"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("id"),
        F.length(text).alias("size"),
    )
    ordered = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    ordered = ordered.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"], t["size"])).alias("turns"))


class TurnMatrix:
    """Conversations of one range, sorted by their turns and then by id."""

    def __init__(self, conv_ids: np.ndarray, turns: pa.ListArray, sizes: np.ndarray):
        digests = turns.flatten().cast(pa.binary(16))
        self.lengths = np.diff(turns.offsets.to_numpy()).astype(np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        halves = np.frombuffer(digests.buffers()[1], ">u8").reshape(-1, 2)[digests.offset :][: len(digests)]
        order = np.lexsort((halves[:, 1], halves[:, 0]))
        new = np.any(np.diff(halves[order].astype(np.uint64), axis=0, prepend=0) != 0, axis=1)
        new[:1] = True
        self.numbers = np.zeros(len(order) + 1, dtype=np.int64)
        self.numbers[order] = np.cumsum(new)
        self.order = self.sorted(np.argsort(conv_ids, kind="stable"))
        self.conv_ids, self.lengths = conv_ids[self.order], self.lengths[self.order]
        self.offsets = self.offsets[self.order]
        self.sizes = np.concatenate(([0], np.cumsum(sizes)))
        self.digests = digests

    def padded(self, rows: np.ndarray, first: int) -> np.ndarray:
        """The numbers of ``WIDTH`` turns of each row from turn ``first`` on, 0 after the last."""
        columns = first + np.arange(WIDTH)
        inside = columns < self.lengths[rows][:, None]
        return np.where(inside, self.numbers[np.where(inside, self.offsets[rows][:, None] + columns, 0)], 0)

    def sorted(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` by their turns, shorter first; equal ones keep their order. Later turns are sorted first."""
        last = np.maximum(self.lengths - 1, 0) // WIDTH
        rows = rows[np.argsort(last[rows], kind="stable")]
        order = rows[:0]
        for block in range(int(last.max(initial=0)), -1, -1):
            ending = rows[slice(*np.searchsorted(last[rows], (block, block + 1)))]
            order = np.concatenate((ending, order))
            order = order[np.lexsort(self.padded(order, block * WIDTH).T[::-1])]
        return order

    def shared_turns(self) -> np.ndarray:
        """How many first turns each row shares with the row before it."""
        shared, open_rows, first = np.zeros(len(self.lengths), dtype=np.int64), np.arange(1, len(self.lengths)), 0
        while len(open_rows):
            own = self.padded(open_rows, first)
            changed = np.logical_or.accumulate((own != self.padded(open_rows - 1, first)) | (own == 0), axis=1)
            same = (~changed).sum(axis=1)
            shared[open_rows] += same
            open_rows, first = open_rows[same == WIDTH], first + WIDTH
        return shared

    def path(self, row: int) -> list[bytes]:
        return self.digests[self.offsets[row] : self.offsets[row] + self.lengths[row]].to_pylist()


def common_turns(a: list[bytes], b: list[bytes] | None) -> int:
    """The number of first turns that two conversations share; -1 if there is no second one."""
    if b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def prefix_keys(path: list[bytes]) -> list[bytes]:
    """A digest of every prefix of ``path``, the empty one included."""
    keys = [b""]
    for turn in path:
        keys.append(hashlib.sha256(keys[-1] + turn).digest())
    return keys


def range_nodes(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """The nodes of one range of conversations, as ``PARTS``.

    Every measure is a sum over conversations. A turn counts as saved, and a
    child as new, by what a conversation shares with the one before it, which for
    the first one is the last of the range before. So parts of a node add up.
    """
    turns, sizes = rows["ids"].combine_chunks(), rows["sizes"].combine_chunks().flatten().to_numpy()
    matrix = TurnMatrix(rows["conv_id"].to_numpy(), turns, sizes)
    lengths, conv_ids, n = matrix.lengths, matrix.conv_ids, len(matrix.lengths)
    first_path, last_path = matrix.path(0), matrix.path(n - 1)
    shared = matrix.shared_turns()
    shared[0] = common_turns(first_path, edges["before"][0].as_py())
    shared_after = common_turns(last_path, edges["after"][0].as_py())
    keys_before, keys_after = prefix_keys(first_path[: max(shared[0], 0)]), prefix_keys(last_path[: max(shared_after, 0)])
    last_of_leaf = np.append(shared[1:], shared_after) < lengths
    seen = matrix.sizes[matrix.offsets + np.maximum(shared, 0)]  # code points up to the last shared turn
    columns: dict[str, list] = {name.split()[0]: [] for name in PARTS.split(", ")}
    parents: tuple[np.ndarray, np.ndarray, list] = (np.zeros(1, np.int64), np.zeros(0, np.int64), [])
    active, depth = np.arange(n), 0
    while len(active):
        starts = np.flatnonzero((shared[active] < depth) | (active == 0))
        first, own_lengths, own_shared = active[starts], lengths[active], shared[active]
        saved = np.maximum(seen[active] - matrix.sizes[matrix.offsets[active] + max(depth - 1, 0)], 0)
        ending = np.add.reduceat((own_lengths == depth).astype(np.int64), starts)
        least = np.minimum.reduceat(conv_ids[active], starts)
        nodes: list[bytes | None] = [None] * len(starts)
        if first[0] == 0 and depth <= shared[0]:
            nodes[0] = keys_before[depth]
        if active[-1] == n - 1 and depth <= shared_after:
            nodes[-1] = keys_after[depth]
        digests, texts = [NO_ENDS] * len(starts), [None if node is None else "" for node in nodes]
        for i in np.flatnonzero(ending).tolist():
            text = ",".join(map(str, conv_ids[active[starts[i] : starts[i] + ending[i]]].tolist()))
            if nodes[i] is None:
                digests[i] = hashlib.sha256(text.encode()).hexdigest()
            else:
                texts[i] = text
        parent = np.searchsorted(parents[0], first, side="right") - 1
        columns["conv_id"].append(least)
        columns["depth"].append(np.full(len(starts), depth))
        columns["parent_conv_id"] += parents[1][parent].tolist() if depth else [None]
        columns["n_convs"].append(np.diff(np.append(starts, len(active))))
        columns["n_children"].append(np.add.reduceat(((own_lengths > depth) & (own_shared <= depth)).astype(np.int64), starts))
        columns["n_leaves"].append(np.add.reduceat(last_of_leaf[active].astype(np.int64), starts))
        columns["saved_tokens"].append(np.add.reduceat(saved, starts))
        columns["ends_sha256"] += digests
        columns["ends"] += texts
        columns["node"] += nodes
        columns["parent"] += [parents[2][i] for i in parent.tolist()] if depth else [None]
        parents, active, depth = (first, least, nodes), active[own_lengths > depth], depth + 1
    size = len(columns["node"])
    columns["shard"] = [edges["shard"][0].as_py()] * size
    numeric = {"conv_id", "depth", *MEASURES}
    kinds = {"parent_conv_id": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "shard": pa.int32()}
    return pa.table(
        {
            name: pa.array(np.concatenate(values)) if name in numeric else pa.array(values, kinds.get(name, pa.string()))
            for name, values in columns.items()
        }
    )


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ``ends`` joined by commas, from rows sorted by node and range.

    One hash is carried on from row to row, so a list of any length takes no memory.
    """
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends"), strict=True):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_py().encode())
        yield pa.RecordBatch.from_pylist([{"node": k, "digest": d} for k, d in done], DIGESTS)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "digest": digest.hexdigest()}], DIGESTS)


DIGESTS = pa.schema([("node", pa.binary()), ("digest", pa.string())])


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per node of the trie over ``conv_id, turns`` rows as ``turn_sequences`` gives them.

    - ``conv_id``: the smallest id among the conversations that begin with the
      node's turns; with ``depth``, the number of these turns, it names the node
    - ``parent_conv_id``: the same of the node one turn shorter, null for the root
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations, nodes one turn
      longer, and nodes without such children at or below the node
    - ``saved_tokens``: code points that need no second pass if every shared turn
      at or below the node is handled once
    - ``ends_sha256``: SHA-256 of the ids of conversations that end at the node,
      ascending, joined by commas. It stands for the list, which has no bound.

    Conversations without turns belong to the root. An empty table has no nodes.
    """
    ranges = staged(sequences.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes")), "turns")
    ranges = ranges.repartitionByRange("ids", "conv_id").withColumn("shard", F.spark_partition_id())
    ranges = staged(ranges, "turn-ranges")
    row = F.struct("ids", "conv_id")
    edges = ranges.groupBy("shard").agg(F.min(row).ids.alias("first"), F.max(row).ids.alias("last"))
    by_shard = Window.orderBy("shard")  # one row per range
    edges = edges.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
    edges = staged(edges, "range-edges")
    parts = staged(ranges.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(range_nodes, PARTS), "trie-parts")

    open_parts = parts.where("node is not null")
    sums = [F.sum(name).alias(name) for name in MEASURES]
    whole = open_parts.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), *sums)
    ends = open_parts.where("ends <> ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    digests = ends.mapInArrow(joined_digests, "node binary, digest string")
    whole = whole.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS)))
    whole = staged(whole.withColumn("parent_conv_id", F.lit(None).cast("long")), "open-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *MEASURES, "ends_sha256"]
    nodes = parts.where("node is null").select(*columns, "parent").unionByName(whole.select(*columns, "parent"))
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("open_parent"))
    named = nodes.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("open_parent", "parent_conv_id"))
    return named.select(*columns)
