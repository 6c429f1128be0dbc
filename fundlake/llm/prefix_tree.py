"""The trie of conversation prefixes: which conversations begin alike, and how many tokens sharing saves.

Conversations are sorted by their turns and cut into ranges, so that all conversations below a trie
node stand next to each other. Only nodes on the path of a range's border can have members in two
ranges. These splitter paths form a small trie, the skeleton, which every task gets. A task finishes
all other nodes of its range alone. For skeleton nodes it sends on what it has found below them; these
parts are summed, and the skeleton itself is finished on top of them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import text_bytes
from fundlake.session import checkpoint_dir

#: A turn in a path: 16 bytes of digest and 4 of the text's length.
TURN = 20
#: Conversations whose ids go into one piece of a skeleton node's list.
PIECE = 100_000
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn (conv_id, turn, role, text), by turn, null first.

    Null role and text become empty, equal turn numbers go by role and text. Rows without conv_id are left out."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = F.sort_array(F.collect_list(turn))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(sorted_turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def turn_path(turns: Column) -> Column:
    """The turns as bytes of equal length each, so that byte order keeps equal beginnings together."""
    digest = lambda t: F.concat(F.md5(F.concat_ws(":", F.length(t["role"]), t["role"], t["text"])), F.lpad(F.hex(F.octet_length(t["text"])), 8, "0"))
    return F.unhex(F.array_join(F.transform(turns, digest), ""))


class Tree(NamedTuple):
    """Nodes in the order of their paths, the root first: depth, parent and bytes of the last text;
    and the node where each conversation ends."""

    depth: np.ndarray
    parent: np.ndarray
    size: np.ndarray
    end: np.ndarray


def parents(depth: np.ndarray) -> np.ndarray:
    """The last node before each that is one less deep (the root: itself)."""
    out = np.zeros(len(depth), np.int64)
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    for above, level in zip(levels, levels[1:]):
        out[level] = above[np.searchsorted(above, level) - 1]
    return out


def build_tree(paths: pa.ChunkedArray) -> Tree:
    """The trie of sorted paths."""
    data, offsets = text_bytes(paths)
    data, start, length = data.reshape(-1, TURN), offsets[:-1] // TURN, np.diff(offsets) // TURN
    compared = np.minimum(length[1:], length[:-1])
    first = np.cumsum(compared) - compared
    place = np.arange(compared.sum()) - np.repeat(first, compared)
    differ = np.flatnonzero((data[np.repeat(start[1:], compared) + place] != data[np.repeat(start[:-1], compared) + place]).any(1))
    shared = np.append(0, np.minimum(compared, np.append(differ, len(place))[np.searchsorted(differ, first)] - first))
    new = length - shared
    begin = 1 + np.cumsum(new) - new
    depth = np.append(0, np.arange(new.sum()) - np.repeat(begin - 1, new) + np.repeat(shared, new) + 1)
    text = data[np.repeat(start, new) + depth[1:] - 1, 16:].astype(np.int64) @ (256 ** np.arange(3, -1, -1))
    end = np.maximum.accumulate(np.where(new > 0, begin + new - 1, 0))
    return Tree(depth, parents(depth), np.append(0, text), end)


class Sums(NamedTuple):
    """Per node: smallest member, members, children, childless nodes below and tokens saved."""

    least: np.ndarray
    convs: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray


def sum_up(depth: np.ndarray, parent: np.ndarray, size: np.ndarray, sums: Sums, open_nodes: np.ndarray) -> None:
    """Adds each node's sums to its parent's, deepest first. Open nodes have members elsewhere too: what
    is below them is added, but they themselves count neither as children nor as leaves, nor save tokens."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        own = level[~open_nodes[level]]
        sums.leaves[own] += sums.children[own] == 0
        sums.saved[own] += (sums.convs[own] - 1) * size[own]
        own = own[depth[own] > 0]
        for values in (sums.convs, sums.leaves, sums.saved):
            np.add.at(values, parent[own], values[own])
        np.add.at(sums.children, parent[own], 1)
        np.minimum.at(sums.least, parent[own], sums.least[own])


class Skeleton:
    """The trie of what neighbouring ranges share of their border paths. Nodes are numbered from the root, 0."""

    def __init__(self, borders: list[bytes]):
        self.step: dict[tuple[int, bytes], int] = {}
        self.depth, self.parent, self.size = [0], [0], [0]
        for path in borders:
            node = 0
            for i in range(0, len(path), TURN):
                turn = path[i : i + TURN]
                if (node, turn) not in self.step:
                    self.step[node, turn] = len(self.depth)
                    self.depth.append(i // TURN + 1)
                    self.parent.append(node)
                    self.size.append(int.from_bytes(turn[16:], "big"))
                node = self.step[node, turn]

    def along(self, path: bytes) -> list[int]:
        """The skeleton's nodes on a path, from the root down."""
        found = [0]
        for i in range(0, len(path), TURN):
            node = self.step.get((found[-1], path[i : i + TURN]))
            if node is None:
                break
            found.append(node)
        return found


def shared_start(a: bytes, b: bytes) -> bytes:
    """The turns with which both paths begin."""
    n = min(len(a), len(b)) // TURN
    x, y = (np.frombuffer(p, np.uint8, n * TURN).reshape(n, TURN) for p in (a, b))
    differ = np.flatnonzero((x != y).any(1))
    return a[: TURN * int(differ[0] if len(differ) else n)]


def range_nodes(table: pa.Table, skeleton: Skeleton) -> pa.Table:
    """All nodes with members in one range of sorted conversations: finished ones and parts of skeleton nodes."""
    ids = table["conv_id"].to_numpy()
    paths = table["path"]
    tree = build_tree(paths)
    n = len(tree.depth)
    number = np.full(n, -1)
    for end, path in ((tree.end[0], paths[0].as_py()), (tree.end[-1], paths[-1].as_py())):
        known = skeleton.along(path)
        line = [int(end)]
        while line[-1]:
            line.append(int(tree.parent[line[-1]]))
        number[line[::-1][: len(known)]] = known
    zeros = lambda: np.zeros(n, np.int64)
    sums = Sums(np.full(n, np.iinfo(np.int64).max), np.bincount(tree.end, minlength=n), zeros(), zeros(), zeros())
    np.minimum.at(sums.least, tree.end, ids)
    in_skeleton = number >= 0
    sum_up(tree.depth, tree.parent, tree.size, sums, in_skeleton)

    cut = np.flatnonzero(np.append(True, np.diff(tree.end) != 0))
    lists: dict[int, str] = {}
    pieces: list[tuple[int, int, str]] = []
    for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(ids)]):
        node = int(tree.end[a])
        if in_skeleton[node]:
            pieces += [(node, i, ",".join(map(str, ids[i : min(i + PIECE, b)].tolist()))) for i in range(a, b, PIECE)]
        else:
            lists[node] = hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    rows = np.append(np.arange(n), np.array([p[0] for p in pieces], np.int64))
    real = np.arange(len(rows)) < n
    done = ~in_skeleton[rows] & real
    up = tree.parent[rows]
    column = lambda values, keep: pa.array(values, pa.int64(), mask=~keep)
    return pa.table({
        "conv_id": column(sums.least[rows], real), "depth": column(tree.depth[rows], real),
        "parent_conv_id": column(sums.least[up], done & ~in_skeleton[up]),
        **{k: column(v[rows], real) for k, v in (("n_convs", sums.convs), ("n_children", sums.children), ("n_leaves", sums.leaves), ("saved_tokens", sums.saved))},
        "ends_sha256": pa.array([lists.get(i, nothing) if d else None for i, d in zip(rows.tolist(), done.tolist())], pa.string()),
        "node": column(number[rows], in_skeleton[rows]), "above": column(number[up], done & in_skeleton[up]),
        "range": pa.repeat(table["range"][0], len(rows)), "place": column(np.append(np.zeros(n, np.int64), np.array([p[1] for p in pieces], np.int64)), ~real),
        "ends": pa.array([None] * n + [p[2] for p in pieces], pa.string()),
    })


def list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        for now, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if now != node:
                if node is not None:
                    yield pa.RecordBatch.from_pydict({"node": [node], "sha": [digest.hexdigest()]})
                node, digest = now, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "sha": [digest.hexdigest()]})


def skeleton_nodes(skeleton: Skeleton, found: DataFrame) -> list[tuple]:
    """The finished nodes of the skeleton, from the parts that all ranges have ``found``."""
    parts = found.where("node is not null and conv_id is not null").groupBy("node").agg(
        F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).orderBy("node").collect()
    if not parts:
        return []
    digests = dict(tuple(r) for r in found.where("ends is not null").select("node", "range", "place", "ends").repartition("node").sortWithinPartitions(
        "node", "range", "place").mapInArrow(list_digests, "node long, sha string").collect())
    depth, parent, size = (np.array(x, np.int64) for x in (skeleton.depth, skeleton.parent, skeleton.size))
    sums = Sums(*np.array([tuple(p)[1:] for p in parts], np.int64).T.copy())
    sum_up(depth, parent, size, sums, np.zeros(len(depth), bool))
    nothing = hashlib.sha256(b"").hexdigest()
    return [(int(sums.least[i]), int(depth[i]), int(sums.least[parent[i]]) if i else None, *(int(s[i]) for s in sums[1:]), digests.get(i, nothing), i) for i in range(len(depth))]


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (conv_id, turns: array of role and text).

    A node has: conv_id, its smallest member; depth, its number of turns; parent_conv_id, the conv_id of
    the node one turn shorter (root: null); n_convs, its members; n_children; n_leaves, the childless
    nodes below it, itself included; saved_tokens, the sum over it and all nodes below of (members - 1)
    times the UTF-8 bytes of the last text; and ends_sha256, the SHA-256 of the sorted, comma-joined ids
    of conversations that end there.

    Conversations without turns belong to the root. Rows with equal conv_id count each; null ids and
    null turns are left out. An empty table gives no nodes. A conversation is handled whole, as 20 bytes
    a turn. The skeleton has at most the turns of one conversation per range of the sort."""
    spark = conversations.sparkSession
    checkpoint_dir(spark)
    ranges = conversations.where("conv_id is not null and turns is not null").select("conv_id", turn_path(F.col("turns")).alias("path")).repartitionByRange(
        "path", "conv_id").sortWithinPartitions("path", "conv_id").withColumn("range", F.spark_partition_id()).checkpoint()
    borders = ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("range").collect()
    skeleton = Skeleton([shared_start(bytes(a["last"]), bytes(b["first"])) for a, b in zip(borders, borders[1:])])
    shared = spark.sparkContext.broadcast(skeleton)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [b for b in batches if b.num_rows]:
            yield from range_nodes(pa.Table.from_batches(rows), shared.value).to_batches(max_chunksize=10_000)

    found = ranges.mapInArrow(finish, f"{NODE}, node long, above long, range int, place long, ends string").checkpoint()
    top = spark.createDataFrame(skeleton_nodes(skeleton, found), f"{NODE}, node long")
    # No larger than the skeleton, which each task had in memory.
    names = F.broadcast(top.select(F.col("node").alias("above"), F.col("conv_id").alias("name")))
    columns = [c.split()[0] for c in NODE.split(", ")]
    below = found.where("node is null").join(names, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "name"))
    return below.select(columns).unionByName(top.select(columns))
