"""A trie of conversations: which ones share their first turns, and how much text that saves.

A conversation is written as its path: 20 bytes for each turn, made from the
turn's role and text. Equal paths are counted together and all paths are sorted
over the cluster. Each task then peels its paths from their ends: of the turns that
the next path does not share, the last is stripped first and its node is merged
into the prefix that survives, where conversations that end there join it. So a
node is found and added up in the same pass, and a task holds one path at a time.

Prefixes of a task's first and last path may go on in other tasks. Their partial
sums, at most two paths a task, are peeled once more, all together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlake.llm.batches import map_batches
from mentionlake.storage import ensure_shared_root

TURN = 20  # bytes of a turn in a path: 16 of its digest, 4 for the length of its text
ROWS_AT_ONCE = 10_000
IDS_AT_ONCE = 5_000
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = "node binary, parent binary, path binary, conv_id long, depth long, ends binary, " + ", ".join(f"{name} long" for name in SUMS)
NODE_TYPE = pa.schema([*((name, pa.binary()) for name in ("node", "parent", "path")), ("conv_id", pa.int64()), ("depth", pa.int64()), ("ends", pa.binary()), *((name, pa.int64()) for name in SUMS)])


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of each conversation, with its turns in order, a null turn first.

    A null role or text counts as empty. Turns with the same number are ordered by
    their digests. ``conv_ids`` may name further conversations, which have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    rows = turns.select("conv_id", F.struct("turn", turn.alias("entry")).alias("at"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select("conv_id").withColumn("at", F.lit(None).cast(rows.schema["at"].dataType)))
    entries = F.transform(F.sort_array(F.collect_list("at")), lambda at: F.hex(at["entry"]))
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(entries, "")).alias("path"))


class _Node:
    """A prefix with the sums of what was merged into it so far."""

    __slots__ = ("node", "parent", "conv_id", "ends", "sums", "shared")

    def __init__(self, node: bytes, parent: bytes | None, shared: bool):
        self.node, self.parent, self.shared = node, parent, shared
        self.conv_id, self.ends, self.sums = None, None, [0, 0, 0, 0]

    def add(self, conv_id: int, sums: Iterable[int]) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.sums = [a + b for a, b in zip(self.sums, sums)]


def _shared_turns(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN] == b[: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def peel(rows: Iterable[tuple], whole: bool) -> Iterator[tuple]:
    """The nodes of sorted (path, conv_id, ends, *sums) rows, as rows of NODE_SCHEMA.

    Unless the rows are the ``whole`` trie, prefixes of the first and last path
    come with their path and the sums of what is complete below them, to be peeled
    again. All other nodes are finished and have no path.
    """
    stack: list[_Node] = []
    last = b""

    def strip() -> tuple:
        done, depth = stack.pop(), len(stack)
        path = last[: depth * TURN] if done.shared else None
        if not done.shared:
            n_convs, n_children, n_leaves, saved = done.sums
            if depth:
                saved += (n_convs - 1) * int.from_bytes(last[depth * TURN - 4 : depth * TURN])
            done.sums = [n_convs, n_children, n_leaves if n_children else 1, saved]
            if stack:
                stack[-1].add(done.conv_id, (n_convs, 1, done.sums[2], saved))
        return done.node, done.parent, path, done.conv_id, depth, done.ends, *done.sums

    for path, conv_id, ends, *sums in rows:
        if not stack:
            stack.append(_Node(b"", None, not whole))
            first = True
        else:
            first = False
        kept = _shared_turns(last, path)
        while len(stack) > kept + 1:
            yield strip()
        for at in range(kept * TURN, len(path), TURN):
            above = stack[-1].node
            stack.append(_Node(hashlib.md5(above + path[at : at + TURN]).digest(), above, first and not whole))
        if conv_id is not None:
            stack[-1].add(conv_id, sums)
        stack[-1].ends = ends or stack[-1].ends
        last = path
    for node in stack:
        node.shared = not whole
    while stack:
        yield strip()


def _peeled(rows: DataFrame, whole: bool) -> DataFrame:
    """``peel`` over each partition of ``rows``, which hold path, conv_id, ends and SUMS and are sorted by path."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for node in peel(read(batches), whole):
            found.append(node)
            if len(found) == ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), NODE_TYPE.types)], schema=NODE_TYPE)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), NODE_TYPE.types)], schema=NODE_TYPE)

    return map_batches(rows.select("path", "conv_id", "ends", *SUMS), run, NODE_SCHEMA)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns in ``paths``, the root (no turns) included.

    Columns: conv_id, the smallest conversation that starts with the sequence, and
    depth, its turns, which together name the node; parent_conv_id (null for the
    root); n_convs, conversations that start with it; n_children; n_leaves, nodes
    without children in its subtree, itself included; saved_tokens, bytes of text
    that need not be repeated if each turn of the subtree is kept once; ends, the
    digest of the sequence if a conversation ends there, else null (see
    ``ending_conversations``). No conversations give no rows.
    """
    ensure_shared_root(paths.sparkSession)
    none = F.lit(0).cast("long")
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    distinct = distinct.select("path", "conv_id", path_digest().alias("ends"), "n_convs", *[none.alias(name) for name in SUMS[1:]])
    found = _peeled(distinct.repartitionByRange("path").sortWithinPartitions("path"), whole=False).checkpoint()
    partial = found.where("path is not null").repartition(1).sortWithinPartitions("path")
    nodes = found.where("path is null").unionByName(_peeled(partial, whole=True)).drop("path").checkpoint()
    # The root, parent of any number of nodes, is known without a join.
    root = nodes.where("depth = 0").select("conv_id").first()
    top = nodes.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root and root.conv_id).cast("long")))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("depth > 1").join(above, "parent")
    return below.unionByName(top, allowMissingColumns=True).select("conv_id", "depth", "parent_conv_id", *SUMS, "ends")


def path_digest():
    return F.unhex(F.md5("path"))


def ending_conversations(paths: DataFrame) -> DataFrame:
    """(ends, conv_id): each conversation with the digest of the node at which it ends."""
    return paths.select(path_digest().alias("ends"), "conv_id")


def joined_id_digests(members: DataFrame) -> DataFrame:
    """(ends, ends_sha256): SHA-256 of each group's conversation ids, ascending, as text with commas between.

    Tasks first join the ids of ranges of a group, so a task that reads a whole
    group gets one row for thousands of its ids and never holds more than one.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple[bytes, int, list[str]]] = []
            for ends, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not parts or parts[-1][0] != ends or len(parts[-1][2]) == IDS_AT_ONCE:
                    parts.append((ends, conv_id, []))
                parts[-1][2].append(str(conv_id))
            yield pa.RecordBatch.from_pydict({"ends": [p[0] for p in parts], "first": [p[1] for p in parts], "ids": [",".join(p[2]) for p in parts]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            done = []
            for ends, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ends == group:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((group, state.hexdigest()))
                    group, state = ends, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["ends", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_pydict({"ends": [group], "ends_sha256": [state.hexdigest()]})

    ordered = members.select("ends", "conv_id").repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id")
    parts = map_batches(ordered, join_ids, "ends binary, first long, ids string")
    parts = parts.repartition("ends").sortWithinPartitions("ends", "first").select("ends", "ids")
    return map_batches(parts, digest, "ends binary, ends_sha256 string")


def trie_with_digests(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``prefix_trie`` of the turns, with ends_sha256, the digest of the ids of the conversations ending at each node, in place of ends."""
    ensure_shared_root(turns.sparkSession)
    paths = conversation_paths(turns, conv_ids).checkpoint()
    nodes = prefix_trie(paths).checkpoint()
    ended = nodes.where("ends is not null").join(joined_id_digests(ending_conversations(paths)), "ends")
    rest = nodes.where("ends is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return ended.unionByName(rest).drop("ends")
