"""The prefix trie of conversations, with totals of every subtree.

Conversations that open with the same turns share nodes, so a model that caches the
shared part reads it once; the trie tells how much that saves and where.

Sorted by their turns, conversations lie in the order of the trie.  A range of them is a
shard, whatever its nodes' popularity.  Inside a shard, nodes are sorted by falling depth
and totals go forward in time: each node takes its children's totals from a priority
queue and queues its own for its parent.  Nodes on a shard's first and last path may go on
in the next shard.  Their parts are passed on, added up and sent upward the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.mixing import word_count
from isotherm.session import fresh_dir

#: Bytes of a turn's digest.
DIGEST = 16
#: Ids in one piece of a node's list of conversations, and rows in one Arrow batch.
PIECE, BATCH = 8192, 8192
#: Messages that a queue holds in memory.
QUEUED = 1 << 18

NODE = ("depth int, node binary, parent binary, words long, open boolean, conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends string")
_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
_FIELDS = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, NODE.split(", "))])


class SpillingQueue:
    """A priority queue of ``(priority, message)`` that writes sorted runs to disk when it grows."""

    def __init__(self, limit: int = QUEUED):
        self.limit, self.heap, self.runs, self.numbers = limit, [], [], count()

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            spill = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
            file = tempfile.TemporaryFile(dir=spill or None)
            for queued in sorted(self.heap):
                pickle.dump(queued, file)
            file.seek(0)
            self.heap = []
            self._next(next(self.numbers), file)

    def _next(self, number: int, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), number, file))
        except EOFError:
            file.close()

    def take(self, priority: tuple) -> Iterator[tuple]:
        """Removes and yields the messages of one priority, which must be the lowest left."""
        while self.heap and self.heap[0][0] == priority:
            yield heapq.heappop(self.heap)[1]
        while self.runs and self.runs[0][0][0] == priority:
            item, number, file = heapq.heappop(self.runs)
            self._next(number, file)
            yield item[1]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), schema.types)],
                                         schema=schema)


class _Open:
    """A node of the path that the scan stands on, and the conversations that end there."""

    def __init__(self, depth: int, node: bytes, parent: bytes | None, words: int, shared: bool):
        self.place, self.shared, self.ends = (depth, node, parent, words), shared, []

    def row(self) -> tuple:
        ends, self.ends = self.ends, []
        return (*self.place, self.shared, ends[0] if ends else None, len(ends), 0, 0, 0,
                ",".join(map(str, ends)) if ends else None)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a shard's conversations, which come sorted by path and id."""
    def found() -> Iterator[tuple]:
        stack, last = [], b""
        for conv_id, path, words in _rows(batches):
            first = not stack
            if first:
                stack = [_Open(0, b"", None, 0, True)]
            common = len(os.path.commonprefix([path, last])) // DIGEST
            while len(stack) > common + 1:
                yield stack.pop().row()
            for depth in range(common + 1, len(path) // DIGEST + 1):
                parent = stack[-1].place[1]
                digest = hashlib.md5(parent + path[(depth - 1) * DIGEST:depth * DIGEST], usedforsecurity=False)
                stack.append(_Open(depth, digest.digest(), parent, words[depth - 1], first))
            stack[-1].ends.append(conv_id)
            last = path
            if len(stack[-1].ends) == PIECE:
                # A long list goes out in pieces, which are put together with those of other shards.
                for node in stack:
                    node.shared = True
                yield stack[-1].row()
        for node in stack:
            node.shared = True
            yield node.row()

    return _batches(found(), _FIELDS)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes that come sorted by falling depth, node and conversation.

    Rows of one node are added up.  Open nodes pass through as parts, with one more part
    for what their finished children send.  In finished nodes ``ends`` becomes its hash.
    """
    def added_up() -> Iterator[tuple]:
        queue = SpillingQueue()
        for (depth, node), parts in groupby(_rows(batches), key=lambda row: row[:2]):
            least, sums, digest, any_ends = None, [0, 0, 0, 0], hashlib.sha256(), False
            for part in parts:
                _, _, parent, words, is_open, conv_id, *numbers, ends = part
                if is_open:
                    yield part
                    continue
                sums = [a + b for a, b in zip(sums, numbers)]
                least = conv_id if least is None or conv_id is not None and conv_id < least else least
                if ends is not None:
                    digest.update((b"," if any_ends else b"") + ends.encode())
                    any_ends = True
            for conv_id, *numbers in queue.take((-depth, node)):
                sums = [a + b for a, b in zip(sums, numbers)]
                least = conv_id if least is None or conv_id < least else least
            convs, children, leaves, saved = sums
            if is_open:
                if children:
                    yield depth, node, parent, words, True, least, *sums, None
                continue
            leaves, saved = leaves or 1, saved + (convs - 1) * words
            if parent is not None:
                queue.push(((1 - depth, parent), (least, convs, 1, leaves, saved)))
            yield depth, node, parent, words, False, least, convs, children, leaves, saved, digest.hexdigest()

    return _batches(added_up(), _FIELDS)


def conversation_turns(rows: DataFrame) -> DataFrame:
    """The turns of every conversation in order: ``conv_id``, ``turns``.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A
    turn is a struct of ``digest`` (of role and text) and ``words``.  A null turn number comes
    first; turns of one number are ordered by role, then text.  Repeated rows are turns of
    their own.  A null role or text counts as empty.  Rows without ``conv_id`` belong to no
    conversation.  A conversation has to fit into one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = (rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
               .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])).alias("digest"),
        word_count(t["text"]).alias("words"))).alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``conversations`` has one row per ``conv_id`` with ``turns`` as ``conversation_turns`` gives
    them; ``turns`` may be empty or null.  A node's members are the conversations that begin with
    its turns.  Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (smallest
    member of the parent), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in
    the subtree), ``saved_tokens`` (words that members need not read again, over the subtree)
    and ``ends_sha256`` (of the ids of members that end here, ascending, joined by commas).
    No conversations give no rows.

    What goes through a single task is a row per shard and level, and the ids of a
    conversation that is repeated across shards, which its hash needs in order.
    """
    spark = conversations.sparkSession
    paths = conversations.select(
        "conv_id", F.coalesce(F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")),
                              F.lit(b"")).alias("path"),
        F.transform("turns", lambda t: t["words"]).alias("words"))
    upward = [F.desc("depth"), "node", "conv_id"]
    written = fresh_dir(spark, "trie")
    (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_nodes, NODE)
     .sortWithinPartitions(*upward).mapInArrow(_totals, NODE).withColumn("shard", F.spark_partition_id())
     .write.parquet(written))
    parts = spark.read.parquet(written)
    inner, shared = parts.where("not open"), parts.where("open")
    top = (shared.drop("shard").withColumn("open", F.lit(False)).repartition(1).sortWithinPartitions(*upward)
           .mapInArrow(_totals, NODE).withColumn("shard", F.lit(-1)))
    nodes = inner.unionByName(top)
    # A parent is looked up within the shard, so a popular one is not a single key.
    known = nodes.select("shard", "node", "conv_id").unionByName(
        shared.select("shard", "node").distinct().join(top.select("node", "conv_id"), "node"))
    parents = known.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["shard", "parent"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.col("ends").alias("ends_sha256"))
