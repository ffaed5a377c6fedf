"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share a path from the root, so the
tree shows how often each beginning occurs and how many tokens are saved by
processing every shared beginning once. Turns are compared by 128-bit hashes;
texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm.storage import stored
from tillstar.llm.tree_contraction import subtree_totals

WORD = r"[^\x20\x09-\x0D]+"
# Ids are joined to pieces of about this many characters before they are hashed.
PIECE_CHARS = 1 << 16


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1), two hashes of role and text (a, b) and the words of the text.

    Turns stand in the order of ``turn``, null first; equal ones in that of their
    hashes. Null roles and texts count as empty. Rows without a conv_id belong to
    no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    return (conversations.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                    F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), role, text).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
            .select("conv_id", F.row_number().over(order).alias("place"), "a", "b", "words"))


def beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included.

    ``turns`` has conv_id, place (from 1, without gaps), a, b and words; place 0
    marks a conversation and may be its only row. Returned are conv_id, depth, two
    hashes of the beginning (a, b), those of the beginning one turn shorter
    (above_a, above_b), the words of the last turn, and whether the conversation
    ends there.
    """
    # Hashes that depend on a turn and its place are combined, so only equal sequences agree.
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.select("conv_id", "place", "words", *[
        F.when(F.col("place") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(h), "place", "a", "b")).alias(h)
        for h in ("a", "b")])
    return placed.select(
        "conv_id", F.col("place").alias("depth"), "words",
        *[F.bit_xor(h).over(so_far).alias(h) for h in ("a", "b")],
        *[F.bit_xor(h).over(so_far).bitwiseXOR(F.col(h)).alias(f"above_{h}") for h in ("a", "b")],
        F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull().alias("ends"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node to pieces of limited length."""
    node, first, ids, size = None, None, [], 0
    done: list[tuple[int, int, str]] = []
    names = ["node", "first", "ids"]
    for batch in batches:
        for at, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if at != node or size > PIECE_CHARS:
                if ids:
                    done.append((node, first, ",".join(ids)))
                node, first, ids, size = at, conv, [], 0
            ids.append(str(conv))
            size += len(ids[-1]) + 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
            done = []
    if ids:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([first]), pa.array([",".join(ids)])], names=names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the sorted pieces of each node, joined by commas."""
    node, running = None, None
    done: list[tuple[int, str]] = []
    names = ["node", "digest"]
    for batch in batches:
        for at, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if at == node:
                running.update(b",")
            else:
                if running is not None:
                    done.append((node, running.hexdigest()))
                node, running = at, hashlib.sha256()
            running.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
            done = []
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=names)


def id_digests(members: DataFrame) -> DataFrame:
    """For each node of ``members`` (node, conv_id), the SHA-256 of its ids, ascending and joined by commas.

    A digest has to be taken in order, but a node with very many ids is first
    joined to pieces on many tasks; the one that hashes them holds a batch at a time.
    """
    pieces = (members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_pieces, "node long, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(_digests, "node long, digest string"))


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (see ``beginnings``):

    - conv_id, depth: the smallest conversation that starts so, and its number of turns;
    - parent_conv_id: conv_id of the beginning one turn shorter (root: null);
    - n_convs, n_children, n_leaves: conversations, next turns, and beginnings below without any;
    - saved_tokens: words that occur more than once in the same place, here and below;
    - ends_sha256: digest of the conversations that end here.

    Without conversations there are no rows.
    """
    starts = stored(beginnings(turns), "beginnings")
    key = ["depth", "a", "b"]
    # Numbers given while the table is written stay with their rows afterwards.
    nodes = stored(starts.groupBy(*key, "above_a", "above_b").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
        F.count_if("ends").alias("n_ends")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.where("depth > 0").join(above, ["depth", "above_a", "above_b"]).select("node", "parent", "parent_conv_id")
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stored(nodes.join(linked, "node", "left").join(children, "node", "left").select(
        "node", "parent", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_ends",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "tree")

    ended = nodes.where("n_ends > 0").select("node", *key)
    digests = id_digests(starts.where("ends").join(ended, key).select("node", "conv_id"))
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    return (tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(digests, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The tree of ``conversations`` (conv_id, turn, role, text) as they are."""
    turns = hashed_turns(conversations)
    marks = turns.where("place = 1").select("conv_id", F.lit(0).alias("place"), "a", "b", F.lit(0).cast("long").alias("words"))
    return prefix_tree(turns.union(marks))
