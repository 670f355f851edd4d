"""The tree of shared beginnings of conversations: who says what up to where, and what sharing it saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.sources.saved import saved

ROOT = hashlib.md5(b"").digest()
#: Conversations of a block of an end list at most.
ENDS_PER_BLOCK = 4096
STEP_SCHEMA = "conv_id long, depth int, node binary, parent binary, bytes long, before long, is_end boolean"


def said(role: Column, text: Column) -> Column:
    """Digest of a turn. The length of the role keeps role and text apart."""
    return F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text)))


def steps_of(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth from the root (0) on: the node reached there and the bytes of text so far.

    A node is named by the digest of all turns up to it. A task goes through
    its conversations turn by turn and holds one turn at a time.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.lit(1).alias("is_turn"), F.col("turn").cast("long"), said(role, text).alias("said"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    ids = [c.select(F.col("conv_id").cast("long")) for c in (turns, conversations) if c is not None]
    heads = reduce(DataFrame.union, ids).distinct().selectExpr("conv_id", "0", "null", "null", "0L")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # what is known of the newest row; whether a conversation ends there, the next row says
        for batch in batches:
            out = []
            for conv_id, is_turn, digest, n in zip(batch["conv_id"], batch["is_turn"], batch["said"], batch["bytes"]):
                if last:
                    out.append((*last, not is_turn))
                if is_turn:
                    _, depth, node, _, size, before = last
                    last = (conv_id, depth + 1, hashlib.md5(node + digest).digest(), node, n, before + size)
                else:
                    last = (conv_id, 0, ROOT, None, 0, 0)
            yield pd.DataFrame(out, columns=STEP_COLUMNS)
        if last:
            yield pd.DataFrame([(*last, True)], columns=STEP_COLUMNS)

    # Dealt by a hash of its own: a union of inputs that are dealt by conv_id would not be dealt again, but its parts
    # may be merged differently.
    return (
        rows.union(heads).where("conv_id is not null").repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "is_turn", "turn", "said")
        .select("conv_id", "is_turn", "said", "bytes").mapInPandas(walk, STEP_SCHEMA)
    )


STEP_COLUMNS = [column.split()[0] for column in STEP_SCHEMA.split(", ")]


def end_lists(steps: DataFrame) -> DataFrame:
    """Which conversations end at each node, in ascending order: (node, first, conv_ids) in blocks of bounded size.

    The list of a node may hold most conversations, so it is cut by value
    and no task needs all of it.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = batch.groupby("node", sort=False).cumcount() // ENDS_PER_BLOCK
            ids = batch.groupby(["node", block], sort=False)["conv_id"]
            yield pd.DataFrame({"first": ids.first(), "conv_ids": ids.agg(list)}).reset_index("node")

    return (
        steps.where("is_end").select("node", "conv_id").repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id").mapInPandas(blocks, "first long, conv_ids array<long>, node binary")
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's end list, as decimal ids with commas between: (node, ends_sha256). Read block by block."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for batch in batches:
            done = []
            for of, ids in zip(batch["node"], batch["conv_ids"]):
                if of != node:
                    done += [(node, sha.hexdigest())] if sha else []
                    node, sha = of, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(",".join(map(str, ids)).encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if sha:
            yield pd.DataFrame({"node": [node], "ends_sha256": [sha.hexdigest()]})

    return (
        ends.repartition("node").sortWithinPartitions("node", "first").select("node", "conv_ids")
        .mapInPandas(digest, "node binary, ends_sha256 string")
    )


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree of conversations, and the conversations that end at each node.

    `turns` has conv_id, turn, role and text. Turns come by number, null first;
    turns with the same number in a fixed order of what they say. Null roles
    and texts count as empty, repeated rows as repeated turns; rows without a
    conv_id are left out. `conversations` (conv_id) lists all conversations
    where some have no turns. Other columns are ignored. Without any
    conversation there is no node.

    The first result has one row per node, the beginning that its
    conversations (members) share: node (its key), conv_id (the smallest
    member), depth (turns), parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes below, itself included) and
    saved_tokens (bytes of text that the members repeat from here on down).
    The second result is that of :func:`end_lists`.

    Identical conversations are collapsed into one weighted sequence first, so
    the work below depends on the distinct sequences only. A sequence that is
    the beginning of another one is no leaf.
    """
    steps = saved(steps_of(turns, conversations))
    total = F.col("before") + F.col("bytes")
    sequences = steps.where("is_end").groupBy("node", total.alias("total")).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    paths = saved(steps.join(sequences.select("conv_id", "total", "weight"), "conv_id"))
    beginnings = paths.where("not is_end").select("node").distinct()
    leaves = sequences.join(beginnings, "node", "left_anti").select(F.col("conv_id").alias("leaf"))
    paths = paths.join(leaves, F.col("conv_id") == F.col("leaf"), "left")
    nodes = saved(
        paths.groupBy("node", "parent", "depth", "before").agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
            F.min("leaf").alias("owner"), F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("said"),
        )
    )
    # Each node's text counts once for the first leaf below it: its owner owns its whole path from some node on.
    owned = nodes.groupBy(F.col("owner").alias("leaf")).agg(F.min("before").alias("owned_from"))
    distinct = paths.join(owned, "leaf").groupBy("node").agg(
        F.sum(F.col("total") - F.greatest("before", "owned_from")).alias("needed"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(distinct, "node").join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", (F.col("said") - F.col("needed")).alias("saved_tokens"),
    )
    return tree, end_lists(steps)
