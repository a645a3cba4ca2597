"""Conversations as one tree of shared openings, to see what storing each opening once saves.

Every distinct sequence of first turns is a node; its parent lacks the last
turn, and the root is the empty conversation.  A walk around the tree enters and
leaves each node once.  The walk is a linked list, whose sums up to each step are
found by shortening it: tasks follow the links that stay among their own rows,
and one row is left of each stretch.  What a node holds below it is the
difference of the sums where the walk leaves and where it enters.

Turns are compared by 128 bits of hashes.  Long conversations and nodes with many
children are handled in parts.

Defined cases: turns without a number come first; null roles and texts are
empty; turns with equal numbers are ordered by content, and repeated ones all
count; a conversation without turns ends at the root; without conversations
there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenpost.session import shared_dir

#: Turns of a conversation that are numbered together.
TURNS_TOGETHER = 1024
#: Parts in which the children of a node are linked.
PARTS = 64
#: Steps of the walk in a task.
STEPS_TOGETHER = 100_000

LIST = "conv_id long, step long, next_conv long, next_step long, leaves long, saved long"
PLACED = LIST + ", head_conv long, head_step long, leaves_before long, saved_before long"


def _up_to(rows: DataFrame, order: list[Column], sums: dict[str, tuple]) -> DataFrame:
    """Add running totals over each conversation: ``{name: (aggregate, column, how two totals join)}``.

    Totals run within each part of a conversation, then over the parts.
    """
    part = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[f(c).alias(name) for name, (f, c, _) in sums.items()]).select(
        "conv_id", "part", *[(F.sum if f is F.count else f)(name).over(earlier).alias(f"{name}_before")
                             for name, (f, _, _) in sums.items()])
    return rows.select("*", *[f(c).over(part).alias(name) for name, (f, c, _) in sums.items()]).join(
        parts, ["conv_id", "part"]).withColumns(
        {name: join(F.col(name), F.coalesce(f"{name}_before", F.lit(0))) for name, (_, _, join) in sums.items()}).drop(
        *[f"{name}_before" for name in sums])


def openings(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, depth, a, b``, hashes of all turns up to it, ``up_a, up_b`` without it, ``bytes``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), role, text).alias("two"),
        F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-(1 << 62))).alias("part"))
    numbered = _up_to(said, [F.asc_nulls_first("turn"), F.col("one"), F.col("two")],
                      {"depth": (F.count, F.lit(1), lambda x, y: x + y)})
    placed = numbered.select("conv_id", "part", "depth", "bytes", F.xxhash64("depth", "one").alias("one"),
                             F.xxhash64("depth", "two").alias("two"))
    return _up_to(placed, [F.col("depth")], {
        "a": (F.bit_xor, F.col("one"), Column.bitwiseXOR), "b": (F.bit_xor, F.col("two"), Column.bitwiseXOR)}).select(
        "conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("one")).alias("up_a"),
        F.col("b").bitwiseXOR(F.col("two")).alias("up_b"), "bytes")


def _follow(steps: pa.Table) -> pa.Table:
    """For each step the first of its stretch in this table and the sums before it; for the first, all of its stretch."""
    conv, step, next_conv, next_step, leaves, saved = (
        steps[c].combine_chunks().fill_null(-1).to_numpy() for c in steps.column_names[:6])
    last = steps["next_step"].combine_chunks().is_null().to_numpy(zero_copy_only=False)
    codes = np.unique(np.concatenate([conv, next_conv]), return_inverse=True)[1]
    wide = max(step.max(), next_step.max()) + 2
    key, next_key = codes[:len(conv)] * wide + step, codes[len(conv):] * wide + next_step
    order = np.argsort(key)
    found = order[np.minimum(np.searchsorted(key, next_key, sorter=order), len(key) - 1)]
    inside = (key[found] == next_key) & ~last
    head = np.arange(len(key))
    head[found[inside]] = np.flatnonzero(inside)
    started = head == np.arange(len(key))
    before = [np.where(started, 0, x[head]) for x in (leaves, saved)]
    while not started[head].all():
        before = [x + x[head] for x in before]
        head = head[head]
    tail = np.flatnonzero(~inside)
    columns = {c: np.zeros(len(key), np.int64) for c in steps.column_names[2:6]}
    for name, values in zip(columns, (next_conv, next_step, before[0] + leaves, before[1] + saved), strict=True):
        columns[name][head[tail]] = values[tail]
    ends = np.zeros(len(key), bool)
    ends[head[tail]] = last[tail]
    return pa.table({
        "conv_id": conv, "step": step,
        **{c: pa.array(v, mask=ends if c.startswith("next") else None) for c, v in columns.items()},
        "head_conv": conv[head], "head_step": step[head], "leaves_before": before[0], "saved_before": before[1]})


def _follow_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    some = [batch for batch in batches if batch.num_rows]
    if some:
        yield from _follow(pa.Table.from_batches(some)).to_batches(max_chunksize=10_000)


def sums_before(steps: DataFrame, together: int = STEPS_TOGETHER) -> DataFrame:
    """``conv_id, step, leaves_before, saved_before`` for every step of one linked list.

    The first round cuts the list into ranges of conversations, where most links
    stay inside.  Later rounds bring about a quarter of the remaining stretches
    to the task of the stretch after them, until one task can hold the rest.
    """
    rounds: list[DataFrame] = []
    left, count = steps, steps.count()
    while not rounds or count > 1:
        if count <= together and rounds:
            dealt = left.coalesce(1)
        elif not rounds:
            dealt = left.repartitionByRange(count // together + 1, "conv_id", "step")
        else:
            def coin(*key: str) -> Column:
                return F.xxhash64(F.lit(len(rounds)), *key) % 2 == 0

            joins = coin("conv_id", "step") & ~coin("next_conv", "next_step") & F.col("next_step").isNotNull()
            dealt = left.repartition(count // together + 1, *[
                F.when(joins, F.col(after)).otherwise(F.col(own))
                for own, after in (("conv_id", "next_conv"), ("step", "next_step"))])
        rounds.append(dealt.mapInArrow(_follow_all, PLACED).checkpoint())
        left = rounds[-1].where("conv_id = head_conv AND step = head_step").select(
            "conv_id", "step", "next_conv", "next_step", "leaves", "saved")
        count = left.count()
    sums = ["leaves_before", "saved_before"]
    found = rounds.pop().select("conv_id", "step", *sums)
    while rounds:
        heads = found.select(F.col("conv_id").alias("head_conv"), F.col("step").alias("head_step"),
                             *[F.col(c).alias(f"{c}_head") for c in sums])
        found = rounds.pop().join(heads, ["head_conv", "head_step"]).select(
            "conv_id", "step", *[(F.col(c) + F.col(f"{c}_head")).alias(c) for c in sums])
    return found


def _walk(nodes: DataFrame) -> DataFrame:
    """The steps around the tree: ``2 * depth`` enters a node, the next number leaves it."""
    siblings = ["parent_conv_id", "depth"]
    dealt = nodes.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(PARTS)))
    firsts = dealt.where("depth > 0").groupBy(*siblings, "part").agg(F.min("conv_id").alias("first"))
    next_parts = firsts.select(*siblings, "part", F.lead("first").over(
        Window.partitionBy(*siblings).orderBy("part")).alias("next_part"))
    children = firsts.groupBy(*siblings).agg(F.min(F.struct("part", "first"))["first"].alias("child")).select(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "child")
    linked = (
        dealt.withColumn("beside", F.lead("conv_id").over(Window.partitionBy(*siblings, "part").orderBy("conv_id")))
        .join(next_parts, [*siblings, "part"], "left").join(children, ["conv_id", "depth"], "left")
        .withColumn("beside", F.coalesce("beside", "next_part"))
    )
    return linked.select(F.expr("""inline(array(
        struct(conv_id, 2 * depth AS step, coalesce(child, conv_id) AS next_conv,
               2 * depth + if(child IS NULL, 1, 2) AS next_step,
               if(child IS NULL, 1L, 0L) AS leaves, saved),
        struct(conv_id, 2 * depth + 1 AS step, coalesce(beside, parent_conv_id) AS next_conv,
               if(depth = 0, NULL, if(beside IS NULL, 2 * depth - 1, 2 * depth)) AS next_step, 0L AS leaves, 0L AS saved)))"""))


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None,
                 together: int = STEPS_TOGETHER) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` lists every
    ``conv_id`` where some have no turns.  Nodes have ``conv_id`` (the least that
    starts so) with ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_bytes`` (of the texts that are then stored once,
    both for the node and all below it).  Ends have ``conv_id, depth, member``.
    """
    shared_dir(turns.sparkSession)
    rows = openings(turns).checkpoint()
    members = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).distinct()
    node = ["depth", "a", "b"]
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
        "conv_id", "n_convs", *[F.lit(0).cast("long").alias(c) for c in ("up_a", "up_b", "bytes")])
    found = rows.groupBy(*node).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                    *[F.min(c).alias(c) for c in ("up_a", "up_b", "bytes")]).unionByName(root)
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = found.join(parents, ["depth", "up_a", "up_b"], "left").select(
        *node, "conv_id", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")).checkpoint()

    below = sums_before(_walk(nodes.drop("a", "b")).checkpoint(), together).groupBy(
        "conv_id", F.shiftright("step", 1).alias("depth")).agg(
        *[(F.max(f"{c}_before") - F.min(f"{c}_before")).alias(c) for c in ("leaves", "saved")])
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"),
                                                (F.col("depth") - 1).alias("depth")).count()
    tree = nodes.drop("saved").join(below, ["conv_id", "depth"]).join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("count", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"))

    last = rows.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct(*node)).alias("last"))
    ends = members.withColumnRenamed("conv_id", "member").join(last, "member", "left").select(
        "member", *[F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in node]).join(
        nodes.select(*node, "conv_id"), node).select("conv_id", "depth", "member")
    return tree, ends


def member_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: a digest of the members that end at each node, in order and joined by commas.

    A digest runs over its members one by one, so a task reads those of a node
    as a stream and never holds them together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, out = None, hashlib.sha256(), []
        for batch in batches:
            for conv, depth, member in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (conv, depth) == now:
                    state.update(b",%d" % member)
                    continue
                if now:
                    out.append((*now, state.hexdigest()))
                now, state = (conv, depth), hashlib.sha256(b"%d" % member)
            yield _digest_rows(out)
            out = []
        if now:
            yield _digest_rows([(*now, state.hexdigest())])

    return ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member").select(
        "conv_id", "depth", "member").mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv, depth, digest = zip(*rows, strict=True) if rows else [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()),
                                       pa.array(digest, pa.string())], ["conv_id", "depth", "ends_sha256"])


def opening_savings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree with what it saves and a digest of the conversations that end there."""
    tree, ends = opening_tree(turns, conversations)
    return tree.join(member_digests(ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
