"""A Merkle tree over a dataset: one root for all rows, and a proof for every row.

Each row becomes a leaf, a SHA-256 digest of its columns. The leaves of a group
(say, a language) form a tree of their own, and the groups' roots form the tree
above them, so a group can be checked alone.

A row's place in its group is written as digits to base ``fan_out``, one column
per digit. Within a block of neighbouring rows the digit columns are grouped
away one after another; each step nests the structs of a level in those of the
next, until one struct holds the block's whole subtree. Walking it with
``transform`` and one ``explode`` gives every row its siblings without a join.
Block roots are the leaves of the next tier, which holds about a thousandth of
the rows; its proofs reach the blocks by a join of single rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.session import materialize

# Rows in a block: the most that one struct nests.
BLOCK_ROWS = 1024

_PATH = "array<struct<before:string,after:string>>"


def field_digest(columns: list[Column]) -> Column:
    """Digest of some values: each as its byte length, a colon and the value, or ``-`` for null."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path in one text: level by level, left to right."""
    return F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"])))


def number_rows(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, a row's place in its group from 0, and ``size``, the group's rows.

    Rows are sorted into ranges over all groups, so a group of any size spreads
    over many tasks; only a count per group and range is summed up.
    """
    keys = ["group", *order]
    ranged = materialize(nodes.repartitionByRange(*[F.col(c).asc_nulls_first() for c in keys])
                         .withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("group", "_range").agg(F.count("*").alias("_n"))
    ranges = Window.partitionBy("group").orderBy("_range")
    counts = counts.select("group", "_range", F.sum("_n").over(Window.partitionBy("group")).alias("size"),
                           (F.sum("_n").over(ranges) - F.col("_n")).alias("_before"))
    inside = Window.partitionBy("group", "_range").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (ranged.join(counts, ["group", "_range"])
            .withColumn("rank", F.col("_before") + F.row_number().over(inside) - 1).drop("_range", "_before"))


def _nest(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Blocks of ``fan_out ** levels`` nodes: group, block, size and node, the nested subtree.

    ``nodes`` has group, size, rank, digest and own (whatever a node carries along).
    """
    digits = [f"_digit{i}" for i in range(levels)]
    rows = nodes.select("group", "size", F.floor(F.col("rank") / fan_out ** levels).alias("block"),
                        *[(F.floor(F.col("rank") / fan_out ** i) % fan_out).alias(d) for i, d in enumerate(digits)],
                        F.struct("digest", "own").alias("node"))
    # All groupings below hold these two columns, so rows move once.
    rows = rows.repartition("group", "block")
    for level, digit in enumerate(digits):
        rows = rows.groupBy("group", "block", "size", *digits[level + 1:]).agg(
            F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "node"))).alias("children"))
        joined = F.array_join(F.transform("children", lambda c: c["node"]["digest"]), "")
        # Hashing ends at the level where a single node is left of the whole group.
        digest = F.when(F.col("size") > fan_out ** level, F.sha2(joined, 256)).otherwise(joined)
        rows = rows.withColumn("node", F.struct(digest.alias("digest"), "children")).drop("children")
    return materialize(rows)


def _walk(node: Column, level: int, fan_out: int, above: Column) -> Column:
    """Array of (own, path) for the leaves below ``node``; ``above`` is the path from ``node`` on."""
    if level == 0:
        return F.array(F.struct(node["own"].alias("own"), above.alias("path")))
    digests = F.transform(node["children"], lambda c: c["node"]["digest"])

    def below(child: Column, i: Column) -> Column:
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                        F.array_join(F.slice(digests, i + 2, F.lit(fan_out)), "").alias("after"))
        steps = F.when(F.col("size") > fan_out ** (level - 1), F.array(step)).otherwise(F.array().cast(_PATH))
        return _walk(child["node"], level - 1, fan_out, F.concat(steps, above))

    return F.flatten(F.transform(node["children"], below))


def _grow(nodes: DataFrame, fan_out: int, levels: int) -> list[DataFrame]:
    """The tiers of blocks over numbered nodes; the last one has one block for each group."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tiers = [_nest(nodes, fan_out, levels)]
    step = fan_out ** levels
    while largest > step:
        largest = -(-largest // step)
        roots = tiers[-1].select("group", F.ceil(F.col("size") / step).alias("size"), F.col("block").alias("rank"),
                                 F.col("node.digest").alias("digest"), F.struct(F.col("block").alias("rank")).alias("own"))
        tiers.append(_nest(roots, fan_out, levels))
    return tiers


def _descend(tiers: list[DataFrame], tops: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """(group, own, path, tree) for every node that the first tier's blocks hold.

    ``tops`` has one row for each group: the path above its subroot, and
    ``tree``, which is handed down as it is.
    """
    above = tops.withColumn("own", F.struct(F.lit(0).cast("long").alias("rank")))
    for tier in reversed(tiers):
        above = above.select("group", F.col("own.rank").alias("block"), "path", "tree")
        above = tier.join(above, ["group", "block"]).select(
            "group", "tree", F.explode(_walk(F.col("node"), levels, fan_out, F.col("path"))).alias("_leaf")).select(
            "group", "_leaf.own", "_leaf.path", "tree")
    return above


def prove(leaves: DataFrame, group: str, order: str, fan_out: int = 2, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add path, subroot and root to rows that have a ``digest`` each.

    Rows of one ``group`` ascend by ``order``; every ``fan_out`` consecutive
    nodes become the digest of their digests until one is left, the group's
    subroot. The subroots, by group, make the root in the same way. ``path``
    lists, level by level up to the root, the digests before and after a row's
    own node among those hashed together. Null groups and orders come first
    and are like any other value; rows with equal order are sorted by digest.
    An empty table gives no rows.
    """
    levels = max(1, int(math.log(block_rows, fan_out)))
    # A sign before each name keeps null apart from the empty text, and first.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(name.alias("group"), F.col(order).alias("_order"), "digest", F.struct(*leaves.columns).alias("own"))
    tiers = _grow(number_rows(rows, ["_order", "digest"]), fan_out, levels)
    subroots = tiers[-1].select(F.lit("").alias("group"), F.col("group").alias("_order"), F.col("node.digest").alias("digest"))
    upper = _grow(number_rows(subroots.withColumn("own", F.struct("_order", "digest")), ["_order"]), fan_out, levels)
    root = upper[-1].select("group", F.array().cast(_PATH).alias("path"), F.col("node.digest").alias("tree"))
    groups = _descend(upper, root, fan_out, levels).select(
        F.col("own._order").alias("group"), "path",
        F.struct(F.col("own.digest").alias("subroot"), F.col("tree").alias("root")).alias("tree"))
    return _descend(tiers, groups, fan_out, levels).select("own.*", "path", "tree.subroot", "tree.root")
