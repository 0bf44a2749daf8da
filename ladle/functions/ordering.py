"""Global order on a distributed table: prefix sums and exact quantiles.

A running total over a whole table is the classic single-task trap: a window
without ``partitionBy`` moves every row to one executor. ``ordered_prefix_sum``
avoids it. Rows are range-partitioned on the sort keys (Spark samples the
keys, so even one hot key value is spread across ranges), each range is
materialised once with a reliable checkpoint so that its partition index is
stable, the per-range totals (one row per range) give each range its starting
offset, and a window *within* each range adds the local running total.

``exact_quantiles`` builds on it: values are first reduced to distinct
``(value, count)`` rows with a partial aggregation, then each distinct value
learns how many values precede it, and the order statistics needed for
linear interpolation are picked out with one more aggregation. No step holds
more than one range of distinct values in a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.small import collect_small, join_small_nullsafe
from ladle.session import ensure_checkpoint_dir, materialize


def ordered_prefix_sum(df: DataFrame, orders: Sequence[Column], weight: str, out: str,
                       group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows before this one.

    Rows are ordered by ``orders`` within each group of ``group_cols`` (the
    sum restarts at 0 in every group). Rows that tie on every sort key are
    ordered arbitrarily among themselves.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    g = list(group_cols)
    keys = [F.col(c).asc_nulls_last() for c in g] + list(orders)
    # Enough ranges that each fits a task: at least one per input partition.
    parts = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")),
                                  df.rdd.getNumPartitions())
    ranged = (df.repartitionByRange(parts, *keys)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy(*g, "_range").agg(F.sum(weight).alias("_total"))
    before_range = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_range",
                            F.coalesce(F.sum("_total").over(before_range), F.lit(0)).alias("_range_offset"))
    local = Window.partitionBy("_range", *g).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    joined = join_small_nullsafe(with_local, offsets, [*g, "_range"],
                                 known_rows=None if g else parts)
    return (joined.withColumn(out, F.col("_range_offset") + F.col("_local"))
            .drop("_range", "_range_offset", "_local"))


def value_counts(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null, non-NaN values with their multiplicity ``_c``."""
    v = F.col(value)
    kept = df.where(v.isNotNull() & ~F.isnan(v.cast("double")))
    return kept.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                    group_cols: Sequence[str] = (), max_groups: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For ``n`` values sorted ascending, quantile ``p`` sits at position
    ``p * (n - 1)`` counted from 0 and interpolates between its two
    neighbours. Nulls and NaN are ignored. Returns one row per group (one
    row in total without groups, with null quantiles when there are no
    values) holding ``n`` and one column per entry of ``probs``.
    """
    return quantiles_of_counts(materialize(value_counts(df, value, group_cols)), value, probs, group_cols, max_groups)


def quantiles_of_counts(counts: DataFrame, value: str, probs: Mapping[str, float],
                        group_cols: Sequence[str] = (), max_groups: int | None = None) -> DataFrame:
    """``exact_quantiles`` of values that ``value_counts`` has counted already."""
    g = list(group_cols)
    ranked = ordered_prefix_sum(counts, [F.col(value).asc()], "_c", "_before", group_cols=g)
    if g:
        sizes = ranked.groupBy(*g).agg(F.sum("_c").alias("n"))
        ranked = join_small_nullsafe(ranked, sizes, g, known_rows=max_groups)
        n = F.col("n")
    else:
        total = collect_small(ranked.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("n")))[0]["n"]
        ranked = ranked.withColumn("n", F.lit(int(total)).cast("long"))
        n = F.col("n")
    x = F.col(value).cast("double")
    start, stop = F.col("_before"), F.col("_before") + F.col("_c")
    aggs = [F.max(n).alias("n")] if g else [F.first(n).alias("n")]
    finals = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (n - 1).cast("double")
        k = F.floor(pos)
        k_next = F.least(k + 1, n - 1)
        aggs.append(F.max(F.when((start <= k) & (k < stop), x)).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((start <= k_next) & (k_next < stop), x)).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - k).alias(f"_{name}_frac"))
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        finals.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    summary = ranked.groupBy(*g).agg(*aggs) if g else ranked.agg(*aggs)
    if not g:
        summary = summary.withColumn("n", F.lit(int(total)).cast("long"))
    return summary.select(*g, "n", *finals)


def next_in_order(df: DataFrame, part_cols: Sequence[str], pos_col: str, value_cols: Sequence[str],
                  block_size: int = 1 << 20) -> DataFrame:
    """Add ``next_<col>`` for each value column: the values of the next row by ``pos_col``.

    A plain ``lead`` over one long sequence puts the whole sequence in one
    task. Here rows are cut into blocks of ``block_size`` positions; ``lead``
    runs within each block, and the last row of a block takes the first row of
    the next non-empty block from a table of block heads (one row per block).
    The last row of the sequence gets nulls.
    """
    part = list(part_cols)
    values = list(value_cols)
    blocked = df.withColumn("_blk", F.floor(F.col(pos_col) / F.lit(block_size)))
    within = Window.partitionBy(*part, "_blk").orderBy(pos_col)
    nexts = [F.lead(v).over(within).alias(f"next_{v}") for v in values]
    led = blocked.select("*", *nexts, F.lead(pos_col).over(within).alias("_next_pos"))
    heads = blocked.groupBy(*part, "_blk").agg(
        F.min_by(F.struct(*values), F.col(pos_col)).alias("_head"))
    by_block = Window.partitionBy(*part).orderBy("_blk")
    heads = heads.select(*part, "_blk", F.lead("_head").over(by_block).alias("_next_head"))
    inner = led.where(F.col("_next_pos").isNotNull())
    tails = (led.where(F.col("_next_pos").isNull()).drop(*[f"next_{v}" for v in values])
             .join(heads, on=[*part, "_blk"], how="left")
             .select(*df.columns, *[F.col("_next_head")[v].alias(f"next_{v}") for v in values],
                     F.lit(None).cast("long").alias("_next_pos"), "_blk"))
    return inner.unionByName(tails).drop("_blk", "_next_pos")
