"""Histograms and box summaries: the tables behind the distribution charts.

Histogram: equal-width bins over ``[lo, hi]`` (widened by 0.5 each way when
``lo == hi``), value ``x`` in bin ``min(floor((x - lo) / w), bins - 1)``, every
bin present, empty ones with count 0. Edges are either shared by all groups
(one global min/max, two scalars on the driver) or per group (a small bounds
table joined back, broadcast behind a size check). Empty bins come from
``sequence(0, bins - 1)`` exploded per group, never from a cross join.

Both reduce their input to counted distinct values first and store those, so
the reviews or joins behind them are read once.

Box: exact quantiles 0.25/0.5/0.75 with linear interpolation (see
``ladle.functions.ordering``), whiskers at the furthest values within 1.5 IQR
(never inside the box), and the count of values beyond them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.ordering import quantiles_of_counts, value_counts
from ladle.functions.small import collect_small, join_small_nullsafe
from ladle.operators.prepare import JOIN_CLEAN_SQL, REVIEWS_SQL
from ladle.operators.ratings import SPLIT_BY_MEDIAN_SQL
from ladle.session import materialize


def _bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    return F.least(F.floor((x.cast("double") - lo) / width), F.lit(bins - 1)).cast("int")


def _widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))


def histogram(df: DataFrame, value: str, bins: int, group_cols: Sequence[str] = (),
              per_group_edges: bool = False, max_groups: int | None = None) -> DataFrame:
    """``*group_cols, bin, bin_lo, bin_hi, count`` over the non-null ``value``s.

    With ``per_group_edges`` each group gets edges from its own values;
    otherwise all groups share the global edges.
    """
    g = list(group_cols)
    x = F.col(value)
    vals = materialize(value_counts(df, value, g))
    if per_group_edges and g:
        raw = vals.groupBy(*g).agg(F.min(x).cast("double").alias("_lo0"),
                                   F.max(x).cast("double").alias("_hi0"))
        lo, hi = _widened(F.col("_lo0"), F.col("_hi0"))
        bounds = raw.select(*g, lo.alias("_lo"), ((hi - lo) / bins).alias("_w"))
        binned = join_small_nullsafe(vals, bounds, g, known_rows=max_groups).withColumn(
            "bin", _bin_index(x, F.col("_lo"), F.col("_w"), bins))
        counts = binned.groupBy(*g, "bin").agg(F.sum("_c").alias("count"))
        grid = bounds.select(*g, "_lo", "_w",
                             F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        lo_c, w_c = F.col("_lo"), F.col("_w")
    else:
        row = collect_small(vals.agg(F.min(x).cast("double").alias("lo"),
                                     F.max(x).cast("double").alias("hi")))[0]
        if row["lo"] is None:
            spark = df.sparkSession
            schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in g]
                               + ["bin int", "bin_lo double", "bin_hi double", "count bigint"])
            return spark.createDataFrame([], schema)
        lo_v, hi_v = row["lo"], row["hi"]
        if lo_v == hi_v:
            lo_v, hi_v = lo_v - 0.5, hi_v + 0.5
        w_v = (hi_v - lo_v) / bins
        lo_c, w_c = F.lit(lo_v), F.lit(w_v)
        binned = vals.withColumn("bin", _bin_index(x, lo_c, w_c, bins))
        counts = binned.groupBy(*g, "bin").agg(F.sum("_c").alias("count"))
        seq = F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
        if g:
            grid = counts.select(*g).distinct().select(*g, seq)
        else:
            grid = df.sparkSession.range(1).select(seq)
    grid_rows = None if max_groups is None else max_groups * bins
    joined = join_small_nullsafe(grid, counts, [*g, "bin"], how="left", known_rows=grid_rows)
    b = F.col("bin")
    return joined.select(*g, b.cast("int").alias("bin"),
                         (lo_c + b * w_c).alias("bin_lo"),
                         (lo_c + (b + 1) * w_c).alias("bin_hi"),
                         F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def box_summary(df: DataFrame, value: str, group_cols: Sequence[str] = (),
                with_mean: bool = False, max_groups: int | None = None) -> DataFrame:
    """``*group_cols, [mean], n, q1, median, q3, whisker_lo, whisker_hi, n_outliers``."""
    values = df.select(*group_cols, F.col(value).cast("double").alias("_x"))
    return _box_of_counts(materialize(value_counts(values, "_x", group_cols)), group_cols, with_mean, max_groups)


def _box_of_counts(vals: DataFrame, group_cols: Sequence[str], with_mean: bool, max_groups: int | None) -> DataFrame:
    """``box_summary`` of the values ``_x``, each held ``_c`` times."""
    g = list(group_cols)
    quart = quantiles_of_counts(vals, "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, g, max_groups)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*g, "n", "q1", "median", "q3",
                          (F.col("q1") - 1.5 * iqr).alias("_flo"),
                          (F.col("q3") + 1.5 * iqr).alias("_fhi"))
    v, c = F.col("_x"), F.col("_c")

    def spread(lo: Column, hi: Column) -> list[Column]:
        return [F.min(F.when(v >= lo, v)).alias("_in_lo"), F.max(F.when(v <= hi, v)).alias("_in_hi"),
                F.sum(F.when((v < lo) | (v > hi), c).otherwise(0)).alias("n_outliers"),
                (F.sum(v * c) / F.sum(c)).alias("mean")]

    if g:
        stats = (join_small_nullsafe(vals, fences, g, known_rows=max_groups)
                 .groupBy(*g).agg(*spread(F.col("_flo"), F.col("_fhi"))))
        out = join_small_nullsafe(fences, stats, g, known_rows=max_groups)
    else:
        f = collect_small(fences)[0]
        if f["n"] == 0:
            out = fences.select("n", "q1", "median", "q3",
                                F.lit(None).cast("double").alias("_in_lo"),
                                F.lit(None).cast("double").alias("_in_hi"),
                                F.lit(0).cast("long").alias("n_outliers"),
                                F.lit(None).cast("double").alias("mean"))
        else:
            stats = vals.agg(*spread(F.lit(f["_flo"]), F.lit(f["_fhi"])))
            out = stats.select(F.lit(f["n"]).cast("long").alias("n"),
                               F.lit(f["q1"]).cast("double").alias("q1"),
                               F.lit(f["median"]).cast("double").alias("median"),
                               F.lit(f["q3"]).cast("double").alias("q3"),
                               "_in_lo", "_in_hi", "n_outliers", "mean")
    cols = [*g] + (["mean"] if with_mean else []) + [
        F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        F.least(F.col("_in_lo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_in_hi"), F.col("q3")).alias("whisker_hi"),
        F.col("n_outliers").cast("long").alias("n_outliers")]
    return out.select(*cols)


def box_outliers(values: DataFrame, max_boxes: int | None = None) -> DataFrame:
    """``box, value, count``: the distinct values beyond the whiskers of each box's summary.

    ``values`` has one row per plotted value, with columns box and value;
    ``max_boxes`` is the number of boxes where it is known. Values are counted
    before they meet the whiskers.
    """
    counts = materialize(value_counts(values.select("box", F.col("value").cast("double").alias("_x")), "_x", ["box"]))
    whiskers = _box_of_counts(counts, ["box"], False, max_boxes).select("box", "whisker_lo", "whisker_hi")
    return (join_small_nullsafe(counts, whiskers, ["box"], known_rows=max_boxes)
            .where((F.col("_x") < F.col("whisker_lo")) | (F.col("_x") > F.col("whisker_hi")))
            .select("box", F.col("_x").alias("value"), F.col("_c").alias("count")))


def rating_box(reviews: DataFrame) -> DataFrame:
    """Box summary of the non-null ratings of all reviews."""
    return box_summary(reviews, "rating")


def recipe_review_histogram(per_recipe: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of ``review_count`` (recipe ids are not binned)."""
    return histogram(per_recipe, "review_count", bins)


def user_review_histogram(per_user: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of ``nb_reviews`` with linear bins."""
    return histogram(per_user, "nb_reviews", bins)


def ratings_by_year(filtered: DataFrame) -> DataFrame:
    """``year, rating, count`` over ``filter_years`` rows, null ratings left out."""
    return (filtered.where(F.col("rating").isNotNull())
            .groupBy(F.year("date").alias("year"), "rating")
            .agg(F.count(F.lit(1)).alias("count")))


def ratings_by_minutes(joined_short: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of ``minutes`` per rating with edges shared by all ratings."""
    rated = joined_short.where(F.col("rating").isNotNull())
    return histogram(rated, "minutes", bins, group_cols=["rating"], max_groups=None)


def ratings_by_steps(joined: DataFrame, max_steps: int = 40, bins: int = 20) -> DataFrame:
    """Histogram of ``n_steps <= max_steps`` per rating with shared edges."""
    rated = joined.where((F.col("n_steps") <= max_steps) & F.col("rating").isNotNull())
    return histogram(rated, "n_steps", bins, group_cols=["rating"])


def popularity_group_box(groups: DataFrame) -> DataFrame:
    """Box summary and mean of ``avg_rating`` per ``ab_group``."""
    return box_summary(groups, "avg_rating", group_cols=["ab_group"], with_mean=True, max_groups=2)


def popularity_group_density(groups: DataFrame, bins: int = 20) -> DataFrame:
    """Density histogram of ``avg_rating``; each group has its own edges."""
    h = histogram(groups, "avg_rating", bins, group_cols=["ab_group"], per_group_edges=True,
                  max_groups=2)
    total = F.sum("count").over(Window.partitionBy("ab_group"))
    density = F.col("count") / (total * (F.col("bin_hi") - F.col("bin_lo")))
    return h.select("ab_group", density.alias("density"), "bin", "bin_lo", "bin_hi", "count")


RATINGS_BY_YEAR_SQL = f"""
SELECT CAST(year(date) AS INT) AS year, rating, CAST(count(*) AS BIGINT) AS count
FROM ({REVIEWS_SQL})
WHERE year(date) BETWEEN 2004 AND 2010 AND rating IS NOT NULL GROUP BY 1, 2
"""


def histogram_sql(source: str, value: str, bins: int, group: str | None = None) -> str:
    """DuckDB SQL of ``histogram`` with shared edges, for testing."""
    g_sel = f"{group}, " if group else ""
    grid_src = (f"(SELECT DISTINCT {group} FROM v) gg, range({bins}) r(bin)" if group
                else f"range({bins}) r(bin)")
    g_join = f"AND c.{group} IS NOT DISTINCT FROM gg.{group}" if group else ""
    return f"""
WITH v AS (SELECT {g_sel}CAST({value} AS DOUBLE) AS x FROM ({source}) WHERE {value} IS NOT NULL),
     b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
     b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                  CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
     w AS (SELECT lo, (hi - lo) / {bins} AS w FROM b),
     c AS (SELECT {g_sel}CAST(least(floor((x - lo) / w), {bins - 1}) AS INT) AS bin, count(*) AS n
           FROM v, w GROUP BY ALL)
SELECT {('gg.' + group + ', ') if group else ''}CAST(r.bin AS INT) AS bin, lo + r.bin * w AS bin_lo,
       lo + (r.bin + 1) * w AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM {grid_src} CROSS JOIN w LEFT JOIN c ON c.bin = r.bin {g_join}
"""


RECIPE_REVIEW_HISTOGRAM_SQL = histogram_sql(
    f"SELECT recipe_id, count(*) AS review_count FROM ({REVIEWS_SQL}) GROUP BY recipe_id",
    "review_count", 30)

USER_REVIEW_HISTOGRAM_SQL = histogram_sql(
    f"SELECT user_id, count(*) AS nb_reviews FROM ({REVIEWS_SQL}) GROUP BY user_id",
    "nb_reviews", 30)

RATINGS_BY_MINUTES_SQL = histogram_sql(
    f"SELECT * FROM ({JOIN_CLEAN_SQL}) WHERE minutes <= 100 AND rating IS NOT NULL",
    "minutes", 20, group="rating")

RATINGS_BY_STEPS_SQL = histogram_sql(
    f"SELECT * FROM ({JOIN_CLEAN_SQL}) WHERE n_steps <= 40 AND rating IS NOT NULL",
    "n_steps", 20, group="rating")

RATING_BOX_SQL = f"""
WITH v AS (SELECT CAST(rating AS DOUBLE) AS x FROM ({REVIEWS_SQL}) WHERE rating IS NOT NULL),
     q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                  quantile_cont(x, 0.75) AS q3 FROM v),
     f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT CAST(n AS BIGINT) AS n, q1, median, q3,
       least((SELECT min(x) FROM v WHERE x >= flo), q1) AS whisker_lo,
       greatest((SELECT max(x) FROM v WHERE x <= fhi), q3) AS whisker_hi,
       CAST((SELECT count(*) FROM v WHERE x < flo OR x > fhi) AS BIGINT) AS n_outliers
FROM f
"""


def _group_box_sql() -> str:
    return f"""
WITH v AS (SELECT ab_group, CAST(avg_rating AS DOUBLE) AS x FROM ({SPLIT_BY_MEDIAN_SQL})
           WHERE avg_rating IS NOT NULL),
     q AS (SELECT ab_group, avg(x) AS mean, count(*) AS n, quantile_cont(x, 0.25) AS q1,
                  quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
           FROM v GROUP BY ab_group),
     f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT f.ab_group, f.mean, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       least(min(CASE WHEN v.x >= f.flo THEN v.x END), f.q1) AS whisker_lo,
       greatest(max(CASE WHEN v.x <= f.fhi THEN v.x END), f.q3) AS whisker_hi,
       CAST(count_if(v.x < f.flo OR v.x > f.fhi) AS BIGINT) AS n_outliers
FROM f JOIN v USING (ab_group)
GROUP BY f.ab_group, f.mean, f.n, f.q1, f.median, f.q3
"""


def _group_density_sql(bins: int = 20) -> str:
    return f"""
WITH v AS (SELECT ab_group, CAST(avg_rating AS DOUBLE) AS x FROM ({SPLIT_BY_MEDIAN_SQL})
           WHERE avg_rating IS NOT NULL),
     b0 AS (SELECT ab_group, min(x) AS lo0, max(x) AS hi0, count(*) AS n FROM v GROUP BY ab_group),
     b AS (SELECT ab_group, n, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                  CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
     w AS (SELECT ab_group, n, lo, (hi - lo) / {bins} AS w FROM b),
     c AS (SELECT v.ab_group, CAST(least(floor((x - lo) / w), {bins - 1}) AS INT) AS bin, count(*) AS cnt
           FROM v JOIN w USING (ab_group) GROUP BY ALL),
     g AS (SELECT w.*, r.bin FROM w, range({bins}) r(bin))
SELECT g.ab_group, coalesce(c.cnt, 0) / (g.n * ((g.lo + (g.bin + 1) * g.w) - (g.lo + g.bin * g.w)))
           AS density,
       CAST(g.bin AS INT) AS bin, g.lo + g.bin * g.w AS bin_lo, g.lo + (g.bin + 1) * g.w AS bin_hi,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON c.ab_group = g.ab_group AND c.bin = g.bin
"""


POPULARITY_GROUP_BOX_SQL = _group_box_sql()
POPULARITY_GROUP_DENSITY_SQL = _group_density_sql()


BOX_OUTLIERS_SQL = f"""
WITH b AS (SELECT 'rating' AS box, whisker_lo, whisker_hi FROM ({RATING_BOX_SQL})
           UNION ALL SELECT ab_group, whisker_lo, whisker_hi FROM ({POPULARITY_GROUP_BOX_SQL})),
     v AS (SELECT 'rating' AS box, CAST(rating AS DOUBLE) AS value FROM ({REVIEWS_SQL})
           UNION ALL SELECT ab_group, avg_rating FROM ({SPLIT_BY_MEDIAN_SQL}))
SELECT box, value, CAST(count(*) AS BIGINT) AS count FROM v JOIN b USING (box)
WHERE value < whisker_lo OR value > whisker_hi GROUP BY box, value
"""
