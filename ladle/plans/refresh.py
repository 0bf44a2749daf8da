"""The periodic job: renew the stored tables and report what changed.

Every run stores all ten tables as one new version below ``root``. A version
counts only once its marker file exists, and the marker is written last, so
readers see either the former tables or all of the new ones, and a run that
stops midway changes nothing. Former versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.plans.etl import store_core_tables
from ladle.session import remove_own_folder
from ladle.sources import store

_MARKER = "_complete"


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _numbers(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all version folders, finished or not, in order."""
    fs, folder = _file_system(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))


def version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/version={number}"


def versions(spark: SparkSession, root: str) -> list[int]:
    """The finished versions under ``root``, the current one last."""
    return [n for n in _numbers(spark, root) if store.path_exists(spark, f"{version_path(root, n)}/{_MARKER}")]


def read_version(spark: SparkSession, root: str, number: int | None = None) -> dict[str, DataFrame]:
    """The ten tables of one finished version, by default the current one."""
    finished = versions(spark, root)
    if not finished or (number is not None and number not in finished):
        raise FileNotFoundError(f"no finished version {'' if number is None else number} under {root}")
    return store.read_tables(spark, version_path(root, number or finished[-1]))


def _same(a: Column, b: Column, tolerance: float) -> Column:
    near = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def _computed(table: DataFrame) -> list[str]:
    return [c for c, kind in table.dtypes if kind == "double"]


def _row_counts(table: DataFrame, n: str, doubles: str) -> DataFrame:
    """Equal rows counted under a 128-bit hash of all columns but computed doubles.

    Missing columns hash like nulls.
    """
    computed = _computed(table)
    exact = F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in sorted(table.columns) if c not in computed])
    values = F.array(*[F.col(f"`{c}`") for c in sorted(computed)]).cast("array<double>")
    return (table.select(F.unhex(F.md5(F.to_json(exact))).alias("row"), values.alias("values"))
            .groupBy("row").agg(F.count(F.lit(1)).alias(n), *([F.min("values").alias(doubles)] if doubles else [])))


def compare_rows(former: DataFrame, later: DataFrame, tolerance: float = 1e-9) -> tuple[int, int, int, int]:
    """Rows before, rows after, rows added and rows removed, as often as they occur.

    A changed row is one removed and one added. Columns of type double may
    differ by the relative ``tolerance``; a table that has some must have a key
    among its other columns.
    """
    old, new = ("old", "new") if _computed(former) or _computed(later) else ("", "")
    both = _row_counts(former, "before", old).join(_row_counts(later, "after", new), "row", "full_outer")
    before, after = F.coalesce("before", F.lit(0)), F.coalesce("after", F.lit(0))
    kept = F.least(before, after)
    if old:
        close = F.forall(F.arrays_zip("old", "new"), lambda v: _same(v["old"], v["new"], tolerance))
        kept = F.when(F.coalesce(close, F.lit(False)), kept).otherwise(0)
    totals = both.agg(F.sum(before), F.sum(after), F.sum(after - kept), F.sum(before - kept)).first()
    return tuple(t or 0 for t in totals)


def refresh_tables(spark: SparkSession, interactions_csv: str, recipes_csv: str, root: str) -> DataFrame:
    """Store a new version of the tables and report ``table_name, rows_before, rows_after, rows_added, rows_removed``.

    The first run has nothing before it: every row is added.
    """
    finished = versions(spark, root)
    number = max(_numbers(spark, root), default=0) + 1
    target = version_path(root, number)
    try:
        store_core_tables(spark, interactions_csv, recipes_csv, target)
        later = store.read_tables(spark, target)
        if finished:
            former = read_version(spark, root, finished[-1])
            report = [(name, *compare_rows(former[name], later[name])) for name in store.CORE_TABLES]
        else:
            report = [(name, 0, n, n, 0) for name, n in ((name, later[name].count()) for name in store.CORE_TABLES)]
    except BaseException:
        remove_own_folder(spark, target)
        raise
    fs, marker = _file_system(spark, f"{target}/{_MARKER}")
    fs.create(marker, False).close()
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint")
