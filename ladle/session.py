"""Session settings and shared-folder helpers.

``recommended_conf`` lists the settings the jobs are designed for: adaptive
query execution (runtime join strategy, partition coalescing and skew-join
splitting for hot recipes and heavy reviewers), UTC session time and no UI.

Jobs that must persist data (stored tables, streaming state, reliable
checkpoints) write below ``spark.checkpoint.dir``, the folder the cluster
shares between executors. Nothing is ever written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

recommended_conf: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ladle",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ``recommended_conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: the jobs never fall back to a
    machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the job needs a folder shared by all executors")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` when set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``shared_path(spark, 'store')``."""
    return "/".join([checkpoint_root(spark), "ladle", *parts])


def stable_key(*values: str) -> str:
    """Short stable hash used to key stored outputs by their input paths."""
    return hashlib.sha1("|".join(values).encode()).hexdigest()[:16]


def run_id() -> str:
    """A fresh identifier for one run's staging output."""
    return uuid.uuid4().hex


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a job, so it
    is computed once instead of once per branch; a lost executor re-reads the
    files instead of recomputing the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def input_signature(spark: SparkSession, *paths: str) -> str:
    """Stable key of the files under ``paths`` (names, sizes, modification times).

    Changes whenever an input file is added, removed or rewritten, so results
    stored under it are never reused for different data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return stable_key(*sorted(parts))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never a path given by the caller)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
