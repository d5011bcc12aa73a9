"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime join choice,
# partition coalescing, skew-join splitting) and a fixed UTC session zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state that need not fit in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "bloomstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also makes it the RDD checkpoint dir.

    On a cluster this setting must name a folder every executor can reach.
    Only in local mode, when it is unset, a fresh local folder stands in.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = _LOCAL_FALLBACK.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="bloomstar-"))
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    from bloomstar.sources.storage import new_version_name

    return f"{checkpoint_root(spark)}/{purpose}/{new_version_name()}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint root and read it back.

    Used where a result feeds several consumers or an iterative algorithm:
    it is computed exactly once (``DataFrame.checkpoint`` without caching
    would compute it twice), the lineage is cut, and a lost executor only
    re-reads the stored files.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
