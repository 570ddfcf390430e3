"""Session and storage-location helpers.

Jobs that write intermediate or published tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting
is absent and Spark runs in local mode (tests, a laptop) does
:func:`storage_root` create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(app_name: str = "tripfold", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed
    joins split at run time; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    conf.update(CORRECTNESS_SETTINGS | AGGREGATION_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Settings the jobs rely on for correct results, whoever built the session.
# A union of two inputs that are each hash-partitioned on the same key may be
# reported as partitioned on that key, letting a later window, aggregate or
# join on the key skip its shuffle; when adaptive execution has resized the
# two inputs differently, rows of one key then meet in different tasks.
# Turning the shortcut off costs one shuffle of the (already collapsed)
# latest-state rows.
CORRECTNESS_SETTINGS = {
    "spark.sql.unionOutputPartitioning": "false",
}

# Rows that are already sorted by a key are aggregated as they come.  Otherwise
# lists per key are built in a hash table first and sorted once more, which takes
# several times the memory and spills to disk on large inputs.
AGGREGATION_SETTINGS = {
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}


def apply_correctness_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`CORRECTNESS_SETTINGS` and :data:`AGGREGATION_SETTINGS` to ``spark`` (runtime SQL settings)."""
    for key, value in (CORRECTNESS_SETTINGS | AGGREGATION_SETTINGS).items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    local-mode session gets a fresh private folder (registered as the
    checkpoint directory); a cluster session without the setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app_id]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running jobs that write")
    root = tempfile.mkdtemp(prefix="tripfold-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "_checkpoints"))
    _LOCAL_ROOTS[app_id] = root
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below :func:`storage_root` for one run."""
    return f"{storage_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"
