"""Spark session settings suited to billing jobs, and the shared state folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every billing job relies on: adaptive execution (partition
# coalescing and skew-join splitting), UTC session time so naive timestamps
# never shift, ANSI arithmetic so money overflows fail loudly, checkpoint
# files removed once nothing refers to them, and no web UI.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "travelbill",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the billing defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Largest file size at which a table is broadcast unmeasured. Spark takes the few columns
# that a join needs from the compressed size of the files; in memory they are up to 40
# times as large.
UNMEASURED_BROADCAST = 256 << 10

# Largest size at which shuffled rows are broadcast. A billing run has about a hundred
# joins, and all that they broadcast goes through Spark's driver.
MEASURED_BROADCAST = 1 << 20


def broadcast_by_measured_size(spark: SparkSession) -> None:
    """Have ``spark`` broadcast only small master tables by the size of their files.

    Any other table is broadcast when its rows, once shuffled, turn out to be few, so
    what passes through Spark's driver doesn't grow with the bookings. A lower
    threshold, or none, is left as it is.
    """
    by_files, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    limit = spark.conf.get(by_files)
    size = -1 if limit.startswith("-") else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(limit)
    if size <= UNMEASURED_BROADCAST:
        return
    if spark.conf.get(measured, None) is None:
        spark.conf.set(measured, str(min(size, MEASURED_BROADCAST)))
    spark.conf.set(by_files, str(UNMEASURED_BROADCAST))


_LOCAL_ROOTS: dict[str, str] = {}


def state_dir(spark: SparkSession, name: str) -> str:
    """Folder for checkpoints and written intermediate tables of job ``name``.

    It lives under the cluster's shared ``spark.checkpoint.dir``. A session
    without that setting gets a fresh private folder only when it runs in local
    mode, where driver and executors share one machine; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="travelbill-state-")
        root = _LOCAL_ROOTS[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, name)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared state root that no earlier run has used."""
    return os.path.join(state_dir(spark, name), uuid.uuid4().hex)
