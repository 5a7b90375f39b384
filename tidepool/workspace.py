"""Where jobs read their inputs and write their outputs.

Every job takes the folder of its input tables as an argument.  Outputs (files,
tables, databases, checkpoints) go below a *work root* on shared storage:

1. the session setting ``tidepool.work.dir`` when present, else
2. the cluster's ``spark.checkpoint.dir``.

Only a local-mode session without either setting gets a fresh temporary
folder, which is then also registered as the checkpoint folder.  On a cluster
a machine-local folder would be invisible to the executors, so a missing
setting is an error there.

Each run writes into a new folder of its own, so reruns never clobber each
other and nothing has to be deleted.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "tidepool.work.dir"
JDBC_URL_KEY = "tidepool.jdbc.url"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs; see the module docstring."""
    root = _conf(spark, WORK_DIR_KEY) or _conf(spark, "spark.checkpoint.dir")
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(os.path.join(root, "_checkpoints"))
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or tidepool.work.dir) to a shared folder; "
            "a machine-local folder is not visible to executors"
        )
    root = tempfile.mkdtemp(prefix="tidepool-")
    spark.conf.set(WORK_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "_checkpoints"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing the cluster's folder."""
    if not spark.sparkContext.getCheckpointDir():
        work_root(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def use_utc(spark: SparkSession) -> None:
    """Jobs work in UTC: wall-clock texts, days and hours all mean UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<data_dir>/<name>.parquet``.

    Reading a job input also pins the session to UTC (see :func:`use_utc`).
    """
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_database(spark: SparkSession) -> str | None:
    """The address in ``tidepool.jdbc.url``, if the session has one."""
    return _conf(spark, JDBC_URL_KEY)


def jdbc_url(spark: SparkSession, folder: str) -> str:
    """Database URL for a job.

    ``tidepool.jdbc.url`` names a shared database.  Without it, a local-mode
    session gets an embedded Derby database inside ``folder``, a path or a
    ``file:`` address; embedded Derby lives in this one JVM, so it is only for
    runs without executors of their own.
    """
    url = shared_database(spark)
    if url:
        return url
    if not spark.sparkContext._jsc.sc().isLocal():
        raise RuntimeError("set tidepool.jdbc.url to a database that the executors can reach")
    return f"jdbc:derby:{folder.removeprefix('file://').removeprefix('file:')}/db;create=true"


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
