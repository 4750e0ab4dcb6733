"""Session helpers shared by the jobs.

All time arithmetic in this library treats zone-less bar times as UTC wall
time, so jobs pin the session time zone to UTC before building a plan.
"""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"


def build_session(
    app_name: str = "barwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    On a cluster, leave ``master`` and ``shuffle_partitions`` unset so the
    cluster's settings apply; AQE coalesces small shuffle partitions anyway.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (bar times are UTC wall times)."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def scratch_root(spark: SparkSession) -> str:
    """Folder for job outputs and lineage cuts: ``spark.checkpoint.dir``.

    Only when the session names none in a local run is a fresh local folder
    taken and recorded in the session, so later calls share it.  On a cluster
    every executor would write to a disk of its own, so that is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="barwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def wall_time(value: datetime) -> Column:
    """A zone-less time as a literal, whatever the time zone of this process."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path under the scratch root that no earlier run used."""
    import uuid

    return os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
