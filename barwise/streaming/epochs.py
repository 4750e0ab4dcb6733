"""Helpers for ``foreachBatch`` jobs whose side outputs must survive retries.

Every micro-batch writes its outputs under ``<table>/epoch=<batch id>``
with overwrite, so re-running a batch after a failure replaces its own
output instead of adding to it.  Each batch also writes a one-row summary
holding the cumulative carry (running maxima, emitted threshold); the next
batch reads only its predecessor's summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.session import wall_time
from pyspark.errors import AnalysisException, IllegalArgumentException


def epoch_path(base: str, table: str, epoch: int) -> str:
    return f"{base}/{table}/epoch={epoch}"


def write_epoch(df: DataFrame, base: str, table: str, epoch: int) -> None:
    """Write (replace) this batch's rows of ``table``."""
    df.write.mode("overwrite").parquet(epoch_path(base, table, epoch))


def read_table(spark: SparkSession, base: str, table: str, schema=None) -> DataFrame | None:
    """All epochs of ``table`` (with column ``epoch``), or None if empty."""
    path = f"{base}/{table}"
    try:
        return spark.read.option("basePath", path).parquet(path)
    except (AnalysisException, IllegalArgumentException) as err:
        # No epoch of this table has been written yet.
        missing = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "must be a directory")
        if any(m in str(err) for m in missing):
            return None
        raise


def batch_order_stats(rows: DataFrame, order_us: str, value: str) -> tuple:
    """(greatest order, greatest value, greatest value among rows ordered
    strictly before the greatest order) of one batch."""
    top = rows.agg(F.max(order_us).alias("r")).first()["r"]
    if top is None:
        return None, None, None
    row = rows.agg(
        F.max(value).alias("v"),
        F.max(F.when(F.col(order_us) < F.lit(top), F.col(value))).alias("vb"),
    ).first()
    return top, row["v"], row["vb"]


def latest_summary(spark: SparkSession, base: str, table: str, epoch: int):
    """The summary row of the newest epoch before ``epoch``, or None.

    Micro-batch ids are consecutive, so this normally reads one small file
    (``epoch - 1``); only when that one is missing does it list the table."""
    if epoch <= 0:
        return None
    try:
        return spark.read.parquet(epoch_path(base, table, epoch - 1)).first()
    except (AnalysisException, IllegalArgumentException) as err:
        missing = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "must be a directory")
        if not any(m in str(err) for m in missing):
            raise
    df = read_table(spark, base, table)
    if df is None:
        return None
    return df.where(F.col("epoch") < epoch).orderBy(F.col("epoch").desc()).limit(1).first()


def combine_carry(carry: tuple, batch: tuple) -> tuple:
    """Carry after adding one batch's ``batch_order_stats``.

    A carry is (last order value r, greatest value, greatest value among
    rows ordered strictly before r): rows of a later batch that share order
    r with earlier rows must not see those rows as strictly earlier."""
    r0, m0, b0 = carry
    r1, m1, b1 = batch
    if r1 is None:
        return carry
    if r0 is None:
        return r1, m1, b1
    vals = [v for v in (m0, m1) if v is not None]
    m = max(vals) if vals else None
    if r1 > r0:
        before = [v for v in (m0, b1) if v is not None]
        return r1, m, (max(before) if before else None)
    if r1 == r0:
        before = [v for v in (b0, b1) if v is not None]
        return r0, m, (max(before) if before else None)
    return r0, m, b0


def earlier_max(rows: DataFrame, order_us: str, value: str, carry: tuple, buckets: int | None = None) -> DataFrame:
    """Append ``_earlier_max``: the greatest ``value`` among rows whose
    ``order_us`` is strictly smaller, in this batch or (through ``carry``,
    see ``combine_carry``) in earlier batches.

    Two levels keep it parallel and balanced: rows fall into ``buckets``
    ranges cut at approximate quantiles of ``order_us`` (so a burst of
    arrivals is split too); a range window runs inside each bucket, and a
    running maximum over the small table of bucket maxima covers the rest."""
    r_last, m_all, m_before = carry
    buckets = buckets or 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    qs = [i / buckets for i in range(1, buckets)]
    # A fixed number of cut points (a small summary, not the data).
    cuts = rows.select(F.percentile_approx(F.col(order_us), qs, 10 * buckets)).first()[0] or []
    bounds = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    b = F.size(F.filter(bounds, lambda x: x <= F.col(order_us)))
    staged = rows.withColumn("_b", b)
    within = F.max(value).over(
        Window.partitionBy("_b").orderBy(F.col(order_us)).rangeBetween(Window.unboundedPreceding, -1)
    )
    per_bucket = staged.groupBy("_b").agg(F.max(value).alias("_bmax"))
    before = per_bucket.select(
        "_b",
        F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    vtype = rows.schema[value].dataType
    if r_last is None:
        carry_col = F.lit(None).cast(vtype)
    else:
        carry_col = F.when(F.col(order_us) > F.lit(r_last), (F.lit(None) if m_all is None else wall_time(m_all)).cast(vtype)).otherwise(
            (F.lit(None) if m_before is None else wall_time(m_before)).cast(vtype)
        )
    out = staged.withColumn("_within", within).join(before, "_b", "left")
    return out.withColumn(
        "_earlier_max", F.greatest(F.col("_within"), F.col("_before"), carry_col)
    ).drop("_b", "_within", "_before")
