"""Live signals from intraday provider bars.

Stage 1 (``foreachBatch``) reads provider rows of one bar size in fetch
order and decides which bars count:

- late rows are dropped: a row is late when its bar_time is at or before
  M - L, M being the greatest bar_time among rows (any symbol) fetched
  strictly earlier, L the allowed lateness;
- of the rest, only the first row per (symbol, bar_time) counts;
- a counted bar becomes final once no row can still precede it: when
  bar_time <= (greatest bar_time seen) - L.  Final bars are written per
  batch, so each is emitted once and in time order per symbol.

Stage 2 (``signal_state.stream_signals``) reads the final bars as a stream
and keeps strict SMA 20, EMA 12, RSI 14 and the labels current with keyed
state.  Both stages checkpoint; a restart loses and repeats nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import functions as F

from barwise.session import ensure_utc, new_output_path, wall_time
from barwise.sources.provider import nan_to_null
from barwise.sources.tables import stream_path, table_path
from barwise.streaming import epochs
from barwise.streaming.signal_state import stream_signals

COUNTED = "counted"
FINAL = "final"
SUMMARY = "summary"


def _carry(spark: SparkSession, base: str, epoch: int):
    """(order carry, threshold of emitted output) before ``epoch``, from the
    cumulative summary the previous batch wrote."""
    row = epochs.latest_summary(spark, base, SUMMARY, epoch)
    if row is None:
        return (None, None, None), None
    return (row["max_order"], row["max_value"], row["max_value_before"]), row["emitted_through"]


def _counted(spark: SparkSession, base: str, after=None) -> DataFrame | None:
    """Counted bars (optionally only those after ``after``), read from a
    table partitioned by UTC day so the time cut prunes whole days.  A
    retried batch may have appended its rows twice; they are identical."""
    try:
        df = spark.read.parquet(f"{base}/{COUNTED}")
    except (AnalysisException, IllegalArgumentException) as err:
        if any(m in str(err) for m in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise
    if after is not None:
        cut = wall_time(after)
        df = df.where((F.col("day") >= F.to_date(cut)) & (F.col("bar_time") > cut))
    return df.dropDuplicates(["symbol", "bar_time"])


def process_batch(batch: DataFrame, epoch: int, base: str, lateness: timedelta) -> None:
    """Stage 1 for one micro-batch of provider rows."""
    spark = batch.sparkSession
    carry, f_prev = _carry(spark, base, epoch)
    rows = batch.select(
        "symbol", "bar_time", nan_to_null("close").alias("close"), "fetched_at",
        F.unix_micros("fetched_at").alias("_f"),
    )
    flagged = epochs.earlier_max(rows, "_f", "bar_time", carry)
    limit = F.col("_earlier_max") - F.lit(lateness)
    late = F.col("_earlier_max").isNotNull() & (F.col("bar_time") <= limit)
    flagged = flagged.withColumn("_late", F.coalesce(late, F.lit(False))).cache()
    accepted = flagged.where(~F.col("_late"))
    first = Window.partitionBy("symbol", "bar_time").orderBy("_f")
    accepted = accepted.withColumn("_r", F.row_number().over(first)).where("_r = 1")
    # An accepted row has bar_time > (guaranteed earlier max) - lateness, so
    # earlier counted bars at or before that cut cannot be its duplicates.
    floor = carry[2] - lateness if carry[2] is not None else None
    counted = _counted(spark, base, after=floor)
    if counted is not None:
        accepted = accepted.join(counted.select("symbol", "bar_time"), ["symbol", "bar_time"], "left_anti")
    new_rows = accepted.select("symbol", "bar_time", "close", "fetched_at", F.to_date("bar_time").alias("day"))
    new_rows.write.mode("append").partitionBy("day").parquet(f"{base}/{COUNTED}")

    stats = epochs.batch_order_stats(flagged, "_f", "bar_time")
    late_count = flagged.where("_late").count()
    after = epochs.combine_carry(carry, stats)
    # Every later row sees at least after[2] as an earlier maximum, so bars
    # at or before after[2] - lateness can no longer be preceded.
    f_new = f_prev
    if after[2] is not None:
        candidate = after[2] - lateness
        f_new = candidate if f_prev is None else max(f_prev, candidate)
    if f_new is not None:  # until then, every bar may still be preceded
        _emit(spark, base, epoch, f_prev, f_new)
    summary = spark.createDataFrame(
        [(after[0], after[1], after[2], f_new, int(late_count), False)],
        "max_order long, max_value timestamp_ntz, max_value_before timestamp_ntz, "
        "emitted_through timestamp_ntz, late_rows long, flush boolean",
    )
    epochs.write_epoch(summary, base, SUMMARY, epoch)
    flagged.unpersist()


def _emit(spark: SparkSession, base: str, epoch: int, f_prev, f_new) -> None:
    """Write the counted bars that became final: bar_time in (f_prev, f_new]."""
    final = _counted(spark, base, after=f_prev)
    if final is None:
        return
    if f_new is not None:
        cut = wall_time(f_new)
        final = final.where((F.col("day") <= F.to_date(cut)) & (F.col("bar_time") <= cut))
    epochs.write_epoch(final.select("symbol", "bar_time", "close"), base, FINAL, epoch)


def flush(spark: SparkSession, base: str) -> None:
    """At the end of a finite input: emit every counted bar not yet final."""
    summary = epochs.read_table(spark, base, SUMMARY)
    last = -1 if summary is None else summary.agg(F.max("epoch")).first()[0]
    carry, f_prev = _carry(spark, base, last + 1)
    _emit(spark, base, last + 1, f_prev, None)
    row = spark.createDataFrame(
        [(carry[0], carry[1], carry[2], f_prev, 0, True)],
        "max_order long, max_value timestamp_ntz, max_value_before timestamp_ntz, "
        "emitted_through timestamp_ntz, late_rows long, flush boolean",
    )
    epochs.write_epoch(row, base, SUMMARY, last + 1)


def start_stage1(rows: DataFrame, base: str, lateness: timedelta, trigger: dict | None = None):
    """Start stage 1 on a streaming DataFrame of provider rows."""
    writer = rows.writeStream.foreachBatch(
        lambda df, epoch: process_batch(df, epoch, base, lateness)
    ).option("checkpointLocation", f"{base}/_stage1_checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_stage2(spark: SparkSession, base: str, trigger: dict | None = None):
    """Start stage 2: indicators over the final bars, appended as Parquet."""
    schema = "symbol string, bar_time timestamp_ntz, close double, epoch int"
    bars = spark.readStream.schema(schema).option("basePath", f"{base}/{FINAL}").parquet(f"{base}/{FINAL}")
    out = stream_signals(bars)
    writer = (
        out.writeStream.format("parquet")
        .option("path", f"{base}/signals")
        .option("checkpointLocation", f"{base}/_stage2_checkpoint")
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def provider_stream(spark: SparkSession, source: str, interval: str, max_files: int | None = None) -> DataFrame:
    """Provider rows of one bar size from Parquet files under ``source``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(source)).where(F.col("interval") == interval)


def run_to_end(spark: SparkSession, source: str, base: str, interval: str = "1h",
               lateness: timedelta = timedelta(hours=6), max_files: int | None = None) -> DataFrame:
    """Run both stages over a finite input, flush, and return the signals."""
    ensure_utc(spark)
    q1 = start_stage1(provider_stream(spark, source, interval, max_files), base, lateness)
    q1.awaitTermination()
    flush(spark, base)
    q2 = start_stage2(spark, base)
    q2.awaitTermination()
    return spark.read.parquet(f"{base}/signals")


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Dropped late rows per batch."""
    return spark.read.parquet(f"{base}/{SUMMARY}").select("epoch", "late_rows", "flush")


def live_signals(spark: SparkSession, root: str, interval: str = "1h", lateness_hours: float = 6.0) -> DataFrame:
    """Signals of every counted intraday bar, kept current by the two-stage
    stream, run here over the provider table to the end of its rows."""
    base = new_output_path(spark, "live-signals")
    return run_to_end(spark, table_path(root, "provider_bars"), base, interval, timedelta(hours=lateness_hours))
