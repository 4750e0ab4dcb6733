"""15-minute bars from a stream of trade prints, and signals on them.

Stage 1 (``foreachBatch``), per micro-batch of prints in arrival order:

- symbols are trimmed and upper-cased; invalid prints (null ts, null/NaN/
  non-positive price, null/non-positive size) go to a quarantine table;
- a valid print is late, and dropped, when its ts is before W - 10 minutes,
  W being the greatest ts among valid prints received strictly earlier;
- a print_id counts once, across batches;
- a 15-minute bucket is closed once W - 10 minutes reaches its end; closed
  buckets are aggregated (open/close by (ts, print_id), high, low, volume,
  trades) and appended once.

Counted prints are appended to a table partitioned by UTC day, so the
duplicate check and the bucket aggregation read only the days they need.
Buckets are built from the batch's own prints, which are kept in memory or on
local disk, and from that table only for prints of earlier batches.  A retried
batch finds the prints it has already appended there and counts them once;
every per-batch output is replaced, not appended.

Stage 2 feeds the closed bars to ``signal_state.stream_signals``.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.resample import BAR_SECONDS, bucket_start, ohlcv
from barwise.session import ensure_utc, new_output_path, wall_time
from barwise.sources import prints as tp
from barwise.sources.tables import stream_path, table_path
from barwise.streaming import epochs
from barwise.streaming.signal_state import stream_signals

BAR = "15m"
LATENESS = timedelta(minutes=10)
COUNTED = "counted"
BARS = "bars"
QUARANTINE = "quarantine"
SUMMARY = "summary"


def _carry(spark: SparkSession, base: str, epoch: int):
    """(order carry, threshold of emitted output) before ``epoch``, from the
    cumulative summary the previous batch wrote."""
    row = epochs.latest_summary(spark, base, SUMMARY, epoch)
    if row is None:
        return (None, None, None), None
    return (row["max_order"], row["max_value"], row["max_value_before"]), row["emitted_through"]


def _counted(spark: SparkSession, base: str) -> DataFrame | None:
    path = f"{base}/{COUNTED}"
    try:
        df = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return df


def process_batch(batch: DataFrame, epoch: int, base: str, lateness: timedelta = LATENESS) -> None:
    spark = batch.sparkSession
    carry, f_prev = _carry(spark, base, epoch)
    rows = batch.select(
        "print_id", tp.normalize_symbol().alias("symbol"), "ts", "price", "size", "received_at",
        tp.failure_reason().alias("reason"),
    ).cache()
    invalid = rows.where(F.col("reason").isNotNull())
    epochs.write_epoch(invalid.select("print_id", "symbol", "ts", "received_at", "reason"), base, QUARANTINE, epoch)
    valid = rows.where(F.col("reason").isNull()).select(
        "print_id", "symbol", "ts", "price", "size",
        F.unix_micros("received_at").alias("_r"), F.col("ts").cast("timestamp_ntz").alias("_ts"),
    )
    after = epochs.combine_carry(carry, epochs.batch_order_stats(valid, "_r", "_ts"))
    earlier = _counted(spark, base)
    prints = _by_print_id(epochs.earlier_max(valid, "_r", "_ts", carry), lateness)
    prints = _without_counted(prints, earlier, carry[2], lateness).cache()
    counted = prints.where("ts is not null").drop("late")
    counted = counted.withColumn("bar_time", bucket_start("ts", BAR_SECONDS[BAR])).withColumn("day", F.to_date("bar_time"))

    # Every later print sees at least after[2] as an earlier maximum: a
    # bucket [s, s + 15m) is closed once after[2] - lateness >= s + 15m.
    f_new = f_prev
    if after[2] is not None:
        candidate = after[2] - lateness - timedelta(seconds=BAR_SECONDS[BAR])
        f_new = candidate if f_prev is None else max(f_prev, candidate)
    if f_new is not None:  # until then, every bucket is still open
        _emit(base, epoch, earlier, counted, f_prev, f_new)
    late_count = prints.agg(F.sum("late")).first()[0] or 0
    q_count = invalid.count()
    # Last, as a change of this table makes Spark drop the cached prints that were compared with it.
    counted.write.mode("append").partitionBy("day").parquet(f"{base}/{COUNTED}")
    summary = spark.createDataFrame(
        [(after[0], after[1], after[2], f_new, int(late_count), int(q_count), False)],
        "max_order long, max_value timestamp_ntz, max_value_before timestamp_ntz, emitted_through timestamp_ntz, "
        "late_prints long, quarantined long, flush boolean",
    )
    epochs.write_epoch(summary, base, SUMMARY, epoch)
    prints.unpersist()
    rows.unpersist()


def _by_print_id(flagged: DataFrame, lateness: timedelta) -> DataFrame:
    """Per print_id: ``print``, one of its rows that are not late (null without
    any), and ``late``, the number of its late rows."""
    late = F.coalesce(F.col("_ts") < F.col("_earlier_max") - F.lit(lateness), F.lit(False))
    in_time = F.when(~late, F.struct("symbol", "ts", "price", "size"))
    # Repeated prints are rare: dealing rows out first saves a sort before the shuffle.
    rows = flagged.select("print_id", in_time.alias("print"), late.alias("late")).repartition("print_id")
    return rows.groupBy("print_id").agg(F.first("print", ignorenulls=True).alias("print"), F.count_if("late").alias("late"))


def _without_counted(prints: DataFrame, earlier: DataFrame | None, w_floor, lateness: timedelta) -> DataFrame:
    """The columns of ``print`` beside ``late``, null where an earlier batch has
    counted the print_id."""
    if earlier is None:
        return prints.select("print_id", "print.*", "late")
    if w_floor is not None:
        # Any print that is not late has ts >= (guaranteed earlier max) - lateness.
        floor_day = F.to_date(wall_time(w_floor - lateness) - F.make_dt_interval(F.lit(1)))
        earlier = earlier.where(F.col("day") >= floor_day)
    seen = earlier.select("print_id", F.lit(True).alias("seen")).distinct()
    new = F.when(F.col("seen").isNull(), F.col("print"))
    return prints.join(seen, "print_id", "left").withColumn("print", new).select("print_id", "print.*", "late")


def _emit(base: str, epoch: int, earlier: DataFrame | None, new: DataFrame | None, f_prev, f_new) -> None:
    """Aggregate and write the buckets that closed, bar_time in (f_prev, f_new],
    from the prints that earlier batches counted and the ``new`` ones."""
    def closed(counted: DataFrame) -> DataFrame:
        if f_prev is not None:
            counted = counted.where((F.col("bar_time") > wall_time(f_prev)) & (F.col("day") >= F.to_date(wall_time(f_prev))))
        if f_new is not None:
            counted = counted.where((F.col("bar_time") <= wall_time(f_new)) & (F.col("day") <= F.to_date(wall_time(f_new))))
        return counted.select("print_id", "symbol", "ts", "price", "size")

    parts = [] if earlier is None else [closed(earlier).dropDuplicates(["print_id"])]
    parts += [] if new is None else [closed(new)]
    if parts:
        # One shuffle and one sort serve the bars, and a bar's volume is added up
        # by print_id, so that its last digits don't depend on how rows are dealt.
        bar = ["symbol", bucket_start("ts", BAR_SECONDS[BAR])]
        prints = reduce(DataFrame.unionByName, parts).repartition(*bar).sortWithinPartitions(*bar, "print_id")
        epochs.write_epoch(ohlcv(prints, BAR), base, BARS, epoch)


def flush(spark: SparkSession, base: str) -> None:
    """At the end of a finite input: close every remaining bucket."""
    summary = epochs.read_table(spark, base, SUMMARY)
    last = -1 if summary is None else summary.agg(F.max("epoch")).first()[0]
    carry, f_prev = _carry(spark, base, last + 1)
    _emit(base, last + 1, _counted(spark, base), None, f_prev, None)
    row = spark.createDataFrame(
        [(carry[0], carry[1], carry[2], f_prev, 0, 0, True)],
        "max_order long, max_value timestamp_ntz, max_value_before timestamp_ntz, emitted_through timestamp_ntz, "
        "late_prints long, quarantined long, flush boolean",
    )
    epochs.write_epoch(row, base, SUMMARY, last + 1)


def prints_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(source))


def start_stage1(rows: DataFrame, base: str, trigger: dict | None = None):
    writer = rows.writeStream.foreachBatch(lambda df, epoch: process_batch(df, epoch, base)).option(
        "checkpointLocation", f"{base}/_stage1_checkpoint"
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_stage2(spark: SparkSession, base: str, trigger: dict | None = None):
    schema = ("symbol string, bar_time timestamp_ntz, open double, high double, low double, "
              "close double, volume double, trades long, epoch int")
    bars = spark.readStream.schema(schema).option("basePath", f"{base}/{BARS}").parquet(f"{base}/{BARS}")
    out = stream_signals(bars)
    writer = (
        out.writeStream.format("parquet")
        .option("path", f"{base}/signals")
        .option("checkpointLocation", f"{base}/_stage2_checkpoint")
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_bars_to_end(spark: SparkSession, source: str, base: str, max_files: int | None = None) -> DataFrame:
    ensure_utc(spark)
    q = start_stage1(prints_stream(spark, source, max_files), base)
    q.awaitTermination()
    flush(spark, base)
    return spark.read.option("basePath", f"{base}/{BARS}").parquet(f"{base}/{BARS}").drop("epoch")


def tick_bar_stream(spark: SparkSession, root: str) -> DataFrame:
    """15-minute bars of every counted print, built by the stream over the
    print table to the end of its rows."""
    base = new_output_path(spark, "tick-bars")
    return run_bars_to_end(spark, table_path(root, "trade_prints"), base)


def tick_signals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Signals on the stream's closed 15-minute bars."""
    base = new_output_path(spark, "tick-signals")
    run_bars_to_end(spark, table_path(root, "trade_prints"), base)
    q = start_stage2(spark, base)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/signals")


def quarantined_prints(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.option("basePath", f"{base}/{QUARANTINE}").parquet(f"{base}/{QUARANTINE}")
