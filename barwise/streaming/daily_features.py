"""Daily feature table kept current as provider bars arrive.

Both the raw daily rows and the features are kept in BUCKETS groups of symbols,
so the number of files does not grow with the number of symbols.  Each
micro-batch appends its daily rows to the raw table, then rebuilds the features
of the groups it touched, from their whole history (a revision of an old bar
changes every later feature), and replaces exactly those groups in the feature
table (dynamic partition overwrite).  Every touched group also gets a marker row
(``_empty``), so it is replaced even when no complete row is left; readers drop
markers.  Re-running a batch appends identical rows (the latest-fetch rule makes
them harmless) and rewrites the same groups, so the final table equals a full
rebuild whatever the batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans.features import feature_frame
from barwise.session import ensure_utc, new_output_path
from barwise.sources.provider import current_series, nan_to_null
from barwise.sources.tables import table_path
from barwise.streaming.upsert import provider_stream

RAW = "raw_daily"
FEATURES = "features"
BUCKETS = 256
FEATURE_SCHEMA = (
    "symbol string, bar_time timestamp_ntz, open double, high double, low double, close double, volume bigint, "
    "sma_20 double, sma_50 double, ema_12 double, ema_26 double, macd double, macd_signal double, "
    "macd_hist double, rsi_14 double, bb_h double, bb_l double, bb_m double, _empty boolean, bucket int"
)
RAW_COLUMNS = ["symbol", "bar_time", "open", "high", "low", "close", "volume", "fetched_at"]


def process_batch(batch: DataFrame, epoch: int, base: str) -> None:
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(BUCKETS)).cast("int").alias("bucket")
    daily = batch.where(F.col("interval") == "1d").select(*RAW_COLUMNS, bucket)
    daily.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{base}/{RAW}")
    # At most BUCKETS numbers; as literals they prune the folders to be read.
    touched = [r.bucket for r in daily.select("bucket").distinct().collect()]
    history = spark.read.schema(daily.schema).parquet(f"{base}/{RAW}").where(F.col("bucket").isin(touched))
    # Dealt out by group, so that one task writes all of a group's features.
    series = ["bucket", "symbol"]
    bars = current_series(history, series, deal_by=["bucket"]).drop("fetched_at").withColumn("close", nan_to_null("close"))
    features = feature_frame(bars, series).withColumn("_empty", F.lit(False))
    markers = spark.range(BUCKETS).where(F.col("id").isin(touched)).select(F.col("id").cast("int").alias("bucket"), F.lit(True).alias("_empty"))
    (
        features.unionByName(markers, allowMissingColumns=True).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(f"{base}/{FEATURES}")
    )


def start(rows: DataFrame, base: str, trigger: dict | None = None):
    writer = rows.writeStream.foreachBatch(lambda df, epoch: process_batch(df, epoch, base)).option(
        "checkpointLocation", f"{base}/_checkpoint"
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The feature table as the stream left it."""
    df = spark.read.schema(FEATURE_SCHEMA).parquet(f"{base}/{FEATURES}").where(~F.col("_empty"))
    cols = ["symbol", "bar_time", "open", "high", "low", "close", "volume",
            "sma_20", "sma_50", "ema_12", "ema_26", "macd", "macd_signal", "macd_hist",
            "rsi_14", "bb_h", "bb_l", "bb_m"]
    return df.select(*cols)


def daily_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental feature job over every provider row and return
    the resulting table."""
    ensure_utc(spark)
    base = new_output_path(spark, "daily-features")
    start(provider_stream(spark, table_path(root, "provider_bars")), base).awaitTermination()
    return feature_table(spark, base)
