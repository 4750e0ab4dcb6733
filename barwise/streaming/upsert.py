"""Current bar table kept by a stream of provider rows (upserts).

Every micro-batch reduces its rows to one per (symbol, interval, bar_time) and
merges them into the months of the table that they touch: those months are
written anew under the batch's id, the others stay as they are.  The current
table is the newest version of each month.  A batch merges only into versions
of earlier batches, so running it again gives the same table.  Nothing is kept
in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import ensure_utc, new_output_path
from barwise.sources.provider import BAR_KEY, nan_to_null
from barwise.sources.tables import stream_path, table_path
from barwise.streaming import epochs

BARS = "bars"
VALUES = ("open", "high", "low", "close", "adj_close", "volume", "fetched_at")
# Provider files that one micro-batch takes.
FILES_PER_BATCH = 1000


def _newest_months(bars: DataFrame) -> DataFrame:
    """The rows of each month's newest version.  The versions are found from
    the partition columns alone."""
    newest = bars.groupBy("month").agg(F.max("epoch").alias("epoch"))
    return bars.join(newest, ["month", "epoch"], "left_semi").drop("epoch")


def _as_state(rows: DataFrame) -> DataFrame:
    """Provider rows in the table's form: values, month and fetch times seen."""
    values = [nan_to_null(c).alias(c) if c == "close" else F.col(c) for c in VALUES]
    month = F.year("bar_time") * 100 + F.month("bar_time")
    return rows.select(*BAR_KEY, *values, F.array("fetched_at").alias("fetches"), month.alias("month"))


def merge_batch(rows: DataFrame, epoch: int, base: str) -> None:
    """Merge one micro-batch into the table under ``base``."""
    new = _as_state(rows)
    table = epochs.read_table(rows.sparkSession, base, BARS)
    if table is not None:
        touched = new.select("month").distinct()
        earlier = _newest_months(table.where(F.col("epoch") < epoch))
        new = new.unionByName(earlier.join(touched, "month", "left_semi"))
    merged = new.groupBy("month", *BAR_KEY).agg(
        F.max_by(F.struct(*VALUES), "fetched_at").alias("latest"),
        F.array_distinct(F.flatten(F.collect_list("fetches"))).alias("fetches"),
    ).select("month", *BAR_KEY, "latest.*", "fetches")
    # Ranges of symbols within a month: few files, and a large month is split.
    merged = merged.repartitionByRange("month", "symbol", "bar_time")
    merged.write.mode("overwrite").partitionBy("month").parquet(epochs.epoch_path(base, BARS, epoch))


def start(rows: DataFrame, base: str, trigger: dict | None = None):
    """Start the upsert stream; the table lands under ``base``."""
    writer = rows.writeStream.foreachBatch(lambda df, epoch: merge_batch(df, epoch, base)).option(
        "checkpointLocation", f"{base}/_checkpoint"
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per bar: its latest values, first fetch time and the number of
    its revisions."""
    return _newest_months(epochs.read_table(spark, base, BARS)).select(
        *BAR_KEY, *VALUES,
        F.array_min("fetches").alias("first_fetched_at"),
        F.size("fetches").cast("long").alias("revisions"),
    )


def provider_stream(spark: SparkSession, source: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(source))


def bar_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current bar table after streaming every provider row."""
    ensure_utc(spark)
    base = new_output_path(spark, "bar-upsert")
    start(provider_stream(spark, table_path(root, "provider_bars")), base).awaitTermination()
    return current_table(spark, base)
