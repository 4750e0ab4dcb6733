"""Import folders of daily history files into a bars table.

The table is partitioned by file, and an import replaces the partitions of the
files it reads, so importing a file again never doubles its bars.  A partition
holds one row per bar, one per rejected line with its reason, and one for the
header, so that a file that no longer has bars replaces its old ones too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import ensure_utc
from barwise.sources import landing
from barwise.sources.csv_files import read_file_lines

COLUMNS = (
    "line_no int, lines long, date timestamp_ntz, open double, high double, low double, close double, "
    "volume long, reason string, file_path string"
)


def import_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Import all files under ``folder`` into ``table`` and report on each.

    Columns bind by each file's own header.  Of the lines with one date the last
    counts.  Returns file_path, lines (data lines that are not blank), bars,
    rejected, replaced (lines whose date a later line supplies), first_date and
    last_date."""
    ensure_utc(spark)
    lines = read_file_lines(spark, folder)
    parsed = landing.parse_bar_lines(lines).drop("extras_missing")
    bar = F.struct("line_no", *landing.PRICE_FIELDS, "volume")
    bars = parsed.where("reason is null").groupBy("file_path", "date").agg(F.count("*").alias("lines"), F.max_by(bar, "line_no").alias("bar"))
    rejected = parsed.where("reason is not null").select("file_path", "line_no", "reason", F.lit(1).cast("long").alias("lines"))
    header = lines.where(F.col("line_no") == landing.HEADER_LINE).select("file_path", "line_no", F.lit(0).cast("long").alias("lines"))
    rows = bars.select("file_path", "date", "lines", "bar.*")
    for more in (rejected, header):
        rows = rows.unionByName(more, allowMissingColumns=True)
    rows = rows.select(*[c.split()[0] for c in COLUMNS.split(", ")]).hint("rebalance", "file_path")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_path").parquet(table)

    found = read_import(spark, table).join(header.select("file_path"), "file_path", "left_semi")
    total, bars, rejected = F.sum("lines"), F.count("date"), F.count("reason")
    return found.groupBy("file_path").agg(
        total.alias("lines"), bars.alias("bars"), rejected.alias("rejected"), (total - bars - rejected).alias("replaced"),
        F.min("date").cast("date").alias("first_date"), F.max("date").cast("date").alias("last_date"),
    )


def read_import(spark: SparkSession, table: str) -> DataFrame:
    """All rows of an imported table."""
    return spark.read.schema(COLUMNS).parquet(table)


def imported_bars(spark: SparkSession, table: str) -> DataFrame:
    """The bars of an imported table."""
    return read_import(spark, table).where("date is not null").select("file_path", "date", *landing.PRICE_FIELDS, "volume", "line_no")


def rejected_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines that an import left out, with file, line number and reason."""
    return read_import(spark, table).where("reason is not null").select("file_path", "line_no", "reason")
