"""CSV export of feature tables.

Written as comma-separated text with one header line per file, no index
column, replacing earlier output at the target.  Doubles are written with
enough digits to round-trip and timestamps as ISO text without zone, so
reading the files back by header name gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_features_csv(
    features: DataFrame, path: str, order: Sequence[str] = ("symbol", "bar_time")
) -> None:
    """Write ``features`` under ``path`` (a folder of part files), ordered by
    ``order`` within each file; earlier output at ``path`` is replaced."""
    (
        features.sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_features_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported files back, binding columns by header name (not by
    position) and casting each to its type in ``schema``."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = []
    for field in schema.fields:
        if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.to_timestamp_ntz(F.col(field.name), F.lit(TIMESTAMP_FORMAT)).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
