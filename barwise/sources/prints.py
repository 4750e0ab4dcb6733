"""Trade prints: validation, de-duplication and symbol normalisation.

A re-delivered print repeats its whole row, so rows sharing a print_id are
copies and count once.  Validation runs before de-duplication, so invalid
rows never reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.sources.tables import read_table

REASON_TS = "null_ts"
REASON_PRICE = "bad_price"
REASON_SIZE = "bad_size"


def read_prints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_prints")


def normalize_symbol(col: str | Column = "symbol") -> Column:
    """Trim surrounding spaces and upper-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def failure_reason() -> Column:
    """First failed rule: 'null_ts', 'bad_price' (null, NaN or <= 0) or
    'bad_size' (null or <= 0); NULL for a valid print."""
    price, size = F.col("price"), F.col("size")
    return (
        F.when(F.col("ts").isNull(), F.lit(REASON_TS))
        .when(price.isNull() | F.isnan(price) | (price <= 0.0), F.lit(REASON_PRICE))
        .when(size.isNull() | F.isnan(size) | (size <= 0.0), F.lit(REASON_SIZE))
    )


def valid_prints(prints: DataFrame) -> DataFrame:
    """Valid prints with normalised symbols, re-delivered copies included."""
    return prints.where(failure_reason().isNull()).withColumn("symbol", normalize_symbol())


def clean_prints(prints: DataFrame) -> DataFrame:
    """Valid prints, once per print_id, symbols normalised.

    Rows sharing a print_id are whole-row copies, so ``distinct`` on the
    projected columns keeps one per print_id; it plans as a hash aggregate
    on the row (combined map-side), cheaper than keeping the first of a
    group."""
    return valid_prints(prints).select(
        "print_id",
        "symbol",
        "ts",
        "price",
        "size",
        "venue",
        "received_at",
    ).distinct()


def quarantine(prints: DataFrame) -> DataFrame:
    """One row per invalid print_id with the first reason it fails."""
    bad = prints.select("print_id", failure_reason().alias("reason")).where(F.col("reason").isNotNull())
    return bad.distinct()
