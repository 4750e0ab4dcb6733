"""Written intermediate tables and joins with small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import new_output_path

# A joined table of at most so many rows is broadcast; they are small rows
# (a key and a few numbers), so this is some tens of MB at most.
BROADCAST_ROWS = 200_000
SALTS = 64
# A word is a run of characters other than white space (\x20, \x09-\x0D).
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs only its running tasks, and
    later steps do not repeat the work."""
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equal keys, where null equals null."""
    out = F.lit(True)
    for key in keys:
        out = out & left[key].eqNullSafe(right[key])
    return out


def join_group_facts(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Add the columns of ``facts`` (one small row per key) to ``rows``.

    ``facts`` must be a written table.  It is broadcast when it is small; else
    ``rows`` are dealt out by key and a salt, so that a key holding a large
    part of them is spread over many tasks."""
    on = {f"_{k}": facts[k] for k in keys}
    right = facts.select(*[c.alias(n) for n, c in on.items()], *[c for c in facts.columns if c not in keys])
    match = F.lit(True)
    for key in keys:
        match = match & F.col(key).eqNullSafe(F.col(f"_{key}"))
    if right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(right), match, how).drop(*on)
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    right = right.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(right, match & (F.col("_salt") == F.col("_copy")), how).drop(*on, "_salt", "_copy")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids in the written table ``rejected``."""
    rejected = rejected.select("doc_id").distinct()
    if rejected.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        rejected = F.broadcast(rejected)
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
