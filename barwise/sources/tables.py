"""Table access by name under a root folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.session import new_output_path


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; projections and filters applied
    later are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's scratch folder and read it back, for rows
    that several steps use: none of them repeats the work behind it."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_path(path: str) -> str:
    """A path a file stream source accepts whether ``path`` is one file or a
    folder of files: the last character becomes a one-letter glob class, so
    the source globs it instead of requiring a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
