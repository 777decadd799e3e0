"""Writing result tables to the shared folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` (Parquet by default); a rerun overwrites it."""
    df.write.mode(mode).format(fmt).save(path)


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return the table read back, which also cuts lineage."""
    spark: SparkSession = df.sparkSession
    schema = df.schema
    write_table(df, path, fmt)
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(schema)
    return reader.load(path)
