"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fracstat.session import job_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage at a table that outlives lost executors, and lets
    several later steps share one computation.
    """
    path = job_dir(df.sparkSession, job, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
