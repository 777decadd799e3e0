"""Row-level cleaning operators: narrow transformations, no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN for floating columns (Spark compares NaN > 0 as true, so
    NaN must be treated as missing before any test or statistic)."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_missing(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null or NaN.

    Written as plain predicates (not ``na.drop``) so the null tests reach the
    Parquet scan as pushed filters.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    cond = None
    for c in columns:
        keep = ~missing(df, c)
        cond = keep if cond is None else cond & keep
    return df if cond is None else df.where(cond)


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls (and NaN in floating columns) by the given value per column."""
    out = []
    for c in df.columns:
        if c in values:
            out.append(F.when(missing(df, c), F.lit(values[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def patch_values(df: DataFrame, old: float, new: float, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace one exact value by another in the listed numeric columns (all
    numeric columns when none are listed)."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, numeric)
    }
    return df.select(
        *[
            (F.when(F.col(c) == F.lit(old), F.lit(new).cast(df.schema[c].dataType)).otherwise(F.col(c))).alias(c)
            if c in targets
            else F.col(c)
            for c in df.columns
        ]
    )
