"""Profiling operators: equal-width histograms, numeric summaries, null profiles.

All of them unpivot the profiled columns into one ``(column_name, value)``
stream and aggregate by column, so a table is read once however many columns
are profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fracstat.operators.ordered import null_safe_join
from fracstat.operators.quantiles import quantiles_wide, usable

NUMERIC_TYPES = (T.LongType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """bigint and double columns, in stored order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def melt(df: DataFrame, columns: Sequence[str], cast: str = "double", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(keep..., column_name, value)`` rows."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in columns]
    return df.select(*keep, F.inline(F.array(*entries)))


def bin_index(x: Column, lo: Column, hi: Column, k: int) -> Column:
    """Bin of ``x`` among ``k`` equal-width bins on [lo, hi].

    Bin i holds lo + i*w <= x < lo + (i+1)*w with w = (hi - lo) / k, and the
    last bin also holds hi. The first guess from the scaled position is
    corrected against the edges as they are computed in double precision, so
    values on an edge land where the edge test puts them.
    """
    w = (hi - lo) / k
    guess = F.least(F.floor((x - lo) / (hi - lo) * k), F.lit(k - 1)).cast("int")
    return (
        F.when(x < lo + guess * w, guess - 1)
        .when((guess < k - 1) & (x >= lo + (guess + 1) * w), guess + 1)
        .otherwise(guess)
    )


def histogram(df: DataFrame, value: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width ``k``-bin histogram of ``value`` per group, empty bins kept.

    Null and NaN values are left out. The range is the group's min and max,
    widened to +-0.5 when they are equal. Returns ``by..., bin, lo_edge,
    hi_edge, n``; groups without values have no rows.

    Groups are columns or cohorts, a list that doesn't grow with the data, so
    the table of their ranges is broadcast and values are counted where they are
    read instead of being gathered by group.
    """
    by = list(by)
    vals = df.where(usable(F.col(value))).select(*by, F.col(value).cast("double").alias("__x"))
    rng = vals.groupBy(*by).agg(F.min("__x").alias("__mn"), F.max("__x").alias("__mx"))
    rng = rng.select(
        *by,
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn")).alias("__lo"),
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx")).alias("__hi"),
    )
    binned = null_safe_join(vals, F.broadcast(rng), by).select(
        *by, bin_index(F.col("__x"), F.col("__lo"), F.col("__hi"), k).alias("bin")
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*by, "__lo", "__hi", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("bin"))
    w = (F.col("__hi") - F.col("__lo")) / k
    out = null_safe_join(grid, counts, [*by, "bin"], "left")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + F.col("bin") * w).alias("lo_edge"),
        (F.col("__lo") + (F.col("bin") + 1) * w).alias("hi_edge"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per numeric column.

    Nulls and NaN are left out; every listed column gets a row, with null
    statistics when it has no values.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    long = melt(df, columns).where(usable(F.col("value")))
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = quantiles_wide(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["column_name"]).drop("n")
    names = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "__pos int, column_name string")
    out = null_safe_join(null_safe_join(names, basic, ["column_name"], "left"), q, ["column_name"], "left")
    return out.orderBy("__pos").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: n_rows, n_null, n_nan (doubles only), n_distinct (non-null,
    NaNs as one value, text compared exactly).

    Rows are turned into narrow (column, value) pairs, which are counted by both
    before columns are: one shuffle of distinct values, spread over all tasks.
    """
    fields = df.schema.fields
    fractions = [isinstance(f.dataType, (T.DoubleType, T.FloatType)) for f in fields]
    # Adding 0.0 makes the two zeros of a fractional column one value; two instants may share their local time.
    plain = lambda f: F.unix_micros(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
    texts = [(F.col(f.name) + 0.0 if fraction else plain(f)).cast("string") for f, fraction in zip(fields, fractions, strict=True)]
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), t.alias("value")) for i, t in enumerate(texts)])))
    counted = pairs.groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    per = counted.groupBy("i").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.sum(F.when(F.col("value") == "NaN", F.col("n"))).alias("n_nan"),
        F.count("value").alias("n_distinct"),
    )
    names = df.sparkSession.createDataFrame([(i, f.name, x) for i, (f, x) in enumerate(zip(fields, fractions, strict=True))], "i int, column_name string, fraction boolean")
    known = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return names.join(per, "i", "left").select(
        "column_name",
        known(F.col("n_rows")).alias("n_rows"),
        known(F.col("n_null")).alias("n_null"),
        known(F.when(F.col("fraction"), F.col("n_nan"))).alias("n_nan"),
        known(F.col("n_distinct")).alias("n_distinct"),
    )


def value_counts_of(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct raw value of each column, null included:
    ``column_name, value, n``."""
    long = melt(df, columns, cast="string")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def schema_report(df: DataFrame) -> DataFrame:
    """Columns of ``df``: 1-based position, stored name and simple type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, type string")
