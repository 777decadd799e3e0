"""The fluid study kept current: merge each month's exports and test again.

Exports are delivered by calendar month (UTC) of their ``ExportedAt``. A month
is done once its tests are in the results table, so a run that goes on after a
stop starts with the first month that has none. Merging a delivery again before
that changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fracstat.plans.fluid import fluid_comparison
from fracstat.plans.quality import well_record_upsert
from fracstat.sources.tables import WELL_RECORDS_SCHEMA
from fracstat.streaming.current import CurrentTable

TESTS = ["stratum", "a", "b", "n_a", "n_b", "wins_a", "wins_b", "p_value", "significant"]
RESULTS_SCHEMA = T.StructType(
    [T.StructField("month", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in TESTS[:3]]
    + [T.StructField(c, T.LongType()) for c in TESTS[3:5]]
    + [T.StructField(c, T.DoubleType()) for c in TESTS[5:8]]
    + [T.StructField("significant", T.BooleanType())]
)


def refresh_study(spark: SparkSession, records: DataFrame, state_dir: str) -> DataFrame:
    """Merge every month that wasn't merged yet, run the nine tests after each, and return those of all months.

    ``winner`` is the system with more wins where a test is significant, and
    ``changed`` says whether it isn't the one of the delivered month before.
    """
    wells = CurrentTable(spark, f"{state_dir}/wells", WELL_RECORDS_SCHEMA, well_record_upsert)
    results = CurrentTable(spark, f"{state_dir}/results", RESULTS_SCHEMA, lambda rows: rows.dropDuplicates(["month", *TESTS[:3]]))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ExportedAt") / 86400).cast("int"))
    delivered = records.withColumn("month", F.trunc(day, "month"))
    done = {r[0] for r in results.read().select("month").distinct().collect()}
    for month in sorted(r[0] for r in delivered.select("month").distinct().collect() if r[0]):
        if month not in done:
            wells.add(delivered.where(F.col("month") == F.lit(month)).drop("month"))
            wells.compact()  # the tests read the table several times
            results.add(fluid_comparison(wells.read()).select(F.lit(month).alias("month"), *TESTS))

    winner = F.when(F.col("significant"), F.when(F.col("wins_a") > F.col("wins_b"), F.col("a")).otherwise(F.col("b")))
    by_month = Window.partitionBy(*TESTS[:3]).orderBy("month")
    found = results.read().withColumn("winner", winner)
    first = F.row_number().over(by_month) == 1
    return found.withColumn("changed", F.when(~first, ~F.col("winner").eqNullSafe(F.lag("winner").over(by_month))))
