"""Loading the three raw tables.

Tables are Parquet folders or files named ``<name>.parquet`` under a data
folder. Parquet gives column pruning and predicate pushdown for free, so every
loader returns the plain scan and leaves projection to the caller's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WELL_RECORDS = "well_records"
PRODUCTION_MONTHLY = "production_monthly"
EXPORT_LINES = "export_lines"

# Declared schemas, so that no read ever infers types from data.
PRODUCTION_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("API", T.LongType()),
        T.StructField("ReportMonth", T.DateType()),
        T.StructField("LeaseLine", T.LongType()),
        T.StructField("OilBbl", T.LongType()),
        T.StructField("GasMcf", T.LongType()),
        T.StructField("WaterBbl", T.LongType()),
        T.StructField("DaysProduced", T.IntegerType()),
        T.StructField("ReportedAt", T.TimestampType()),
    ]
)

_AGES = (30, 60, 90, 180, 365, 545, 730, 1095, 1460, 1825)

WELL_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("API", T.LongType()),
        T.StructField("WellName", T.StringType()),
        T.StructField("Operator", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("County", T.StringType()),
        T.StructField("Formation", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("LateralLength", T.LongType()),
        T.StructField("CompletionDate", T.DateType()),
        T.StructField("TotalProppant", T.LongType()),
        T.StructField("TotalCleanVol", T.LongType()),
    ]
    + [
        f
        for i in range(1, 6)
        for f in (T.StructField(f"FluidType{i}", T.StringType()), T.StructField(f"FluidVol{i}", T.LongType()))
    ]
    + [T.StructField(f"Prod{a}DayOil", T.LongType()) for a in _AGES]
    + [
        T.StructField("Norm30DayOil", T.DoubleType()),
        T.StructField("Norm545DayOil", T.DoubleType()),
        T.StructField("ExportedAt", T.TimestampType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


SCHEMAS = {
    WELL_RECORDS: WELL_RECORDS_SCHEMA,
    PRODUCTION_MONTHLY: PRODUCTION_MONTHLY_SCHEMA,
    EXPORT_LINES: EXPORT_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named table under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def well_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WELL_RECORDS)


def production_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCTION_MONTHLY)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LINES)


def read_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` that match ``glob``.

    The schema is declared, never inferred, so a stream can start before any
    file exists. ``max_files`` bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one named table of ``data_dir``.

    ``<name>.parquet`` may be a single file (streamed from ``data_dir`` with a
    file-name filter) or a folder of part files (streamed as a folder, so
    files landing there later are picked up).
    """
    path = table_path(data_dir, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    single = location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isFile()
    if single:
        return read_stream(spark, data_dir, SCHEMAS[name], f"{name}.parquet", max_files)
    return read_stream(spark, path, SCHEMAS[name], "*.parquet", max_files)
