"""Incremental maintenance of the design table as well-record exports arrive.

The design table joins two inputs with different semantics: the fluid side is a
*set* (cleaned rows, each once over the whole history) and the production side
is a *bag* (every Colorado record, repeats kept). Each batch of records adds its
cleaned fluid rows and its production rows to the state, in folders of its own;
a replayed batch replaces these, so nothing is counted twice. Reading the table
takes the fluid rows' distinct set and joins the production rows to it. Records
with a null API never reach the design table and are not kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fracstat.functions.labels import SYSTEMS
from fracstat.plans import design as D
from fracstat.sources.tables import WELL_RECORDS, table_stream
from fracstat.streaming.state import read_batches, run_available, write_batch

FLUID_SCHEMA = T.StructType(
    [T.StructField("api", T.LongType()), T.StructField("State", T.StringType()), T.StructField("TotalCleanVol", T.LongType())]
    + [T.StructField(f"fluid_type{i}", T.StringType()) for i in D.SLOTS]
    + [T.StructField(f"FluidVol{i}", T.LongType()) for i in D.SLOTS]
)
PROD_SCHEMA = T.StructType(
    [T.StructField("api", T.LongType()), T.StructField("formation", T.StringType()), T.StructField("day545", T.LongType())]
)


def refresh_batch(batch: DataFrame, state_dir: str, batch_id: int) -> None:
    """Add a batch of well records to the state."""
    keyed = batch.where(F.col("API").isNotNull())
    production = D.production_side(keyed, {"day545": D.prod_col(545)}).where(F.col("day545").isNotNull())
    write_batch(D.cleaned_fluid_records(keyed).select(*FLUID_SCHEMA.names), f"{state_dir}/fluid", batch_id)
    write_batch(production.select(*PROD_SCHEMA.names), f"{state_dir}/production", batch_id)


def current_design(spark: SparkSession, state_dir: str) -> DataFrame:
    """The design table over all records received."""
    fluid = read_batches(spark, f"{state_dir}/fluid", FLUID_SCHEMA).distinct()
    types = [f"fluid_type{i}" for i in D.SLOTS]
    vols = [f"FluidVol{i}" for i in D.SLOTS]
    totals = [D.slot_system_total_sql(s, types, vols).alias(f"{s.lower()}_collect") for s in SYSTEMS]
    design = fluid.select("api", *totals).join(read_batches(spark, f"{state_dir}/production", PROD_SCHEMA), "api")
    return design.select("api", *[f"{s.lower()}_collect" for s in SYSTEMS], "formation", "day545")


def refresh_design(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Apply every available batch of well records; return the current design table."""
    run_available(source, lambda batch, batch_id: refresh_batch(batch, state_dir, batch_id), f"{state_dir}/checkpoint")
    return current_design(spark, state_dir)


def records_source(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, WELL_RECORDS, max_files)
