"""Runnable jobs: one function per report, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``. Jobs that persist
results write below the shared folder named by ``spark.checkpoint.dir``
(see :func:`fracstat.session.job_dir`) and return the table they produce:
one-shot outputs go to a new folder per run, while stream and upsert state
keeps a stable folder per source, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.plans import design as D
from fracstat.plans import fluid as FL
from fracstat.plans import formation as FM
from fracstat.plans import labels as LB
from fracstat.plans import locations as LO
from fracstat.plans import peers as PE
from fracstat.plans import production as PR
from fracstat.plans import profile as PF
from fracstat.plans import quality as QA
from fracstat.plans import spacing as SP
from fracstat.plans import studies as ST
from fracstat.session import job_dir
from fracstat.sources import export_csv as X
from fracstat.sources.sinks import write_and_read, write_table
from fracstat.sources.tables import (
    PRODUCTION_MONTHLY_SCHEMA,
    WELL_RECORDS_SCHEMA,
    export_lines,
    production_monthly,
    well_records,
)
from fracstat.streaming.current import CurrentTable


# ---- design and fluid study -------------------------------------------------

def design_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design table, register it as view ``design_data`` and write it."""
    design = D.design_table(well_records(spark, data_dir))
    out = write_and_read(design, job_dir(spark, "design_table", fresh=True))
    out.createOrReplaceTempView("design_data")
    return out


def fluid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.fluid_rows(well_records(spark, data_dir))


def cohort_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    design = D.design_table(well_records(spark, data_dir))
    return D.cohort_samples(design).select("stratum", "cohort", F.col("api").cast("long"), F.col("value").cast("long"))


def fluid_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: build and register the design table, report cohort sizes,
    run the nine tests and write the result table."""
    design = design_table(spark, data_dir)
    base = job_dir(spark, "fluid_comparison", fresh=True)
    sizes = D.cohort_samples(design).groupBy("stratum", "cohort").count()
    write_table(sizes, f"{base}/cohort_sizes")
    tests = FL.fluid_tests(design)
    return write_and_read(tests, f"{base}/tests")


def result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fluid comparison to a Parquet folder and read it back; a rerun overwrites the folder."""
    tests = FL.fluid_comparison(well_records(spark, data_dir))
    return write_and_read(tests, _state_dir(spark, "result_sink", data_dir))


def win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.win_counts(well_records(spark, data_dir))


def pairwise_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.pairwise_tests(well_records(spark, data_dir))


def pairwise_tests_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.pairwise_tests_by_age(well_records(spark, data_dir))


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.kruskal_wallis_by_stratum(well_records(spark, data_dir))


def cohort_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.cohort_medians(well_records(spark, data_dir))


def cohort_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.cohort_effect_sizes(well_records(spark, data_dir))


def fluid_system_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.fluid_system_mix(well_records(spark, data_dir))


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Niobrara against Codell 545-day oil, Colorado records, duplicates kept."""
    from fracstat.operators.ranktest import mann_whitney_pairs

    rec = D.colorado(well_records(spark, data_dir))
    samples = rec.select(
        F.lit("ALL").alias("g"), F.upper(F.col("Formation")).alias("cohort"), F.col("Prod545DayOil").alias("value")
    ).where(F.col("cohort").isin("NIOBRARA", "CODELL"))
    groups = spark.createDataFrame([("ALL",)], "g string")
    t = mann_whitney_pairs(samples, ["g"], "cohort", "value", [("NIOBRARA", "CODELL")], groups)
    return t.select("n_a", "n_b", "wins_a", "wins_b", "tie_sum", "z", "p_value")


def normalized_fluid_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.normalized_fluid_comparison(well_records(spark, data_dir))


def proppant_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.proppant_adjusted_effects(well_records(spark, data_dir))


def decline_by_fluid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.decline_by_fluid(production_monthly(spark, data_dir), well_records(spark, data_dir))


def fluid_type_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.fluid_type_curves(production_monthly(spark, data_dir), well_records(spark, data_dir))


def production_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.production_reconciliation(production_monthly(spark, data_dir), well_records(spark, data_dir))


def water_cut_by_formation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.water_cut_by_formation_month(production_monthly(spark, data_dir), well_records(spark, data_dir))


# ---- formation study -------------------------------------------------------

def formation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema and row count, keep the top-20 tables, write the curve
    and box tables, and return the joined profile."""
    rec = well_records(spark, data_dir)
    base = job_dir(spark, "formation_profile", fresh=True)
    write_table(PF.schema_report(rec), f"{base}/schema")
    write_table(rec.agg(F.count(F.lit(1)).alias("n_records")), f"{base}/row_count")
    write_table(FM.top_wells(rec), f"{base}/top_wells")
    curve = write_and_read(FM.formation_curve(rec), f"{base}/curve")
    box = write_and_read(FM.proppant_box(FM.study_start_set(rec)), f"{base}/box")
    return FM.profile_from(curve, box)


def top_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.top_wells(well_records(spark, data_dir))


def median_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.median_curve(well_records(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.box_summary(well_records(spark, data_dir))


def grouped_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.grouped_quantiles(well_records(spark, data_dir))


def proppant_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.proppant_outliers(well_records(spark, data_dir))


def cohort_median_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.cohort_median_curve(well_records(spark, data_dir))


def cohort_proppant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.cohort_proppant_summary(well_records(spark, data_dir))


# ---- labels and profiles ---------------------------------------------------

def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.recode_labels(well_records(spark, data_dir))


def slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.slot_totals(well_records(spark, data_dir))


def unmapped_fluid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.unmapped_fluid_labels(well_records(spark, data_dir))


def formation_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.formation_label_variants(well_records(spark, data_dir))


def design_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.design_funnel(well_records(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.describe_numeric(well_records(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.histograms(well_records(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.category_counts(well_records(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.null_profile(well_records(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.schema_report(well_records(spark, data_dir))


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.cohort_overview(well_records(spark, data_dir))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.export_profile(well_records(spark, data_dir))


# ---- locations and quality -------------------------------------------------

def well_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the point table with its extent and return it."""
    pts = LO.well_locations(well_records(spark, data_dir))
    return write_and_read(pts, job_dir(spark, "well_locations", fresh=True))


def location_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return LO.location_grid_counts(well_records(spark, data_dir))


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return LO.coordinate_quality(well_records(spark, data_dir))


def nearest_offset_well(spark: SparkSession, data_dir: str) -> DataFrame:
    return LO.nearest_offset_well(well_records(spark, data_dir))


def matched_offset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.matched_offset_comparison(well_records(spark, data_dir))


def parent_well_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.parent_well_spacing(well_records(spark, data_dir))


def spacing_adjusted_fluid_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.spacing_adjusted_fluid_effect(well_records(spark, data_dir))


def parent_well_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.parent_well_impact(production_monthly(spark, data_dir), well_records(spark, data_dir))


def refracture_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return PE.refracture_candidates(well_records(spark, data_dir))


def operator_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return PE.operator_learning_curve(well_records(spark, data_dir))


def duplicate_api_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.duplicate_api_report(well_records(spark, data_dir))


def production_curve_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.production_curve_consistency(well_records(spark, data_dir))


# ---- production ------------------------------------------------------------

def well_month_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.well_month_volumes(production_monthly(spark, data_dir))


def cumulative_oil_at_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.cumulative_oil_at_ages(production_monthly(spark, data_dir))


def monthly_production_by_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.monthly_production_by_formation(production_monthly(spark, data_dir), well_records(spark, data_dir))


def peak_oil_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.peak_oil_month(production_monthly(spark, data_dir))


def well_fluid_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.well_fluid_ratios(production_monthly(spark, data_dir))


def monthly_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.monthly_gap_report(production_monthly(spark, data_dir))


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.report_latency(production_monthly(spark, data_dir))


def exponential_decline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.exponential_decline_fit(production_monthly(spark, data_dir))


# ---- exports ---------------------------------------------------------------

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.scan_fields(export_lines(spark, data_dir))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.typed_rows(export_lines(spark, data_dir))


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write good lines as a typed table and bad lines to a quarantine table,
    count outcomes per file, and return the quarantine."""
    lines = export_lines(spark, data_dir)
    base = job_dir(spark, "export_validation", fresh=True)
    judged = X.judged_lines(lines).persist()
    write_table(X.good_of(judged), f"{base}/good")
    write_table(X.outcome_counts_of(judged), f"{base}/counts")
    out = write_and_read(X.failures_of(judged), f"{base}/quarantine")
    judged.unpersist()
    return out


# ---- current tables and streams --------------------------------------------

# A stream's backlog is taken in batches of so many files.
FILES_PER_BATCH = 256


def _state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable state folder of a job over one source folder: a restart over the
    same source resumes; another source never mixes with it."""
    import hashlib

    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, f"{job}/{digest}")


def _merged(table: CurrentTable, delivery: DataFrame) -> DataFrame:
    table.add_new(delivery)
    table.compact()
    return table.read()


def well_record_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge an export into a current well table: the latest record per API over all exports so far.

    ``table`` names it, so exports from any folder can be merged into one table;
    by default each folder has its own.
    """
    path = job_dir(spark, f"well_record_upsert/{table}") if table else _state_dir(spark, "well_record_upsert", data_dir)
    return _merged(CurrentTable(spark, path, WELL_RECORDS_SCHEMA, QA.well_record_upsert), well_records(spark, data_dir))


def monthly_report_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Apply delivered lines to a corrected production table: the latest line per API, month and lease line.

    ``table`` names it, as in :func:`well_record_upsert`.
    """
    path = job_dir(spark, f"monthly_report_upsert/{table}") if table else _state_dir(spark, "monthly_report_upsert", data_dir)
    return _merged(CurrentTable(spark, path, PRODUCTION_MONTHLY_SCHEMA, PR.monthly_report_upsert), production_monthly(spark, data_dir))


def stream_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.streaming import production as STREAM

    state = _state_dir(spark, "stream_monthly_upsert", data_dir)
    return STREAM.stream_monthly_upsert(spark, STREAM.production_source(spark, data_dir, FILES_PER_BATCH), state)


def stream_cumulative_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.streaming import production as STREAM

    state = _state_dir(spark, "stream_cumulative_oil", data_dir)
    return STREAM.stream_cumulative_oil(spark, STREAM.production_source(spark, data_dir, FILES_PER_BATCH), state)


def stream_formation_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.streaming import production as STREAM

    state = _state_dir(spark, "stream_formation_month_totals", data_dir)
    return STREAM.stream_formation_month_totals(
        spark, STREAM.production_source(spark, data_dir, FILES_PER_BATCH), well_records(spark, data_dir), state
    )


def stream_late_report_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.streaming import production as STREAM

    state = _state_dir(spark, "stream_late_report_alerts", data_dir)
    return STREAM.stream_late_report_alerts(spark, STREAM.production_source(spark, data_dir, FILES_PER_BATCH), state)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.streaming import exports as SE

    state = _state_dir(spark, "stream_export_ingest", data_dir)
    good, _bad = SE.stream_export_ingest(spark, SE.export_source(spark, data_dir, FILES_PER_BATCH), state)
    return good


def incremental_design_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.streaming import design as SD

    state = _state_dir(spark, "incremental_design_refresh", data_dir)
    return SD.refresh_design(spark, SD.records_source(spark, data_dir, FILES_PER_BATCH), state)


def study_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.streaming.study import refresh_study

    return refresh_study(spark, well_records(spark, data_dir), _state_dir(spark, "study_refresh", data_dir))


# ---- approximations, models and resampling ---------------------------------

def approx_median_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import approx as AP

    return AP.approx_median_curve(well_records(spark, data_dir))


def approx_cohort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import approx as AP

    return AP.approx_cohort_quantiles(well_records(spark, data_dir))


def approx_distinct_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import approx as AP

    return AP.approx_distinct_wells(production_monthly(spark, data_dir))


def approx_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import approx as AP

    return AP.approx_win_counts(well_records(spark, data_dir))


def fluid_design_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import models as MD

    return MD.fluid_design_regression(well_records(spark, data_dir))


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import models as MD

    return MD.production_forecast(well_records(spark, data_dir), production_monthly(spark, data_dir))


def arps_decline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import models as MD

    return MD.arps_decline_fit(production_monthly(spark, data_dir))


def well_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import models as MD

    return MD.well_clusters(well_records(spark, data_dir))


def bootstrap_median_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import resampling as RS

    return RS.bootstrap_median_difference(well_records(spark, data_dir))


def permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    from fracstat.plans import resampling as RS

    return RS.permutation_test(well_records(spark, data_dir))


def operator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.operator_summary(well_records(spark, data_dir))
