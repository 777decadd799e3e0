"""Label audits: fluid-label recoding, unmapped labels, formation spellings,
slot totals per record and the cleaning funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fracstat.functions.labels import SYSTEMS, fluid_system, normalized_formation
from fracstat.plans.design import _RECODE_CASE, SAMPLES_CTE
from fracstat.plans.design import SLOTS, colorado, cohort_samples, design_table, fluid_rows, slot_system_total


def _slots(records: DataFrame, keep=()) -> DataFrame:
    """One row per record and slot: keep..., slot, raw_label, volume."""
    entries = [
        F.struct(F.lit(i).alias("slot"), F.col(f"FluidType{i}").alias("raw_label"), F.col(f"FluidVol{i}").cast("long").alias("volume"))
        for i in SLOTS
    ]
    return records.select(*keep, F.inline(F.array(*entries)))


def recode_labels(records: DataFrame) -> DataFrame:
    """Each raw fluid label (case and spaces kept), its fluid system and how
    many slots carry it over all records."""
    slots = _slots(records).where(F.col("raw_label").isNotNull())
    counts = slots.groupBy("raw_label").agg(F.count(F.lit(1)).alias("n_slots"))
    return counts.select("raw_label", fluid_system(F.col("raw_label")).alias("system"), "n_slots")


def slot_totals(records: DataFrame) -> DataFrame:
    """Per record (no filter, duplicates kept): volumes per fluid system and
    how many systems it used. A slot with a null label or volume adds 0."""
    types = [fluid_system(F.col(f"FluidType{i}")) for i in SLOTS]
    vols = [F.col(f"FluidVol{i}") for i in SLOTS]
    totals = {s: slot_system_total(s, types, vols) for s in SYSTEMS}
    out = records.select(
        F.col("API").cast("long").alias("api"),
        F.col("ExportedAt").alias("exported_at"),
        *[totals[s].alias(f"{s.lower()}_vol") for s in SYSTEMS],
    )
    n_sys = sum(((F.col(f"{s.lower()}_vol") > 0).cast("int") for s in SYSTEMS[1:]), (F.col(f"{SYSTEMS[0].lower()}_vol") > 0).cast("int"))
    return out.withColumn("n_systems", n_sys.cast("int"))


def unmapped_fluid_labels(records: DataFrame) -> DataFrame:
    """Recoded Colorado fluid labels outside the three systems, with slot and
    record counts and their total volume."""
    labels = [fluid_system(F.col(f"FluidType{i}")) for i in SLOTS]
    entries = []
    for i in SLOTS:
        earlier = labels[: i - 1]
        first = F.lit(True)
        for e in earlier:
            first = first & ~F.coalesce(e == labels[i - 1], F.lit(False))
        entries.append(
            F.struct(
                labels[i - 1].alias("label"),
                F.col(f"FluidVol{i}").cast("long").alias("volume"),
                first.alias("first_in_record"),
            )
        )
    slots = colorado(records).select(F.inline(F.array(*entries)))
    slots = slots.where(F.col("label").isNotNull() & ~F.col("label").isin(*SYSTEMS))
    return slots.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.sum(F.col("first_in_record").cast("long")).alias("n_records"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
    )


def formation_label_variants(records: DataFrame) -> DataFrame:
    """Each raw Formation spelling with its normalized form and counts."""
    g = records.groupBy(F.col("Formation").alias("raw_formation")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum((F.col("State") == "COLORADO").cast("long")).alias("n_colorado"),
    )
    norm = normalized_formation(F.col("raw_formation"))
    return g.select(
        "raw_formation",
        norm.alias("normalized"),
        "n_records",
        F.coalesce(F.col("n_colorado"), F.lit(0)).cast("long").alias("n_colorado"),
        F.when(F.col("raw_formation").isNotNull(), F.col("raw_formation") == norm).alias("exact_form"),
    )


def design_funnel(records: DataFrame) -> DataFrame:
    """Row counts at each cleaning stage, then per stratum and cohort."""
    co = F.col("State") == "COLORADO"
    t1 = co & F.col("FluidType1").isNotNull()
    cv = t1 & F.col("TotalCleanVol").isNotNull()
    head = records.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(co.cast("long")).alias("colorado"),
        F.sum(t1.cast("long")).alias("with_type1"),
        F.sum(cv.cast("long")).alias("with_clean_vol"),
    )
    stages = head.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("n"))
                    for s in ("records", "colorado", "with_type1", "with_clean_vol")
                ]
            )
        )
    )
    null_s = F.lit(None).cast("string")
    stages = stages.select("stage", null_s.alias("stratum"), null_s.alias("cohort"), "n")
    fr = fluid_rows(records).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("fluid_rows").alias("stage"), null_s.alias("stratum"), null_s.alias("cohort"), "n"
    )
    design = design_table(records)
    dr = design.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("design_rows").alias("stage"), null_s.alias("stratum"), null_s.alias("cohort"), "n"
    )
    coh = cohort_samples(design).groupBy("stratum", "cohort").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("cohort").alias("stage"), "stratum", "cohort", "n"
    )
    return stages.unionByName(fr).unionByName(dr).unionByName(coh)


# ---- reference SQL (DuckDB dialect) over a view named well_records ---------

_SLOTS_UNION = " UNION ALL ".join(
    f"SELECT rid, State, {i} AS slot, FluidType{i} AS raw_label, FluidVol{i} AS volume FROM r" for i in SLOTS
)

RECODE_LABELS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM well_records), s AS ({_SLOTS_UNION})
SELECT raw_label, {_RECODE_CASE.format(x='upper(raw_label)')} AS system, count(*) AS n_slots
FROM s WHERE raw_label IS NOT NULL GROUP BY raw_label"""

SLOT_TOTALS_SQL = """
SELECT API AS api, ExportedAt AS exported_at, slickwater_vol, gel_vol, hybrid_vol,
       CAST((slickwater_vol > 0)::INT + (gel_vol > 0)::INT + (hybrid_vol > 0)::INT AS INTEGER) AS n_systems
FROM (SELECT *, """ + ", ".join(
    "CAST(" + " + ".join(
        f"CASE WHEN {_RECODE_CASE.format(x=f'upper(FluidType{i})')} = '{s}' THEN COALESCE(FluidVol{i}, 0) ELSE 0 END"
        for i in SLOTS
    ) + f" AS BIGINT) AS {s.lower()}_vol"
    for s in SYSTEMS
) + " FROM well_records)"

UNMAPPED_FLUID_LABELS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM well_records WHERE State = 'COLORADO'),
s AS ({_SLOTS_UNION}),
l AS (SELECT rid, {_RECODE_CASE.format(x='upper(raw_label)')} AS label, volume FROM s WHERE raw_label IS NOT NULL)
SELECT label, count(*) AS n_slots, count(DISTINCT rid) AS n_records, CAST(COALESCE(sum(volume), 0) AS BIGINT) AS volume
FROM l WHERE label NOT IN ('SLICKWATER', 'GEL', 'HYBRID') GROUP BY label"""

FORMATION_LABEL_VARIANTS_SQL = """
SELECT Formation AS raw_formation, upper(trim(Formation)) AS normalized, count(*) AS n_records,
       count(*) FILTER (WHERE State = 'COLORADO') AS n_colorado,
       CASE WHEN Formation IS NOT NULL THEN Formation = upper(trim(Formation)) END AS exact_form
FROM well_records GROUP BY Formation"""

DESIGN_FUNNEL_SQL = f"""
WITH {SAMPLES_CTE}
SELECT 'records' AS stage, NULL AS stratum, NULL AS cohort, count(*) AS n FROM well_records
UNION ALL SELECT 'colorado', NULL, NULL, count(*) FROM well_records WHERE State = 'COLORADO'
UNION ALL SELECT 'with_type1', NULL, NULL, count(*) FROM well_records WHERE State = 'COLORADO' AND FluidType1 IS NOT NULL
UNION ALL SELECT 'with_clean_vol', NULL, NULL, count(*) FROM well_records
          WHERE State = 'COLORADO' AND FluidType1 IS NOT NULL AND TotalCleanVol IS NOT NULL
UNION ALL SELECT 'fluid_rows', NULL, NULL, count(*) FROM fluid
UNION ALL SELECT 'design_rows', NULL, NULL, count(*) FROM design
UNION ALL SELECT 'cohort', stratum, cohort, count(*) FROM samples GROUP BY stratum, cohort"""
