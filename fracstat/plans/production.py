"""Monthly production: corrections, per-well monthly volumes, cumulative oil
at producing ages, basin totals, peaks, ratios, gaps and report latency.

Production lines are keyed by (API, ReportMonth, LeaseLine). The unit well
reports thousands of lease lines every month, so it holds a large share of
all rows; every per-key step here keys on the lease line or on (API, month),
never on API alone before the lease lines are summed, so the hot API is spread
over many tasks. Calendar arithmetic on timestamps uses epoch seconds and
days, which are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fracstat.functions.labels import normalized_formation
from fracstat.operators.latest import latest

LINE_KEY = ["API", "ReportMonth", "LeaseLine"]
# Report lines that one task merges, some 200 MB in memory.
LINES_PER_TASK = 250_000
# Producing ages, in months, of the rebuilt cumulative-oil columns.
CUM_MONTHS = (1, 2, 3, 6, 12, 18, 24, 36, 48, 60)


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def month_index(d: Column) -> Column:
    """Months since year 0 of a date: year * 12 + month - 1."""
    return F.year(d) * 12 + F.month(d) - 1


def dealt(rows: DataFrame, lines: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by key over as many tasks as the report ``lines`` need, so that a task's memory doesn't grow with them."""
    n_tasks = -(-lines.count() // LINES_PER_TASK)
    return rows.repartition(max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def monthly_report_upsert(lines: DataFrame) -> DataFrame:
    """Corrected production: the latest line(s) per (API, month, lease line).

    Lines are dealt by API and month, which also serves sums per well and month.
    """
    return latest(dealt(lines, lines, "API", "ReportMonth"), LINE_KEY, "ReportedAt").select(
        "API", "ReportMonth", "LeaseLine", "OilBbl", "GasMcf", "WaterBbl", "DaysProduced", "ReportedAt"
    )


def well_month_volumes(lines: DataFrame) -> DataFrame:
    """Corrected monthly volumes per well, summed over its lease lines."""
    cur = monthly_report_upsert(lines)
    return cur.groupBy(F.col("API").alias("api"), F.col("ReportMonth").alias("report_month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("OilBbl").cast("long").alias("oil_bbl"),
        F.sum("GasMcf").cast("long").alias("gas_mcf"),
        F.sum("WaterBbl").cast("long").alias("water_bbl"),
        F.max("DaysProduced").cast("int").alias("days_produced"),
        F.max("ReportedAt").alias("last_reported_at"),
    )


def cumulative_oil_at_ages(lines: DataFrame, months=CUM_MONTHS) -> DataFrame:
    """Cumulative oil over each well's first m producing months.

    The first month is the earliest month with oil > 0; absent months count
    0; a cumulative is null when the well's history ends before it.
    """
    wmv = well_month_volumes(lines)
    per = wmv.groupBy("api").agg(
        F.min(F.when(F.col("oil_bbl") > 0, F.col("report_month"))).alias("first_month"),
        F.max("report_month").alias("last_month"),
    ).where(F.col("first_month").isNotNull())
    j = wmv.join(per, "api")
    age = month_index(F.col("report_month")) - month_index(F.col("first_month"))
    oil = F.coalesce(F.col("oil_bbl"), F.lit(0))
    sums = j.groupBy("api", "first_month", "last_month").agg(
        *[F.sum(F.when((age >= 0) & (age < m), oil).otherwise(0)).alias(f"__s{m}") for m in months]
    )
    span = month_index(F.col("last_month")) - month_index(F.col("first_month"))
    return sums.select(
        F.col("api").cast("long").alias("api"),
        "first_month",
        "last_month",
        *[F.when(span >= m - 1, F.col(f"__s{m}")).cast("long").alias(f"cum_{m}m") for m in months],
    )


def latest_formation(records: DataFrame) -> DataFrame:
    """Each API's formation from its latest record(s): normalized, the greatest
    value when tied latest records disagree."""
    cur = latest(records.where(F.col("API").isNotNull()), ["API"], "ExportedAt")
    return cur.groupBy(F.col("API").alias("api")).agg(F.max(normalized_formation(F.col("Formation"))).alias("formation"))


def volumes_by_formation(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Monthly volumes of each well with its latest formation, 'UNKNOWN' for wells without a record or formation."""
    formations = dealt(latest_formation(records), lines, "api")
    placed = well_month_volumes(lines).join(formations, "api", "left")
    return placed.withColumn("formation", F.coalesce("formation", F.lit("UNKNOWN")))


def monthly_production_by_formation(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Basin production per formation and month.

    A well has one row a month, so counting rows counts wells.
    """
    return volumes_by_formation(lines, records).groupBy("formation", "report_month").agg(
        F.count("api").alias("n_wells"),
        F.coalesce(F.sum("oil_bbl"), F.lit(0)).cast("long").alias("oil_bbl"),
        F.coalesce(F.sum("gas_mcf"), F.lit(0)).cast("long").alias("gas_mcf"),
        F.coalesce(F.sum("water_bbl"), F.lit(0)).cast("long").alias("water_bbl"),
    )


def peak_oil_month(lines: DataFrame) -> DataFrame:
    """Peak monthly oil per well, its (earliest) month and months from first report."""
    wmv = well_month_volumes(lines)
    per = wmv.groupBy("api").agg(
        F.count(F.lit(1)).alias("months_reported"),
        F.max("oil_bbl").alias("peak_oil"),
        F.min("report_month").alias("__first"),
        # earliest month with the greatest oil: max over (oil, -month)
        F.max(F.struct(F.col("oil_bbl"), (-F.unix_date(F.col("report_month"))).alias("neg"))).alias("__pk"),
    )
    peak_month = F.when(F.col("peak_oil").isNotNull(), F.date_from_unix_date(-F.col("__pk.neg")))
    out = per.select(
        F.col("api").cast("long").alias("api"),
        F.col("months_reported").cast("long"),
        F.col("peak_oil").cast("long"),
        peak_month.alias("peak_month"),
        "__first",
    )
    return out.select(
        "api", "months_reported", "peak_oil", "peak_month",
        (month_index(F.col("peak_month")) - month_index(F.col("__first"))).cast("int").alias("months_to_peak"),
    )


def well_fluid_ratios(lines: DataFrame) -> DataFrame:
    """Cumulative oil, gas and water per well with gas-oil ratio and water cut."""
    wmv = well_month_volumes(lines)
    t = wmv.groupBy("api").agg(
        F.coalesce(F.sum("oil_bbl"), F.lit(0)).cast("long").alias("oil_bbl"),
        F.coalesce(F.sum("gas_mcf"), F.lit(0)).cast("long").alias("gas_mcf"),
        F.coalesce(F.sum("water_bbl"), F.lit(0)).cast("long").alias("water_bbl"),
    )
    liquid = (F.col("oil_bbl") + F.col("water_bbl")).cast("double")
    return t.select(
        F.col("api").cast("long").alias("api"),
        "oil_bbl", "gas_mcf", "water_bbl",
        F.when(F.col("oil_bbl") > 0, F.col("gas_mcf").cast("double") * 1000.0 / F.col("oil_bbl").cast("double")).alias("gor"),
        F.when(liquid > 0, F.col("water_bbl").cast("double") / liquid).alias("water_cut"),
    )


def monthly_gap_report(lines: DataFrame) -> DataFrame:
    """Wells with missing months between their first and last report.

    Distinct months per well are found by grouping on (API, month) first --
    a partial aggregate that spreads the unit well's many lease lines -- and
    only then counted per API.
    """
    months = lines.select("API", "ReportMonth").where(F.col("ReportMonth").isNotNull()).distinct()
    per = months.groupBy("API").agg(
        F.min("ReportMonth").alias("first_month"),
        F.max("ReportMonth").alias("last_month"),
        F.count(F.lit(1)).alias("n_months"),
    )
    span = month_index(F.col("last_month")) - month_index(F.col("first_month")) + 1
    out = per.select(
        F.col("API").cast("long").alias("api"), "first_month", "last_month",
        F.col("n_months").cast("long"), (span - F.col("n_months")).cast("long").alias("n_missing"),
    )
    return out.where(F.col("n_missing") > 0)


def lag_bucket(lag: Column) -> Column:
    return (
        F.when(lag < 0, "early")
        .when(lag <= 2, "0-2")
        .when(lag <= 5, "3-5")
        .when(lag <= 11, "6-11")
        .otherwise("12+")
    )


def report_latency(lines: DataFrame) -> DataFrame:
    """Report lines per production month by lateness bucket."""
    lag = month_index(utc_date(F.col("ReportedAt"))) - month_index(F.col("ReportMonth"))
    rows = lines.select(
        F.col("ReportMonth").alias("report_month"), "API", lag.cast("int").alias("lag")
    ).withColumn("bucket", lag_bucket(F.col("lag")))
    return rows.groupBy("report_month", "bucket").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("API").alias("n_wells"),
        F.max("lag").alias("max_lag"),
    ).select("report_month", "bucket", "n_rows", F.col("n_wells").cast("long"), F.col("max_lag").cast("int"))


def days_late(report_month: Column, reported_at: Column) -> Column:
    """Whole days from the first instant (UTC) of the month after the report
    month to the report time, rounded down."""
    next_month = F.unix_date(F.add_months(report_month, 1)).cast("long") * 86400
    return F.floor((F.unix_seconds(reported_at) - next_month) / 86400).cast("int")


def late_reports(lines: DataFrame, threshold_days: int = 180) -> DataFrame:
    """Lines that reach the state more than ``threshold_days`` after their month ends."""
    out = lines.select(
        F.col("API").cast("long").alias("api"),
        F.col("ReportMonth").alias("report_month"),
        F.col("LeaseLine").cast("long").alias("lease_line"),
        F.col("ReportedAt").alias("reported_at"),
        days_late(F.col("ReportMonth"), F.col("ReportedAt")).alias("days_late"),
    )
    return out.where(F.col("days_late") > threshold_days)


def months_after_peak(lines: DataFrame) -> DataFrame:
    """Months with oil from each well's (earliest) peak month on: api, t (months since the peak), oil_bbl.

    The peak comes from a window over the well-month table, which has at most
    one row per well and month, so the report lines are read once. It orders by
    plain columns, so only these are shuffled.
    """
    months = well_month_volumes(lines).where("oil_bbl > 0").select("api", "report_month", "oil_bbl")
    most_first = Window.partitionBy("api").orderBy(F.desc("oil_bbl"), F.asc_nulls_last("report_month"))
    t = month_index(F.col("report_month")) - month_index(F.first("report_month").over(most_first))
    return months.select("api", t.cast("double").alias("t"), "oil_bbl").where("t >= 0")


def exponential_decline_fit(lines: DataFrame, min_points: int = 6) -> DataFrame:
    """Least-squares fit of ln(oil) = a - D t per well after its peak month.

    The fit needs only five sums per well (n, St, Sy, Stt, Sty, Syy), so it is
    one grouped aggregate -- no per-well Python.
    """
    pts = months_after_peak(lines).select("api", "t", F.log(F.col("oil_bbl").cast("double")).alias("y"))
    s = pts.groupBy("api").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("mt"),
        F.avg("y").alias("my"),
        F.var_pop("t").alias("vt"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("t", "y").alias("cty"),
    ).where(F.col("n") >= min_points)
    slope = F.try_divide(F.col("cty"), F.col("vt"))
    a = F.col("my") - slope * F.col("mt")
    sst = F.col("vy")
    # residual variance of the fit, per point: vy - cty^2 / vt
    sse = F.col("vy") - F.try_divide(F.col("cty") * F.col("cty"), F.col("vt"))
    return s.select(
        F.col("api").cast("long").alias("api"),
        F.col("n").cast("long").alias("n_points"),
        F.when(F.col("vt") > 0, F.exp(a)).alias("qi"),
        F.when(F.col("vt") > 0, -slope).alias("decline_per_month"),
        F.when((sst > 0) & (F.col("vt") > 0), F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"),
    )


# ---- reference SQL (DuckDB dialect) over views production_monthly, well_records

MONTHLY_REPORT_UPSERT_SQL = """
SELECT DISTINCT * FROM production_monthly
QUALIFY ReportedAt = max(ReportedAt) OVER (PARTITION BY API, ReportMonth, LeaseLine)"""

_WMV_CTE = f"""cur AS ({MONTHLY_REPORT_UPSERT_SQL}),
wmv AS (SELECT API AS api, ReportMonth AS report_month, count(*) AS n_lines, CAST(sum(OilBbl) AS BIGINT) AS oil_bbl,
               CAST(sum(GasMcf) AS BIGINT) AS gas_mcf, CAST(sum(WaterBbl) AS BIGINT) AS water_bbl,
               CAST(max(DaysProduced) AS INTEGER) AS days_produced, max(ReportedAt) AS last_reported_at
        FROM cur GROUP BY ALL)"""

WELL_MONTH_VOLUMES_SQL = f"WITH {_WMV_CTE} SELECT * FROM wmv"

_MI = "(year({d}) * 12 + month({d}) - 1)"

CUMULATIVE_OIL_AT_AGES_SQL = f"""
WITH {_WMV_CTE},
per AS (SELECT api, min(report_month) FILTER (WHERE oil_bbl > 0) AS first_month, max(report_month) AS last_month
        FROM wmv GROUP BY api HAVING first_month IS NOT NULL),
j AS (SELECT w.*, p.first_month, p.last_month,
             {_MI.format(d='w.report_month')} - {_MI.format(d='p.first_month')} AS age FROM wmv w JOIN per p USING (api))
SELECT api, first_month, last_month, """ + ", ".join(
    f"CASE WHEN {_MI.format(d='last_month')} - {_MI.format(d='first_month')} >= {m - 1} "
    f"THEN CAST(sum(CASE WHEN age >= 0 AND age < {m} THEN COALESCE(oil_bbl, 0) ELSE 0 END) AS BIGINT) END AS cum_{m}m"
    for m in CUM_MONTHS
) + " FROM j GROUP BY api, first_month, last_month"

MONTHLY_PRODUCTION_BY_FORMATION_SQL = f"""
WITH {_WMV_CTE},
wr AS (SELECT DISTINCT * FROM well_records WHERE API IS NOT NULL
       QUALIFY ExportedAt = max(ExportedAt) OVER (PARTITION BY API)),
f AS (SELECT API AS api, max(upper(trim(Formation))) AS formation FROM wr GROUP BY API)
SELECT COALESCE(f.formation, 'UNKNOWN') AS formation, report_month, count(DISTINCT w.api) AS n_wells,
       CAST(COALESCE(sum(oil_bbl), 0) AS BIGINT) AS oil_bbl, CAST(COALESCE(sum(gas_mcf), 0) AS BIGINT) AS gas_mcf,
       CAST(COALESCE(sum(water_bbl), 0) AS BIGINT) AS water_bbl
FROM wmv w LEFT JOIN f USING (api) GROUP BY ALL"""

PEAK_OIL_MONTH_SQL = f"""
WITH {_WMV_CTE},
per AS (SELECT api, count(*) AS months_reported, max(oil_bbl) AS peak_oil, min(report_month) AS first FROM wmv GROUP BY api),
pk AS (SELECT w.api, min(w.report_month) AS peak_month FROM wmv w JOIN per p ON w.api = p.api AND w.oil_bbl = p.peak_oil
       GROUP BY w.api)
SELECT p.api, p.months_reported, p.peak_oil, pk.peak_month,
       CAST({_MI.format(d='pk.peak_month')} - {_MI.format(d='p.first')} AS INTEGER) AS months_to_peak
FROM per p LEFT JOIN pk USING (api)"""

WELL_FLUID_RATIOS_SQL = f"""
WITH {_WMV_CTE},
t AS (SELECT api, CAST(COALESCE(sum(oil_bbl), 0) AS BIGINT) AS oil_bbl, CAST(COALESCE(sum(gas_mcf), 0) AS BIGINT) AS gas_mcf,
             CAST(COALESCE(sum(water_bbl), 0) AS BIGINT) AS water_bbl FROM wmv GROUP BY api)
SELECT api, oil_bbl, gas_mcf, water_bbl,
       CASE WHEN oil_bbl > 0 THEN gas_mcf * 1000.0 / oil_bbl END AS gor,
       CASE WHEN oil_bbl + water_bbl > 0 THEN water_bbl / (oil_bbl + water_bbl) END AS water_cut
FROM t"""

MONTHLY_GAP_REPORT_SQL = f"""
WITH per AS (SELECT API AS api, min(ReportMonth) AS first_month, max(ReportMonth) AS last_month,
                    count(DISTINCT ReportMonth) AS n_months FROM production_monthly GROUP BY API)
SELECT api, first_month, last_month, n_months,
       {_MI.format(d='last_month')} - {_MI.format(d='first_month')} + 1 - n_months AS n_missing
FROM per WHERE {_MI.format(d='last_month')} - {_MI.format(d='first_month')} + 1 - n_months > 0"""

REPORT_LATENCY_SQL = f"""
WITH l AS (SELECT ReportMonth AS report_month, API,
                  {_MI.format(d="CAST(timezone('UTC', ReportedAt) AS DATE)")} - {_MI.format(d='ReportMonth')} AS lag
           FROM production_monthly),
b AS (SELECT *, CASE WHEN lag < 0 THEN 'early' WHEN lag <= 2 THEN '0-2' WHEN lag <= 5 THEN '3-5'
                     WHEN lag <= 11 THEN '6-11' ELSE '12+' END AS bucket FROM l)
SELECT report_month, bucket, count(*) AS n_rows, count(DISTINCT API) AS n_wells, CAST(max(lag) AS INTEGER) AS max_lag
FROM b GROUP BY ALL"""

LATE_REPORTS_SQL = """
SELECT API AS api, ReportMonth AS report_month, LeaseLine AS lease_line, ReportedAt AS reported_at,
       CAST(floor((epoch(ReportedAt) - epoch(CAST(ReportMonth + INTERVAL 1 MONTH AS DATE))) / 86400) AS INTEGER) AS days_late
FROM production_monthly
WHERE floor((epoch(ReportedAt) - epoch(CAST(ReportMonth + INTERVAL 1 MONTH AS DATE))) / 86400) > 180"""

STREAM_CUMULATIVE_OIL_SQL = f"""
WITH {_WMV_CTE}
SELECT api, count(*) AS months, max(report_month) AS last_month, CAST(COALESCE(sum(oil_bbl), 0) AS BIGINT) AS oil_bbl,
       CAST(COALESCE(sum(gas_mcf), 0) AS BIGINT) AS gas_mcf, CAST(COALESCE(sum(water_bbl), 0) AS BIGINT) AS water_bbl
FROM wmv GROUP BY api"""

EXPONENTIAL_DECLINE_FIT_SQL = f"""
WITH {_WMV_CTE},
pk0 AS (SELECT api, max(oil_bbl) AS peak_oil FROM wmv GROUP BY api),
pk AS (SELECT w.api, min(w.report_month) AS peak_month FROM wmv w JOIN pk0 p ON w.api = p.api AND w.oil_bbl = p.peak_oil
       GROUP BY w.api),
pts AS (SELECT w.api, CAST({_MI.format(d='w.report_month')} - {_MI.format(d='pk.peak_month')} AS DOUBLE) AS t,
               ln(w.oil_bbl) AS y
        FROM wmv w JOIN pk USING (api) WHERE w.report_month >= pk.peak_month AND w.oil_bbl > 0),
f AS (SELECT api, count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS a, regr_r2(y, t) AS r2,
             var_pop(y) AS vy FROM pts GROUP BY api HAVING count(*) >= 6)
SELECT api, n AS n_points, exp(a) AS qi, -slope AS decline_per_month, CASE WHEN vy > 0 THEN r2 END AS r2 FROM f"""
