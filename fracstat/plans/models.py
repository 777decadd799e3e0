"""Models of production: a log-linear design regression, a 1825-day forecast,
per-well decline-curve fits and location clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fracstat.operators.latest import latest
from fracstat.operators.ols import normal_equations, predict, smallest_solution, solve
from fracstat.plans import production as PR
from fracstat.plans.design import colorado, design_table

REGRESSION_TERMS = ("intercept", "ln_slickwater", "ln_gel", "ln_hybrid", "niobrara", "codell")


def fluid_design_regression(records: DataFrame) -> DataFrame:
    """ln(day545) on ln(1 + system volumes) and formation indicators, by OLS."""
    design = design_table(records).where(F.col("day545") > 0)
    xs = {
        "ln_slickwater": F.log1p(F.col("slickwater_collect").cast("double")),
        "ln_gel": F.log1p(F.col("gel_collect").cast("double")),
        "ln_hybrid": F.log1p(F.col("hybrid_collect").cast("double")),
        "niobrara": F.coalesce((F.col("formation") == "NIOBRARA").cast("double"), F.lit(0.0)),
        "codell": F.coalesce((F.col("formation") == "CODELL").cast("double"), F.lit(0.0)),
    }
    eq = normal_equations(design, F.log(F.col("day545").cast("double")), xs)
    rows = [(t, b, e, eq["n"]) for t, b, e in solve(eq)]
    return records.sparkSession.createDataFrame(
        rows, "term string, coefficient double, std_error double, n long"
    )


FORECAST_FEATURES = ("ln_day90", "ln_day180", "ln_proppant", "ln_lateral", "ln_fluid", "ln_first6m")


def production_forecast(records: DataFrame, lines: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predict each current well's 1825-day oil from early production and design.

    Features: 90- and 180-day oil from the export, proppant, lateral length,
    total fluid volume, and the first six producing months rebuilt from the
    monthly reports. An unknown feature counts through an indicator of its own,
    not as zero production. The log-linear model is fitted by OLS on wells with a
    1825-day value whose API hash falls outside the hold-out fold (one in
    ``holdout_mod``); every well gets a prediction, and held-out wells report
    their error, so accuracy is measured on wells the fit never saw.
    """
    cur = latest(records.where(F.col("API").isNotNull()), ["API"], "ExportedAt")
    # tied latest records of a well: keep one, chosen by a hash of the row so
    # that reruns pick the same one
    from pyspark.sql import Window

    pick = Window.partitionBy("API").orderBy(F.xxhash64(*[F.col(c) for c in cur.columns]))
    cur = cur.select("*", F.row_number().over(pick).alias("__rn")).where("__rn = 1").drop("__rn")
    cum = PR.cumulative_oil_at_ages(lines).select(F.col("api").alias("API"), "cum_6m")
    fluid_total = sum((F.coalesce(F.col(f"FluidVol{i}"), F.lit(0)) for i in range(2, 6)), F.coalesce(F.col("FluidVol1"), F.lit(0)))
    base = cur.join(cum, "API", "left").select(
        F.col("API").cast("long").alias("api"),
        F.col("Prod1825DayOil").cast("double").alias("actual"),
        F.log1p(F.col("Prod90DayOil").cast("double")).alias("ln_day90"),
        F.log1p(F.col("Prod180DayOil").cast("double")).alias("ln_day180"),
        F.log1p(F.col("TotalProppant").cast("double")).alias("ln_proppant"),
        F.log1p(F.col("LateralLength").cast("double")).alias("ln_lateral"),
        F.log1p(fluid_total.cast("double")).alias("ln_fluid"),
        F.when(F.col("cum_6m").isNotNull(), F.log1p(F.greatest("cum_6m", F.lit(0)).cast("double"))).alias("ln_first6m"),
    )
    base = base.withColumn("holdout", F.pmod(F.xxhash64("api"), F.lit(holdout_mod)) == 0)
    base = base.withColumns({f: F.when(~F.isnan(f), F.col(f)) for f in FORECAST_FEATURES})
    xs = {f: F.coalesce(f, F.lit(0.0)) for f in FORECAST_FEATURES}
    xs |= {f"no_{f}": F.col(f).isNull().cast("double") for f in FORECAST_FEATURES}
    train = base.where(~F.col("holdout") & (F.col("actual") > 0))
    coefs = smallest_solution(normal_equations(train, F.log1p(F.col("actual")), xs))
    pred = F.expm1(predict(coefs, xs))
    out = base.select(
        "api", F.col("actual").cast("long").alias("actual_1825"), pred.alias("predicted_1825"), "holdout",
    )
    return out.withColumn(
        "abs_pct_error",
        F.when(F.col("actual_1825") > 0, F.abs(F.col("predicted_1825") - F.col("actual_1825")) / F.col("actual_1825")),
    )


ARPS_SCHEMA = T.StructType(
    [
        T.StructField("api", T.LongType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("qi", T.DoubleType()),
        T.StructField("di", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def arps_decline_fit(lines: DataFrame, min_points: int = 6, turns: int = 24) -> DataFrame:
    """Per-well hyperbolic decline fit on monthly oil from the peak month on.

    Each well's series is at most one row per month (lease lines are summed
    first), so it is small and bounded, and is gathered into one row. The fit
    function is defined here, so it travels to the Python workers by value and
    needs no library install there.
    """

    def _next_range(values: np.ndarray, best: int, least: float) -> tuple[float, float]:
        """Closer around the best value, or further out when it lies on the edge."""
        span = values[-1] - values[0]
        low = max(least, values[0] - span) if best == 0 else values[best - 1]
        high = values[-1] + span if best == len(values) - 1 else values[best + 1]
        return low, high

    def _fit_arps(t: np.ndarray, q: np.ndarray) -> tuple:
        """Hyperbolic decline q(t) = qi / (1 + b di t)^(1/b) for one well.

        For each (b, di) on a grid the best qi has a closed form (linear least
        squares in qi). The grid moves and closes in on the best pair, until its
        values differ by less than the errors' rounding can tell apart.
        """
        b_range, d_range = (0.01, 2.0), (np.log(0.002), np.log(2.0))
        sqq, (f, g) = (q * q).sum(), np.empty((2, 13, 17, len(t)))
        for _ in range(turns):
            b, d = np.linspace(*b_range, 13), np.linspace(*d_range, 17)
            np.multiply(np.outer(b, np.exp(d))[:, :, None], t, out=f)
            f += 1.0
            np.power(f, (-1.0 / b)[:, None, None], out=f)
            sff, sqf = np.multiply(f, f, out=g).sum(axis=-1), np.multiply(f, q, out=g).sum(axis=-1)
            sse = sqq - sqf * sqf / sff
            i, j = np.unravel_index(np.argmin(sse), sse.shape)
            if b[-1] - b[0] < 1e-10 * b[0] and d[-1] - d[0] < 1e-10:
                break
            b_range, d_range = _next_range(b, i, 1e-3), _next_range(d, j, -30.0)
        sst = ((q - q.mean()) ** 2).sum()
        best = max(float(sse[i, j]), 0.0)
        r2 = float(1.0 - best / sst) if sst > 0 else None
        return len(t), float(sqf[i, j] / sff[i, j]), float(np.exp(d[j])), float(b[i]), float(np.sqrt(best / len(t))), r2

    def _fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            t, q = ([series.values.to_numpy() for series in batch.column(c)] for c in ("t", "q"))
            fits = list(zip(*map(_fit_arps, t, q), strict=True)) or [[]] * 6
            kinds = [pa.int64()] + [pa.float64()] * 5
            found = [pa.array(values, kind) for values, kind in zip(fits, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("api"), *found], ["api", "n_points", "qi", "di", "b", "rmse", "r2"])

    pts = PR.months_after_peak(lines).where("api IS NOT NULL").select(F.col("api").cast("long"), F.struct("t", F.col("oil_bbl").cast("double").alias("q")).alias("point"))
    wells = pts.groupBy("api").agg(F.array_sort(F.collect_list("point")).alias("points")).where(F.size("points") >= min_points)
    return wells.select("api", "points.t", "points.q").mapInArrow(_fit_all, ARPS_SCHEMA)


def well_clusters(records: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Development areas: k-means (Spark ML) on repaired Colorado well points.

    Coordinates are projected to kilometres around the basin's latitude so
    distances are isotropic. Output: one row per point with its cluster, the
    cluster centre and the distance to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from fracstat.functions.geo import haversine_km
    from fracstat.plans.locations import coordinate_status, patch_value

    pts = colorado(records).select(
        F.col("API").cast("long").alias("api"),
        patch_value(F.col("Latitude")).alias("latitude"),
        patch_value(F.col("Longitude")).alias("longitude"),
    )
    pts = pts.where(coordinate_status(F.col("latitude"), F.col("longitude")) == "ok")
    km = 111.19
    cos0 = float(np.cos(np.radians(40.0)))
    feats = pts.withColumn("x", F.col("longitude") * km * cos0).withColumn("y", F.col("latitude") * km)
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    centers = [(i, float(c[1] / km), float(c[0] / (km * cos0))) for i, c in enumerate(model.clusterCenters())]
    cdf = records.sparkSession.createDataFrame(centers, "cluster int, center_lat double, center_lon double")
    out = model.transform(vec).select("api", "latitude", "longitude", F.col("cluster").cast("int"))
    out = out.join(F.broadcast(cdf), "cluster")
    return out.select(
        "api", "latitude", "longitude", "cluster", "center_lat", "center_lon",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("center_lat"), F.col("center_lon")).alias("distance_km"),
    )
