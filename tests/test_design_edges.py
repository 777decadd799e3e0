"""The design table and the fluid tests on a 14-row table built here.

The rows are made up for the test: they exercise case folding, recoding,
first-slot and clean-volume filters, de-duplication, null keys, zero
production and the many-to-many join.
"""

from __future__ import annotations

import math

from fracstat.plans import design as D
from fracstat.plans import fluid as FL
from fracstat.sources.tables import WELL_RECORDS_SCHEMA

ROWS = [
    (1, "COLORADO", "NIOBRARA", 100, "Slickwater", 60, "slickwater", 40, 300),
    (2, "COLORADO", "Niobrara", 100, "X-Link", 70, "Slickwater", 30, 200),
    (3, "COLORADO", "CODELL", 100, "Acid|X-Link", 100, None, None, 400),
    (3, "COLORADO", "CODELL", 100, "Hybrid", 100, None, None, 400),
    (4, "COLORADO", "CODELL", 100, "Gel|Linear Gel", 100, None, None, 100),
    (5, "WYOMING", "CODELL", 100, "Gel", 100, None, None, 900),
    (6, "COLORADO", "CODELL", 100, None, None, "Gel", 100, 900),
    (7, "COLORADO", "CODELL", None, "Gel", 100, None, None, 900),
    (8, "COLORADO", "CODELL", 100, "Gel", 100, None, None, None),
    (9, "COLORADO", "CODELL", 100, "Linear Gel", 100, "Gel", None, 900),
    (10, "COLORADO", None, 100, "Gel", 100, None, None, 0),
    (None, "COLORADO", "CODELL", 100, "Gel", 100, None, None, 900),
    (11, "COLORADO", "NIOBRARA", 100, "Hybrid", 10, None, None, 250),
    (11, "COLORADO", "NIOBRARA", 100, "Hybrid", 20, None, None, 300),
]


def _records(spark):
    names = WELL_RECORDS_SCHEMA.names
    out = []
    for api, state, form, clean, t1, v1, t2, v2, d545 in ROWS:
        r = dict.fromkeys(names)
        r.update(API=api, State=state, Formation=form, TotalCleanVol=clean, FluidType1=t1, FluidVol1=v1,
                 FluidType2=t2, FluidVol2=v2, Prod545DayOil=d545)
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, WELL_RECORDS_SCHEMA)


def test_design_rows(spark):
    got = sorted(
        (r["api"], r["slickwater_collect"], r["gel_collect"], r["hybrid_collect"], r["formation"], r["day545"])
        for r in D.design_table(_records(spark)).collect()
    )
    assert got == [
        (1, 100, 0, 0, "NIOBRARA", 300),
        (2, 30, 70, 0, "NIOBRARA", 200),
        (3, 0, 0, 100, "CODELL", 400),
        (3, 0, 0, 100, "CODELL", 400),
        (4, 0, 100, 0, "CODELL", 100),
        (9, 0, 0, 0, "CODELL", 900),
        (10, 0, 100, 0, None, 0),
        (11, 0, 0, 10, "NIOBRARA", 250),
        (11, 0, 0, 10, "NIOBRARA", 300),
        (11, 0, 0, 20, "NIOBRARA", 250),
        (11, 0, 0, 20, "NIOBRARA", 300),
    ]


def test_fluid_tests_on_edge_table(spark):
    got = {(r["stratum"], r["a"], r["b"]): r for r in FL.fluid_comparison(_records(spark)).collect()}
    assert len(got) == 9
    r = got[("ALL", "SLICKWATER", "GEL")]
    assert (r["n_a"], r["n_b"], r["wins_a"], r["wins_b"]) == (2, 3, 5.5, 0.5)
    assert math.isclose(r["p_value"], 0.23614, rel_tol=1e-4)
    r = got[("ALL", "GEL", "HYBRID")]
    assert (r["n_a"], r["n_b"], r["wins_a"]) == (3, 6, 0.0) and math.isclose(r["p_value"], 0.026239, rel_tol=1e-4)
    r = got[("CODELL", "SLICKWATER", "GEL")]
    assert (r["n_a"], r["n_b"], r["z"], r["p_value"], r["significant"]) == (0, 1, None, None, None)
    assert all(x["alpha_adj"] == 0.01 / 3 for x in got.values())
