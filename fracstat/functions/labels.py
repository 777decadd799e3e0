"""Label handling for fluid systems, formations and operator names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three fluid systems the study compares, in report order.
SYSTEMS = ("SLICKWATER", "GEL", "HYBRID")

# Whole-label recoding of upper-cased fluid labels to a fluid system.
# Replacements apply once to the whole string and never chain; any label not
# listed (for example a bare LINEAR GEL) is kept as it is.
FLUID_RECODE = {
    "HYBRID|X-LINK": "HYBRID",
    "HYBRID|LINEAR GEL": "HYBRID",
    "HYBRID|SLICKWATER": "HYBRID",
    "X-LINK|SLICKWATER": "HYBRID",
    "ACID|X-LINK": "HYBRID",
    "X-LINK": "GEL",
    "GEL|LINEAR GEL": "GEL",
    "ACID|OTHER FLUID": "ACID",
    "OTHER FLUID|WATER": "WATER",
}

# Tokens that stand for a missing value in the CSV exports.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "-")


def recode(label: Column, mapping: dict[str, str] | None = None) -> Column:
    """Recode whole label values by ``mapping``; other values pass through."""
    mapping = FLUID_RECODE if mapping is None else mapping
    out = label
    # Build a single CASE so the replacements cannot chain.
    expr = None
    for src, dst in mapping.items():
        cond = label == F.lit(src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return out if expr is None else expr.otherwise(label)


def fluid_system(raw_label: Column, mapping: dict[str, str] | None = None) -> Column:
    """Upper-case (without trimming) and recode a raw fluid label."""
    return recode(F.upper(raw_label), mapping)


def recode_sql(label_sql: str, mapping: dict[str, str] | None = None) -> str:
    """The recoding as one SQL CASE over the SQL expression ``label_sql``."""
    mapping = FLUID_RECODE if mapping is None else mapping
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {label_sql} {whens} ELSE {label_sql} END"


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalized_formation(formation: Column) -> Column:
    """Upper-cased formation with edge white space removed; null stays null."""
    return F.upper(strip_edges(formation))


def normalized_operator(name: Column) -> Column:
    """Operator name for grouping spelling variants.

    Upper-cases, drops commas and periods, collapses white-space runs to one
    blank and trims, so 'Pinecrest Energy LLC' and 'PINECREST ENERGY, LLC'
    compare equal.
    """
    no_punct = F.regexp_replace(F.upper(name), r"[,.]", "")
    return strip_edges(F.regexp_replace(no_punct, r"\s+", " "))
