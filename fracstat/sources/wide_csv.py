"""CSV exports of any width, loaded as one typed table.

Every file's header names its columns, so files may order them differently or
lack some. Types are inferred from all fields of all files: a field says which
types it could be, a column keeps those that fit every field, and the first one
left wins. That is an ordinary aggregate, merged task by task, so neither the
order of lines nor how files are split matters.

The text is read once for the headers, once for the types and once for the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.functions.labels import NULL_TOKENS
from fracstat.session import job_dir
from fracstat.sources.export_csv import quote_count, split_fields
from fracstat.sources.export_folder import folder_lines
from fracstat.sources.sinks import write_and_read

# From the narrowest to the widest; what fits none of them stays text.
TYPES = ("bigint", "double", "date", "timestamp")
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?"
_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": _DAY,
    "timestamp": f"{_DAY}([ T]{_CLOCK})?",
}


def possible_types(field: str) -> Column:
    """One bit for each of ``TYPES`` that the text in column ``field`` fits; null fits all."""
    fits = [
        F.when(F.col(field).rlike(rf"\A(?:{_PATTERNS[t]})\z") & F.col(field).try_cast(t).isNotNull(), F.lit(1 << i)).otherwise(0)
        for i, t in enumerate(TYPES)
    ]
    return F.when(F.col(field).isNotNull(), sum(fits[1:], fits[0]))


def column_names(names: str) -> Column:
    """A header's names made unique: a repeated one gets its number, an empty one its place.

    Spark takes names that differ only in case for the same, and so does this.
    """
    named = f"transform(transform({names}, n -> btrim(n, ' \\t\\r\\ufeff')), (n, i) -> IF(n = '', concat('_c', i), n))"
    again = "size(filter(slice(all, 1, i + 1), m -> lower(m) = lower(n)))"
    unique = f"transform(all, (n, i) -> IF({again} > 1, concat(n, '_', {again}), n))"
    return F.expr(f"transform(array({named}), all -> {unique})[0]")


def cut_lines(lines: DataFrame, headers: DataFrame, keys: list[str]) -> DataFrame:
    """Every data line with its ``fields`` in the order of ``keys``, and whether it is ``bad``."""
    lower = F.transform("names", F.lower)
    places = F.transform(F.array(*[F.lit(k) for k in keys]), lambda k: F.array_position(lower, k).cast("int") - 1)
    headers = headers.select("file_name", "header", F.size("names").alias("width"), places.alias("places"))
    text = F.regexp_replace("line", r"\r\z", "")
    cut = lines.join(headers, "file_name").where("line != header AND btrim(line, ' \\r') != ''").select("line", "width", "places", split_fields(text).alias("cut"))

    def value(fields: Column, place: Column) -> Column:
        field = F.when(place >= 0, F.get(fields, place))
        return F.when(~field.isin(*NULL_TOKENS), field)

    # The outer transform names the fields, so that a line is cut once and not for every place.
    ordered = F.transform(F.array("cut"), lambda fields: F.transform("places", lambda place: value(fields, place)))
    bad = (quote_count(F.col("line")) % 2 == 1) | (F.size("cut") != F.col("width"))
    return cut.select("line", bad.alias("bad"), F.get(ordered, F.lit(0)).alias("fields"))


def fitting_types(cut: DataFrame) -> DataFrame:
    """For each place, the ``possible_types`` that its fields in all good lines have in common.

    Bad lines are left out without a filter, and the outer explode adds none:
    Spark would move it below the cutting and cut every line again for it.
    """
    fields = cut.select(F.posexplode_outer(F.when(~F.col("bad"), F.col("fields"))).alias("place", "field"))
    return fields.groupBy("place").agg(F.bit_and(possible_types("field")))


def load_wide_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load a folder of headed CSV files: its typed rows, and the lines that are no rows (``line``).

    A bad line has a quote that isn't closed or another number of fields than
    its header. Blank lines and repeated headers give no row. Empty fields and
    the tokens for missing values are null, as are columns that a file lacks. A
    column without values is text. Columns stand in the order of the headers.
    """
    base = job_dir(spark, "wide_csv", fresh=True)
    lines, headers = folder_lines(spark, folder)
    headers = headers.select("file_name", "header", column_names("names").alias("names"))
    headers = write_and_read(headers, f"{base}/headers")
    columns = headers.select(F.posexplode("names").alias("place", "name")).groupBy(F.lower("name").alias("key"))
    columns = columns.agg(F.min("place").alias("place"), F.min("name").alias("name")).orderBy("place", "key").collect()
    cut = cut_lines(lines, headers, [c["key"] for c in columns])

    fits = dict(fitting_types(cut).collect())
    types = [next((t for b, t in enumerate(TYPES) if (fits.get(i) or 0) >> b & 1), "string") for i in range(len(columns))]
    row = F.expr("struct(" + ", ".join(f"CAST(fields[{i}] AS {t}) AS c{i}" for i, t in enumerate(types)) + ")")
    table = write_and_read(cut.select(F.when(~F.col("bad"), row).alias("row"), F.when(F.col("bad"), F.col("line")).alias("line")), f"{base}/table")
    rows = table.where("row IS NOT NULL").select(*[F.col(f"row.c{i}").alias(c["name"]) for i, c in enumerate(columns)])
    return rows, table.where("line IS NOT NULL").select("line")


def control_totals(rows: DataFrame) -> DataFrame:
    """One row per column: name, type, n_values (not null) and total (of numbers, else null)."""
    kinds = [(f.name, f.dataType.simpleString()) for f in rows.schema]
    numbered = rows.toDF(*[f"c{i}" for i in range(len(kinds))])
    sums = {"bigint": "CAST(sum(CAST(c{0} AS DECIMAL(20, 0))) AS DOUBLE)", "double": "sum(c{0})"}
    each = [f"struct(count(c{i}) AS n_values, {sums.get(t, 'CAST(NULL AS DOUBLE)').format(i)} AS total)" for i, (_, t) in enumerate(kinds)]
    found = numbered.selectExpr(f"array({', '.join(each)}) AS found").select(F.posexplode("found").alias("place", "found"))
    names = rows.sparkSession.createDataFrame([(i, *k) for i, k in enumerate(kinds)], "place int, name string, type string")
    return names.join(found, "place").select("name", "type", "found.n_values", "found.total")
