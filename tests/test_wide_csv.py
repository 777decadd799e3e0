"""CSV folders of any width: names by header, types from all fields."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fracstat.sources.wide_csv import control_totals, load_wide_folder

FIRST = '''API,Well Name,Oil,Depth,Done,Seen,Mixed,api,Nothing
1,"Smith, ""A""",10,1.5,2020-01-31,2020-01-31,7,x,NA
2,NA,99999999999999999999,2,-,2021-05-01 10:20:30.5,2020-01-01,y,
'''
OTHER = """Seen,Only here,Mixed,Oil,API,Done\r
2022-01-01T00:00:00Z,é,,3e2,3,2021-02-28\r

Seen,Only here,Mixed,Oil,API,Done\r
N/A,NULL,,.5,-4,\r
too,few\r
N/A,"never closed,,.5,-4,\r
"""
TYPES = {
    "API": "bigint", "Well Name": "string", "Oil": "double", "Depth": "double", "Done": "date", "Seen": "timestamp",
    "Mixed": "string", "api_2": "string", "Nothing": "string", "Only here": "string",
}


def write(folder: str, **files: str) -> str:
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_columns_match_by_name_and_types_fit_every_field(spark, scratch):
    rows, bad = load_wide_folder(spark, write(scratch, first=FIRST, other=OTHER))
    assert {f.name: f.dataType.simpleString() for f in rows.schema} == TYPES
    found = {r["API"]: r for r in rows.collect()}
    assert found[1]["Well Name"] == 'Smith, "A"' and found[1]["api_2"] == "x" and found[1]["Nothing"] is None
    assert found[2]["Oil"] == 1e20 and found[2]["Well Name"] is None and found[2]["Done"] is None
    assert found[2]["Seen"] == dt.datetime(2021, 5, 1, 10, 20, 30, 500000) and found[2]["Mixed"] == "2020-01-01"
    assert found[3]["Oil"] == 300.0 and found[3]["Only here"] == "é" and found[3]["Depth"] is None
    assert found[-4]["Oil"] == 0.5 and len(found) == 4
    assert sorted(r[0].rstrip("\r") for r in bad.collect()) == ['N/A,"never closed,,.5,-4,', "too,few"]
    totals = {r["name"]: tuple(r)[1:] for r in control_totals(rows).collect()}
    assert totals["API"] == ("bigint", 4, 2.0) and totals["Depth"] == ("double", 2, 3.5)
    assert totals["Done"] == ("date", 2, None) and totals["Nothing"] == ("string", 0, None)


def test_splitting_files_and_turning_columns_changes_nothing(spark, tmp_path):
    names = [f"c{i}" for i in range(300)]
    lines = [[str(i * j % 7 / (1 + (j % 3 == 0))) if j % 3 == 0 else str(i * j) if j % 3 == 1 else f"t{i}" for j in range(300)] for i in range(12)]
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    whole.mkdir()
    parts.mkdir()
    write(str(whole), all="\n".join(",".join(line) for line in [names, *lines]))
    for k in range(4):
        turned = [line[k * 50 :] + line[: k * 50] for line in [names, *lines[k * 3 : k * 3 + 3]]]
        write(str(parts), **{f"p{k}": "\n".join(map(",".join, turned))})
    one, many = (load_wide_folder(spark, str(folder))[0] for folder in (whole, parts))
    assert one.columns == names
    assert sorted(one.select(*names).collect()) == sorted(many.select(*names).collect())
    assert dict(one.dtypes) == dict(many.dtypes) and set(dict(one.dtypes).values()) == {"double", "bigint", "string"}


@pytest.mark.parametrize("text,columns", [("a,b\n", ["a", "b"]), ("a,,A,a\n1,2,3,4\n", ["a", "_c1", "A_2", "a_3"])])
def test_headers_alone_and_repeated_names(spark, scratch, text, columns):
    rows, _ = load_wide_folder(spark, write(scratch, f=text))
    assert rows.columns == columns and rows.count() == text.count("\n") - 1


def test_bad_lines_have_no_say_in_the_types(spark, scratch):
    rows, bad = load_wide_folder(spark, write(scratch, mixed="a,b\n1,2020-01-01\nx\n", broken="b,a\nx,y,z\n"))
    assert dict(rows.dtypes) == {"a": "bigint", "b": "date"} and rows.count() == 1 and bad.count() == 2
    os.mkdir(f"{scratch}/bad")
    rows, bad = load_wide_folder(spark, write(f"{scratch}/bad", broken="a,b\n1\n2\n"))
    assert dict(rows.dtypes) == {"a": "string", "b": "string"} and rows.isEmpty() and bad.count() == 2
