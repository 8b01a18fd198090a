"""CSV parsing of landed bodies against a straightforward Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sessionmart.schemas import NAME_GENDER_FILES
from sessionmart.sources import csv_text


def parse_fields(line: str) -> list[str]:
    """Fields of one record: quoted fields run to the closing quote, "" is a quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            value = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        value.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                value.append(line[i])
                i += 1
            while i < n and line[i] != ",":
                value.append(line[i])
                i += 1
            fields.append("".join(value))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # the separator
        if i == n:
            fields.append("")
            return fields


def record_lines(body: str) -> list[str]:
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.strip().split("\n")]
    return [ln for ln in lines if ln != ""][1:]


def expected(files):
    records, report, literal = [], [], []
    for name, _, body in files:
        lines = record_lines(body)
        parsed = [parse_fields(ln) for ln in lines]
        for no, (ln, fields) in enumerate(zip(lines, parsed), start=1):
            if len(fields) != 2:
                report.append((name, no, ln, len(fields)))
        if all(len(f) == 2 for f in parsed):
            records += [(name, no, f[0], f[1]) for no, f in enumerate(parsed, start=1)]
        pieces = body.strip().split("\n")[1:]
        if all(len(p.split(",")) == 2 for p in pieces):
            literal += [(name, no, *p.split(",")) for no, p in enumerate(pieces, start=1)]
    return sorted(records), sorted(report), sorted(literal)


# Made-up CSV bodies for the test, covering quoting, line ends and bad lines.
ODD_BODIES = [
    ("a.csv", "name,gender\nO'Neil,M\r\n\"p,q\",F\n,M\n  Ann ,f\n\"say \"\"hi\"\"\",U\r\n"),
    ("b.csv", "\n\nName,Gender\r\nJosé,M\r\n소셜,F\r\n\r\n"),
    ("c.csv", "name,gender\nBad,F,2019\nOk,M\n"),
    ("d.csv", "name,gender\n"),
    ("e.csv", "name,gender\nsolo\n"),
    ("f.csv", "name,gender\nab\"c,d\"e,F\n\"x\"y,M\n"),
    ("g.csv", "name,gender\nA,\"unclosed,M\n"),
    ("h.csv", "   \n"),
]


@pytest.fixture(scope="module")
def odd_files(spark):
    rows = [(n, dt.datetime(2021, 1, i + 1), b) for i, (n, b) in enumerate(ODD_BODIES)]
    return rows, spark.createDataFrame(rows, NAME_GENDER_FILES)


def _compare(df_files, rows):
    want_records, want_report, want_literal = expected(rows)
    got_records = sorted(tuple(r) for r in csv_text.csv_records(df_files).collect())
    got_report = sorted(tuple(r) for r in csv_text.csv_line_report(df_files).collect())
    got_literal = sorted(tuple(r) for r in csv_text.literal_records(df_files).collect())
    assert got_records == want_records
    assert got_report == want_report
    assert got_literal == want_literal


def test_odd_bodies(odd_files):
    rows, df = odd_files
    _compare(df, rows)


def test_odd_bodies_values(odd_files):
    _, df = odd_files
    got = {(r.file_name, r.record_no): (r.name, r.gender) for r in csv_text.csv_records(df).collect()}
    assert got[("a.csv", 1)] == ("O'Neil", "M")
    assert got[("a.csv", 2)] == ("p,q", "F")
    assert got[("a.csv", 3)] == ("", "M")
    assert got[("a.csv", 4)] == ("  Ann ", "f")
    assert got[("a.csv", 5)] == ('say "hi"', "U")
    assert got[("b.csv", 1)] == ("José", "M")
    assert not any(k[0] in ("c.csv", "e.csv") for k in got)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_landed_files(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "name_gender_files.parquet")
    df = spark.read.parquet(path)
    rows = [tuple(r) for r in df.collect()]
    _compare(df, rows)


def test_read_landed_csv_files(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.csv"), "w", newline="") as f:
        f.write("name,gender\r\nO'Neil,M\r\n\"p,q\",F\r\n,M\r\n")
    rows = sorted((r.name, r.gender) for r in csv_text.read_landed_csv(spark, folder).collect())
    assert rows == [("", "M"), ("O'Neil", "M"), ("p,q", "F")]
    with open(os.path.join(folder, "two.csv"), "w") as f:
        f.write("name,gender\nBad,F,2019\n")
    with pytest.raises(Exception):
        csv_text.read_landed_csv(spark, folder).select("name", "gender").collect()


@pytest.mark.parametrize("field,value,fields", [
    ('"' + "x" * 200_000 + '"', "x" * 200_000, 2),
    ('"' + '""' * 50_000 + '"', '"' * 50_000, 2),
    ('"' + "x" * 100_000, None, 1),  # never closed, so it takes the rest of the line
])
def test_long_quoted_fields(spark, field, value, fields):
    files = spark.createDataFrame([("long.csv", None, f"name,gender\n{field},F")],
                                  "file_name string, fetched_at timestamp_ntz, body string")
    report = csv_text.csv_line_report(files).collect()
    assert [r.fields for r in report] == ([] if fields == 2 else [fields])
    assert [r.name for r in csv_text.csv_records(files).collect()] == ([value] if fields == 2 else [])
