"""CSV export lines against a brute-force parse with Python's csv module."""

import csv
import math

from retailscope.schema import RECORD_FIELDS, RECORD_SCHEMA
from retailscope.sources import exports
from retailscope.sources.tables import read_table

HEADER = ",".join(RECORD_FIELDS)


def brute_force(lines):
    """(file, line_no) -> typed dict, following the export rules one line at a time."""
    by_file = {}
    for f, n, text in lines:
        by_file.setdefault(f, []).append((n, text))
    out = {}
    for f, rows in by_file.items():
        rows.sort()
        cleaned = [(n, t[:-1] if t.endswith("\r") else t) for n, t in rows]
        header = next(t for _, t in cleaned if t != "")
        names = next(csv.reader([header]))
        for n, t in cleaned:
            if t == "" or t == header:
                continue
            fields = next(csv.reader([t])) if t else []
            rec = {}
            for field in RECORD_SCHEMA.fields:
                raw = fields[names.index(field.name)] if field.name in names and names.index(field.name) < len(fields) else None
                rec[field.name] = convert(raw, field.dataType.simpleString())
            out[(f, n)] = rec
    return out


def convert(raw, dtype):
    if raw is None or raw == "":
        return None
    try:
        if dtype in ("bigint", "int"):
            v = int(raw.strip())
            limit = 2**63 if dtype == "bigint" else 2**31
            return v if -limit <= v < limit else None
        if dtype == "double":
            return float(raw)
    except ValueError:
        return None
    if dtype == "boolean":
        return {"true": True, "false": False}.get(raw.lower())
    return raw


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


# Made-up export lines for the test: quoting, carriage returns, a repeated
# header, blanks, short lines and unparseable values.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, '7,Male,52,Miami,Silver,612.35,9,3.2,false,44,Unsatisfied'),
    ("a.csv", 3, '8,Female,n/a,"Harbour Point, East Quay",Gold,NaN,3,4.0,TRUE,31,Unsatisfied\r'),
    ("a.csv", 4, ""),
    ("a.csv", 5, HEADER + "\r"),
    ("a.csv", 6, '9,"Sa ""Jo"" y",40,Vålerberg,Bronze,10.5,2'),
    ("a.csv", 7, '7,Male,52,Miami,Silver,612.35,9,3.2,false,44,Unsatisfied'),
    ("a.csv", 8, '10,Male,41,Oslo,gold,1.0,4,4.5,yes,99,Unsatisfied,extra'),
    ("b.csv", 1, "gender,customer_id,age,city,membership_type,total_spend,items_purchased,average_rating,discount_applied,days_since_last_purchase,satisfaction_level"),
    ("b.csv", 2, "Female,11,33,Bree,Gold,5.5,1,4.1,True,70,Unsatisfied"),
    ("b.csv", 3, 'Male,12,40,"Harbour Po'),
    ("b.csv", 4, 'Male,13,4"1,Oslo'),
]


def test_against_brute_force(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in exports.read_customer_exports(lines).collect()}
    want = brute_force(LINES)
    assert set(got) == set(want)
    for k, rec in want.items():
        for name, value in rec.items():
            assert same(got[k][name], value), (k, name, got[k][name], value)
    assert got[("a.csv", 3)]["city"] == "Harbour Point, East Quay"
    assert got[("a.csv", 6)]["gender"] == 'Sa "Jo" y'
    assert got[("b.csv", 2)]["customer_id"] == 11
    assert got[("b.csv", 3)]["city"] == "Harbour Po" and got[("b.csv", 3)]["customer_id"] == 12


def test_problem_report(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    problems = {(r["file_name"], r["line_no"]): r for r in
                exports.export_problems(exports.split_export_lines(lines)).collect()}
    assert set(problems) == {("a.csv", 3), ("a.csv", 6), ("a.csv", 8), ("b.csv", 3), ("b.csv", 4)}
    assert problems[("a.csv", 3)]["unparseable_fields"] == ["age"]
    assert problems[("a.csv", 6)]["field_count"] == 7
    assert "discount_applied" in problems[("a.csv", 8)]["unparseable_fields"]


def test_whole_table_against_brute_force(spark, odd):
    lines = read_table(spark, odd, "export_lines")
    raw = [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    want = brute_force(raw)
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in exports.read_customer_exports(lines).collect()}
    assert set(got) == set(want)
    for k, rec in want.items():
        for name, value in rec.items():
            assert same(got[k][name], value), (k, name, got[k][name], value)


def test_random_quoted_fields_match_csv_module(spark):
    import io
    import random

    rng = random.Random(5)
    alphabet = ['a', 'Z', ' ', ',', '"', 'é', 'å', '7', '.', '-']
    lines = [("f.csv", 1, HEADER)]
    for i in range(2, 400):
        row = [str(i)] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(10)]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        lines.append(("f.csv", i, buf.getvalue()))
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    typed = {r["line_no"]: r for r in exports.read_customer_exports(df).collect()}
    split = {r["line_no"]: r["fields"] for r in exports.split_export_lines(df).collect()}
    for _, n, text in lines[1:]:
        want = next(csv.reader([text]))
        assert len(split[n]) == len(want), (text, split[n])
        for name, value in zip(RECORD_FIELDS[1:], want[1:]):
            if name in ("gender", "city", "membership_type", "satisfaction_level"):
                assert typed[n][name] == (value or None), (text, name)


def test_long_fields_and_number_forms(spark):
    # Made-up lines for the test.
    long = "x" * 300_000 + '""' * 1000
    rows = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, f'1,"{long}",30,Oslo,Gold,1.5d,2,0x1p3,true,3,Neutral'),
        ("a.csv", 3, f'2,"{long}'),
        ("a.csv", 4, "3,Male,30,Oslo,Gold,1e2,2,.5,true,3,Neutral\r\r"),
        ("a.csv", 5, "4,Male,30,Oslo,Gold,Infinity,2f,NaN,true,3,Neutral"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r["customer_id"]: r for r in exports.read_customer_exports(lines).collect()}
    assert got[1]["gender"] == got[2]["gender"] == "x" * 300_000 + '"' * 1000
    assert got[1]["total_spend"] is None and got[1]["average_rating"] is None and got[1]["city"] == "Oslo"
    assert (got[3]["total_spend"], got[3]["average_rating"], got[3]["satisfaction_level"]) == (100.0, 0.5, "Neutral\r")
    assert got[4]["total_spend"] is None and got[4]["items_purchased"] is None and math.isnan(got[4]["average_rating"])


def test_headers_are_found_without_sorting_lines(spark, odd):
    headers = exports.file_headers(read_table(spark, odd, "export_lines"))
    plan = headers._jdf.queryExecution().optimizedPlan().toString()
    assert "min(line_no" in plan and "min_by" not in plan and "Sort" not in plan


def test_quoted_header_names_its_fields(spark):
    # Made-up export lines for the test.
    lines = [("a.csv", 1, '"customer_id","gender","city"\r'), ("a.csv", 2, '5,"Other","Lake, haven"\r'), ("a.csv", 3, '"customer_id","gender","city"\r')]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert [(r.customer_id, r.gender, r.city, r.age) for r in exports.read_customer_exports(df).collect()] == [(5, "Other", "Lake, haven", None)]
