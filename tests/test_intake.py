"""Parsing and validation of intake lines.

The lines below are made up for the test; some are deliberately damaged.
"""

import os

import pytest

from cradle.operators.domain import ATTRIBUTES
from cradle.sources import intake

DOMAIN = [
    ("parents", 0, ["usual", "pretentious"]),
    ("has_nurs", 1, ["proper", "less_proper"]),
    ("form", 2, ["complete"]),
    ("children", 3, ["1", "more"]),
    ("housing", 4, ["convenient"]),
    ("finance", 5, ["convenient"]),
    ("social", 6, ["nonprob"]),
    ("health", 7, ["recommended"]),
    ("class", 8, ["not_recom", "very-recom"]),
]
GOOD = "usual,proper,complete,1,convenient,convenient,nonprob,recommended,not_recom"
LINES = [
    (1, "﻿" + "parents,has_nurs,form,children,housing,finance,social,health,class\r", "header"),
    (2, GOOD, "ok"),
    (3, ' USUAL ,"proper",Complete,more,convenient,convenient,nonprob,recommended,very-recom\r', "ok"),
    (4, "", "blank"),
    (5, "    ", "blank"),
    (6, "usual,proper,complete", "field_count"),
    (7, GOOD + ",extra", "field_count"),
    (8, "?,proper,complete,1,convenient,convenient,nonprob,recommended,not_recom", "bad_value"),
    (9, GOOD, "ok"),
    (10, "usual ,proper,complete,1,convenient,convenient,nonprob,recommended,not_recom", "ok"),
    # a comma inside quotes still splits: nine fields, the first two damaged
    (11, '"usual,proper",complete,1,convenient,convenient,nonprob,recommended,not_recom', "bad_value"),
]


@pytest.fixture(scope="module")
def tables(spark):
    domain = spark.createDataFrame(
        [(a, i, v, j) for a, i, vs in DOMAIN for j, v in enumerate(vs)],
        "attr_name string, attr_idx int, value string, value_order int",
    )
    lines = spark.createDataFrame([("f.csv", n, l) for n, l, _ in LINES], "file_name string, line_no long, line string")
    return lines, domain


def test_status_of_each_line(tables):
    lines, domain = tables
    got = {r.line_no: r.status for r in intake.line_status(lines, domain).collect()}
    assert got == {n: s for n, _, s in LINES}


def test_examples_are_normalised(tables):
    lines, domain = tables
    rows = {r.line_no: r for r in intake.examples(lines, domain).collect()}
    assert sorted(rows) == [2, 3, 9, 10]
    assert rows[3].parents == "usual" and rows[3].has_nurs == "proper" and rows[3]["class"] == "very-recom"
    assert rows[10].parents == "usual"


def test_csv_rows_keep_values_as_written(tables):
    lines, _ = tables
    rows = {r.line_no: r for r in intake.csv_rows(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 8, 9, 10, 11]
    assert rows[3].parents == " USUAL " and rows[3].has_nurs == "proper" and rows[3]["class"] == "very-recom"
    assert rows[1].parents == "parents"


def test_file_summary(tables):
    lines, domain = tables
    r = intake.file_summary(lines, domain).collect()[0]
    assert (r.n_lines, r.n_ok, r.n_blank, r.n_header, r.n_field_count, r.n_bad_value) == (11, 4, 2, 1, 2, 2)
    assert r.has_bom is True
    assert len(ATTRIBUTES) == 8


def test_one_trailing_carriage_return_is_lost(spark):
    lines = spark.createDataFrame([("f.csv", 1, GOOD + "\r\r"), ("f.csv", 2, GOOD + "\r")], "file_name string, line_no long, line string")
    assert {r.line_no: r["class"] for r in intake.csv_rows(lines).collect()} == {1: "not_recom\r", 2: "not_recom"}


def test_a_large_domain_gives_the_same_status(tables, monkeypatch):
    monkeypatch.setattr(intake, "BROADCAST_ROW_LIMIT", 0)
    test_status_of_each_line(tables)


def test_files_are_read_with_line_numbers(spark, tables, scratch_dir):
    text = {"a.csv": [l for _, l, _ in LINES], "2025-01/north + south/b 100%.csv": [f"{GOOD},{i}" for i in range(2000)], "2025-01/b.csv": [GOOD], "empty.csv": []}
    scratch_dir += "/new files"
    for name, lines in text.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "w", newline="") as f:
            f.writelines(f"{line}\n" for line in lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")  # several blocks to a file
    try:
        read = intake.read_lines(spark, scratch_dir)
        got = {(r.file_name, r.line_no): r.line for r in read.collect()}
        status = {r.line_no: r.status for r in intake.line_status(read.filter("file_name = 'a.csv'"), tables[1]).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    strip = lambda line: line.removeprefix("﻿")  # a reader may drop the mark itself
    assert {k: strip(v) for k, v in got.items()} == {(name, i + 1): strip(line) for name, lines in text.items() for i, line in enumerate(lines)}
    assert status == {n: s for n, _, s in LINES}
