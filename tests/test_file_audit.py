"""Audits of many files in one pass, over landing files written by the tests.

All names, ids and amounts below are made up for the tests, and so are the
files that hold no readable data.
"""

from __future__ import annotations

import os

import pytest

from tableaudit.plans.file_audit import audit_folder, audit_next_batches, audit_until_drift, progress
from tableaudit.plans.ledger import load_ledger
from test_ledger import HEADER, Landing, checks_of, metrics_of

COLUMNS = HEADER.split(",")


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, tmp_path / "landing")


def damaged(landing, rel):
    """A made-up file without any Avro data in it."""
    os.makedirs(os.path.dirname(f"{landing.root}/{rel}"), exist_ok=True)
    with open(f"{landing.root}/{rel}", "wb") as out:
        out.write(b"not an avro file")


def test_unreadable_files_hold_back_their_batch_alone(spark, tmp_path, landing):
    landing.avro("in/y/avro", "s 1", 1, [(1, "A", 1.0)])
    landing.avro("in/y/avro", "s 1", 2, [(1, "A", -1.0)])
    landing.avro("in/y/avro", "s 1", 3, [(1, None, 1.0), (2, "B", None)])
    damaged(landing, "in/y/avro/s+2/userdata2.avro")
    damaged(landing, "in/z/avro/s/userdata1.avro")
    landing.csv("in/x/csv", "s1", 11, HEADER, ["3,Cy,30"])
    landing.csv("in/x/csv", "wide", 1, ",".join(f"c{i}" for i in range(12)), [])
    audit = audit_folder(spark, landing.root, str(tmp_path / "ledger"), COLUMNS)
    found = {(r.location, r.new_checkpoint): r for r in audit.rows.collect()}
    assert sorted(found) == [("in/x/csv", 11), ("in/y/avro", 1), ("in/y/avro", 3)]
    assert metrics_of(found["in/y/avro", 3])["Completeness", "name"] == (True, 0.5)
    problems = {r.path: r.reason for r in audit.unreadable.collect()}
    assert sorted(problems) == ["in/x/csv/wide/userdata1.csv", "in/y/avro/s+2/userdata2.avro", "in/z/avro/s/userdata1.avro"]
    assert all(problems.values())
    assert load_ledger(spark, str(tmp_path / "ledger")).count() == 3


@pytest.mark.parametrize("amount, accepted", [("5", True), ("-0", True), ("1e3", True), (".5", True), ('" 7"', True), ("", True), ("-1", False), ("NaN", False), ("1e999", False), ("5d", False), ("1.2.3", False), ("many", False)])
def test_amounts_are_finite_numbers_of_at_least_zero(spark, tmp_path, landing, amount, accepted):
    landing.csv("in/x/csv", "s1", 1, "salary,id,name", [f"{amount},1,A"])
    row = audit_next_batches(spark, str(tmp_path / "ledger"), landing.listing(), landing.root, COLUMNS).rows.first()
    assert checks_of(row)["Salary positive"] is accepted


def test_neither_column_order_nor_splits_matter(spark, tmp_path, landing):
    landing.csv("in/one/csv", "s1", 1, HEADER, ["1,Ann,10", '2,"salary\nid",-3', "3,,"])
    landing.csv("in/two/csv", "s1", 1, "salary,name,id", ["10,Ann,1"])
    landing.csv("in/two/csv", "s2", 1, "name,other,id,salary", ['"salary\nid",x,2,-3', ",,3,"])
    one, two = (r for r in audit_next_batches(spark, str(tmp_path / "l"), landing.listing(), landing.root, COLUMNS).rows.orderBy("location").collect())
    assert one.metrics == two.metrics and one.validation == two.validation
    assert metrics_of(one)["Size", "*"] == (True, 3.0) and (one.input_num, two.input_num) == (1, 2)
    # Everything is audited: a second run waits for the next files.
    assert audit_next_batches(spark, str(tmp_path / "l"), landing.listing(), landing.root, COLUMNS).rows.count() == 0


def test_a_location_waits_until_its_headers_agree(spark, tmp_path, landing):
    ledger, quarantine = str(tmp_path / "ledger"), str(tmp_path / "quarantine")
    run = lambda: audit_until_drift(spark, ledger, quarantine, landing.listing(), landing.root, COLUMNS).rows.count()
    for seq in (1, 2, 3):
        landing.csv("in/a/csv", "s1", seq, HEADER, [f"{seq},A,1"])
        landing.csv("in/b/csv", "s1", seq, HEADER, [f"{seq},B,-1"])
    landing.csv("in/a/csv", "s2", 2, "name,id,salary", ["C,9,1"])
    assert run() == 4
    state = lambda: sorted((r.location, r.seq, r.state, r.failed) for r in progress(spark, ledger, quarantine).collect())
    before = [("in/a/csv", 1, "audited", 0), ("in/a/csv", 2, "waiting", None), *(("in/b/csv", i, "audited", 1) for i in (1, 2, 3))]
    assert state() == before
    headers = spark.read.parquet(quarantine).first()["headers"]
    assert [h.header for h in headers] == ["id,name,salary", "name,id,salary"]
    assert run() == 0 and state() == before and spark.read.parquet(quarantine).count() == 1
    landing.rows.pop()
    landing.csv("in/a/csv", "s2", 2, HEADER, ["9,Corrected,1"])
    assert run() == 2
    assert [s[:3] for s in state()[:3]] == [("in/a/csv", seq, "audited") for seq in (1, 2, 3)]
