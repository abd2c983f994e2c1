"""Incremental audit scenarios over landing files written by the tests.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tableaudit.plans import ledger as ledger_module
from tableaudit.plans.ledger import (
    read_csv_batch,
    catch_up,
    list_landing_files,
    load_ledger,
    run_audit,
)
from tableaudit.sources.formats import write

LISTING_SCHEMA = (
    "file_id bigint, location string, path string, seq int, format string, "
    "size_bytes bigint, header string, arrived_at timestamp"
)


class Landing:
    """A landing folder and its listing, built file by file."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = str(root)
        self.rows = []

    def csv(self, location, sender, seq, header, lines):
        rel = f"{location}/{sender}/userdata{seq}.csv"
        full = os.path.join(self.root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        text = "" if header is None else "\n".join([header, *lines]) + "\n"
        with open(full, "w") as fh:
            fh.write(text)
        self._add(location, rel, seq, "csv", os.path.getsize(full), header)

    def avro(self, location, sender, seq, rows):
        rel = f"{location}/{sender}/userdata{seq}.avro"
        full = os.path.join(self.root, rel)
        staging = full + ".parts"
        df = self.spark.createDataFrame(rows, "id bigint, name string, salary double")
        write(df.coalesce(1), "avro", staging, mode="overwrite")
        part = [p for p in os.listdir(staging) if p.endswith(".avro")][0]
        os.rename(os.path.join(staging, part), full)
        self._add(location, rel, seq, "avro", os.path.getsize(full), None)

    def _add(self, location, rel, seq, fmt, size, header):
        self.rows.append(
            (len(self.rows) + 1, location, rel, seq, fmt, size, header,
             dt.datetime(2024, 1, 1) + dt.timedelta(hours=len(self.rows)))
        )

    def listing(self):
        return self.spark.createDataFrame(self.rows, LISTING_SCHEMA)


HEADER = "id,name,salary"


def metrics_of(row):
    return {(m.name, m.instance): (m.success, m.value) for m in row.metrics}


def checks_of(row):
    return {v.check_name: v.check_success for v in row.validation}


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, tmp_path / "landing")


def test_first_runs_and_waiting(spark, tmp_path, landing):
    loc = "in/emea/csv"
    landing.csv(loc, "s1", 1, HEADER, ["1,Ann,10", "2,Bo,20"])
    landing.csv(loc, "s1", 11, HEADER, ["3,Cy,30"])
    landing.csv(loc, "s2", 2, HEADER, ["4,Di,-5", "5,,7", "6,Ed,"])
    landing.csv(loc, "s1", 3, None, [])
    ledger = str(tmp_path / "ledger")

    first = run_audit(spark, ledger, landing.listing(), root=landing.root).collect()
    assert len(first) == 1
    row = first[0]
    assert (row.location, row.checkpoint, row.new_checkpoint) == (loc, 0, 1)
    assert row.input_files == [f"{loc}/s1/userdata1.csv"] and row.input_num == 1
    assert metrics_of(row)[("Size", "*")] == (True, 2.0)

    second = run_audit(spark, ledger, landing.listing(), root=landing.root).collect()
    row = second[0]
    assert (row.checkpoint, row.new_checkpoint) == (1, 2)
    m = metrics_of(row)
    assert m[("Size", "*")] == (True, 3.0)
    assert m[("Completeness", "name")] == (True, 2 / 3)
    # Failing checks still advance the checkpoint.
    assert checks_of(row) == {
        "Size nonzero": True, "Salary positive": False, "Fields complete": False,
    }

    # Batch 3 is a zero-byte file: nothing is written, nothing fails.
    third = run_audit(spark, ledger, landing.listing(), root=landing.root)
    assert third.count() == 0
    assert load_ledger(spark, ledger).count() == 2


def test_header_only_batch_and_late_location(spark, tmp_path, landing):
    landing.csv("in/a/csv", "s1", 1, HEADER, [])
    ledger = str(tmp_path / "ledger")
    row = run_audit(spark, ledger, landing.listing(), root=landing.root).collect()[0]
    m = metrics_of(row)
    assert m[("Size", "*")] == (True, 0.0)
    assert m[("Completeness", "id")] == (False, 0.0)
    assert checks_of(row)["Size nonzero"] is False

    landing.csv("in/b/csv", "s1", 1, HEADER, ["9,Fay,1"])
    rows = run_audit(spark, ledger, landing.listing(), root=landing.root).collect()
    assert [(r.location, r.new_checkpoint) for r in rows] == [("in/b/csv", 1)]


def test_swapped_header_counts_values_under_their_names(spark, tmp_path, landing):
    loc = "in/mixed/csv"
    landing.csv(loc, "s1", 1, HEADER, ['1,"Ann, Jr",10'])
    landing.csv(loc, "s2", 1, "id,salary,name", ["2,5,Bo"])
    ledger = str(tmp_path / "ledger")
    row = run_audit(spark, ledger, landing.listing(), root=landing.root).collect()[0]
    assert row.input_num == 2
    pay = [v for v in row.validation if v.check_name == "Salary positive"][0]
    assert pay.constraint_metric.value == 1.0 and pay.constraint_success
    assert list(metrics_of(row)) == [
        ("Size", "*"), ("Completeness", "id"), ("Completeness", "name"),
        ("Completeness", "salary"),
    ]


def test_catch_up_stops_at_gap_and_is_idempotent(spark, tmp_path, landing):
    for seq in (1, 2, 4):
        landing.csv("in/x/csv", "s1", seq, HEADER, [f"{seq},N{seq},{seq}"])
    landing.avro("in/y/avro", "s1", 1, [(1, "A", 1.0)])
    landing.avro("in/y/avro", "s1", 2, [(2, None, -1.0), (3, "C", 2.0)])
    ledger = str(tmp_path / "ledger")
    rows = catch_up(spark, ledger, landing.listing(), root=landing.root).collect()
    got = sorted((r.location, r.new_checkpoint, r.datatype) for r in rows)
    assert got == [
        ("in/x/csv", 1, "csv"), ("in/x/csv", 2, "csv"),
        ("in/y/avro", 1, "avro"), ("in/y/avro", 2, "avro"),
    ]
    x = sorted((r for r in rows if r.location == "in/x/csv"), key=lambda r: r.new_checkpoint)
    assert x[0].run_timestamp < x[1].run_timestamp
    y2 = [r for r in rows if r.location == "in/y/avro" and r.new_checkpoint == 2][0]
    assert metrics_of(y2)[("Completeness", "name")] == (True, 0.5)
    again = catch_up(spark, ledger, landing.listing(), root=landing.root)
    assert again.count() == 0
    kept = load_ledger(spark, ledger).select(F.explode("validation").alias("v"))
    assert kept.where(F.col("v.constraint_metric").isNull()).count() == 0


def test_catch_up_records_runs_before_an_unreadable_batch(spark, tmp_path, landing):
    for seq in (1, 2):
        landing.csv("in/x/csv", "s1", seq, HEADER, [f"{seq},N{seq},{seq}"])
    landing._add("in/x/csv", "in/x/csv/s1/userdata3.csv", 3, "csv", 20, HEADER)  # listed, but gone from storage
    ledger = str(tmp_path / "ledger")
    with pytest.raises(AnalysisException):
        catch_up(spark, ledger, landing.listing(), root=landing.root)
    assert {r.new_checkpoint for r in load_ledger(spark, ledger).collect()} == {1, 2}


def test_catch_up_audits_pending_batches_together(spark, tmp_path, landing, monkeypatch):
    loc = "in/x/csv"
    landing.csv(loc, "s1", 1, HEADER, ['1,"Ann, Jr",10', "2,,-5"])
    landing.csv(loc, "s2", 1, "salary,name,id", ["-0,Bo,3", ",Cy,4"])
    landing.csv(loc, "s1", 2, HEADER, [])
    landing.csv(loc, "s1", 3, HEADER, ["5,Di,NaN", "6,Ed,7"])  # how this amount counts depends on its inferred type
    landing.csv(loc, "s1", 4, HEADER, ["7,Flo,1.5e3"])
    landing.avro("in/y/avro", "s1", 1, [(1, "A", 1.0), (2, None, -1.0)])
    landing.avro("in/y/avro", "s1", 2, [(3, "", None)])
    columns, listing = ["id", "name", "salary", "country"], landing.listing()
    single = str(tmp_path / "single")
    while run_audit(spark, single, listing, root=landing.root, columns=columns).count():
        pass
    alone = []
    audit = ledger_module.audit_batch
    monkeypatch.setattr(ledger_module, "audit_batch", lambda spark, w, *rest: alone.append(w["new_checkpoint"]) or audit(spark, w, *rest))
    rows = catch_up(spark, str(tmp_path / "ledger"), listing, root=landing.root, columns=columns)
    told = lambda df: sorted(map(repr, df.drop("run_timestamp").collect()))
    assert told(rows) == told(load_ledger(spark, single)) and rows.count() == 6
    assert alone == [3] and rows.select("run_timestamp").distinct().count() == 4


def test_listing_from_storage(spark, landing):
    landing.csv("in/z/csv", "s1", 7, HEADER, ["1,A,1"])
    landing.csv("in/z/csv", "s1", 17, HEADER, ["2,B,2"])
    listed = {r.path: r for r in list_landing_files(spark, landing.root).collect()}
    assert set(listed) == {"in/z/csv/s1/userdata7.csv", "in/z/csv/s1/userdata17.csv"}
    row = listed["in/z/csv/s1/userdata17.csv"]
    assert (row.location, row.seq, row.format) == ("in/z/csv", 17, "csv")


def test_declared_schema_reads_by_header_names(spark, tmp_path, landing):
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("salary", T.DoubleType()),
        ]
    )
    loc = "in/declared/csv"
    landing.csv(loc, "s1", 1, HEADER, ["1,Ann,10", "2,,-3"])
    landing.csv(loc, "s2", 1, "salary,id,name", ["4,3,Cy"])
    ledger = str(tmp_path / "ledger")
    row = run_audit(
        spark, ledger, landing.listing(), root=landing.root, schema=schema
    ).collect()[0]
    m = metrics_of(row)
    assert m[("Size", "*")] == (True, 3.0)
    assert m[("Completeness", "name")] == (True, 2 / 3)
    pay = [v for v in row.validation if v.check_name == "Salary positive"][0]
    assert pay.constraint_metric.value == 2 / 3


def test_audit_from_a_storage_listing(spark, tmp_path, landing):
    # Headers are unknown in a storage listing, so each file is read alone.
    loc = "in/listed/csv"
    landing.csv(loc, "s1", 1, HEADER, ["1,Ann,10"])
    landing.csv(loc, "s2", 1, "name,id,salary", ["Bo,2,-1"])
    ledger = str(tmp_path / "ledger")
    listing = list_landing_files(spark, landing.root)
    row = run_audit(spark, ledger, listing, root=landing.root).collect()[0]
    assert (row.location, row.new_checkpoint, row.input_num) == (loc, 1, 2)
    pay = [v for v in row.validation if v.check_name == "Salary positive"][0]
    assert pay.constraint_metric.value == 0.5


def test_avro_batch_missing_a_column(spark, tmp_path, landing):
    landing.avro("in/thin/avro", "s1", 1, [(1, "A", 1.0)])
    ledger = str(tmp_path / "ledger")
    row = run_audit(
        spark, ledger, landing.listing(), root=landing.root,
        columns=["id", "name", "salary", "country"],
    ).collect()[0]
    m = metrics_of(row)
    assert m[("Completeness", "name")] == (True, 1.0)
    assert m[("Completeness", "country")] == (True, 0.0)


def test_quarantine_holds_back_disagreeing_batches(spark, tmp_path, landing):
    from tableaudit.plans.landing import without_quarantined

    landing.csv("in/q/csv", "s1", 1, HEADER, ["1,A,1"])
    landing.csv("in/q/csv", "s2", 1, "name,id,salary", ["B,2,2"])
    landing.csv("in/ok/csv", "s1", 1, HEADER, ["3,C,3"])
    listing = landing.listing()
    registrations = spark.createDataFrame([], "file_id bigint")
    kept = without_quarantined(listing, registrations, expected_header=HEADER)
    assert sorted(r.path for r in kept.collect()) == ["in/ok/csv/s1/userdata1.csv"]
    rows = run_audit(spark, str(tmp_path / "ledger"), kept, root=landing.root).collect()
    assert [r.location for r in rows] == ["in/ok/csv"]


def test_files_of_a_few_bytes_are_read(spark, tmp_path):
    for name, text in (("a", "id\n7"), ("b", "id\n8\n9\n"), ("c", "id,x\n")):
        (tmp_path / f"{name}1.csv").write_text(text)
    files = [(str(tmp_path / "a1.csv"), "id", 4), (str(tmp_path / "b1.csv"), "id", 7), (str(tmp_path / "c1.csv"), "id,x", 5)]
    batch = read_csv_batch(spark, files, columns=["id"])
    assert sorted(r.id for r in batch.collect()) == [7, 8, 9]
