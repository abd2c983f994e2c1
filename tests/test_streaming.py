"""The streaming audit: once per file across restarts and replays.

All rows below are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.plans.ledger import load_ledger
from tableaudit.streaming.audit import audited_files, stream_audit

SCHEMA = T.StructType(
    [
        T.StructField("registration_dttm", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("salary", T.DoubleType()),
    ]
)
HEADER = "registration_dttm,id,name,salary"


def put(root, rel, text):
    full = os.path.join(root, rel)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w") as fh:
        fh.write(text)


def run(spark, root, ledger, checkpoint):
    stream_audit(spark, root, SCHEMA, ledger, checkpoint, max_files_per_trigger=2).awaitTermination()


def test_stream_audits_each_file_once(spark, tmp_path):
    root = str(tmp_path / "landing")
    ledger = str(tmp_path / "ledger")
    checkpoint = str(tmp_path / "checkpoint")
    put(root, "a/csv/userdata1.csv", f"{HEADER}\n2024-01-01T00:00:00Z,1,Ann,10\n2024-01-02T00:00:00Z,2,,5\n")
    put(root, "a/csv/userdata2.csv", "registration_dttm,name,id,salary\n2024-01-03T00:00:00Z,Bo,3,-1\n")
    put(root, "a/csv/userdata3.csv", f"{HEADER}\n")
    put(root, "a/csv/userdata4.csv", "")
    put(root, "b/csv/userdata1.csv", f'{HEADER}\n2024-01-04T00:00:00Z,4,"Cy\nDee",1\n')

    run(spark, root, ledger, checkpoint)
    run(spark, root, ledger, checkpoint)
    counts = {r.path: r.times_audited for r in audited_files(load_ledger(spark, ledger)).collect()}
    assert counts == {
        "a/csv/userdata1.csv": 1,
        "a/csv/userdata2.csv": 1,
        "a/csv/userdata3.csv": 1,
        "b/csv/userdata1.csv": 1,
    }
    sizes = load_ledger(spark, ledger).select(
        F.expr("aggregate(filter(metrics, m -> m.name = 'Size'), 0D, (a, m) -> a + m.value)").alias("s")
    )
    assert sum(r.s for r in sizes.collect()) == 4.0

    # Values count under their own header names: id 3 and name Bo are present.
    names = load_ledger(spark, ledger).select(F.explode("metrics").alias("m")).where(
        "m.name = 'Completeness' AND m.instance = 'id'"
    )
    assert all(r.m.value == 1.0 for r in names.collect() if r.m.success)

    # A new arrival is audited on the next start, and only it.
    put(root, "b/csv/userdata2.csv", f"{HEADER}\n2024-01-05T00:00:00Z,5,Ed,2\n")
    run(spark, root, ledger, checkpoint)
    counts = {r.path: r.times_audited for r in audited_files(load_ledger(spark, ledger)).collect()}
    assert counts["b/csv/userdata2.csv"] == 1 and set(counts.values()) == {1}

    # A micro-batch replayed after a crash before its commit adds nothing.
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    before = load_ledger(spark, ledger).count()
    run(spark, root, ledger, checkpoint)
    assert load_ledger(spark, ledger).count() == before


def test_header_with_fewer_columns(spark, tmp_path):
    root = str(tmp_path / "landing")
    ledger = str(tmp_path / "ledger")
    put(root, "c/csv/userdata1.csv", "id,name\n7,Gil\n8,\n")
    run(spark, root, ledger, str(tmp_path / "checkpoint"))
    row = load_ledger(spark, ledger).first()
    metrics = {(m.name, m.instance): (m.success, m.value) for m in row.metrics}
    assert metrics[("Size", "*")] == (True, 2.0)
    assert metrics[("Completeness", "id")] == (True, 1.0)
    assert metrics[("Completeness", "name")] == (True, 0.5)
    assert metrics[("Completeness", "salary")] == (True, 0.0)


def test_rows_that_look_like_headers_count(spark, tmp_path):
    root, ledger = str(tmp_path / "landing"), str(tmp_path / "ledger")
    put(root, "c/csv/a+b1.csv", "id,name\n7,Gil\n,name\n8,\n")
    run(spark, root, ledger, str(tmp_path / "checkpoint"))
    row = load_ledger(spark, ledger).first()
    assert {(m.name, m.instance): m.value for m in row.metrics}[("Size", "*")] == 3.0
    assert [r.path for r in audited_files(load_ledger(spark, ledger)).collect()] == ["c/csv/a+b1.csv"]
