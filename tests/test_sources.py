"""Every format round-trips through the library's readers and writers.

The rows are made up for the tests and hold the awkward text of landing
files: quotes, commas, line breaks, surrounding spaces, emoji, empty text.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tableaudit.sources import formats
from tableaudit.sources import read, read_avro, read_csv, read_json, scratch_path, write
from tableaudit.sources.formats import iso_timestamp

ROWS = [
    (1, "plain", 1.5, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
    (2, 'say "hi", then\nleave', -2.0, dt.datetime(2024, 2, 29, 23, 59, 59)),
    (3, "  padded  ", None, dt.datetime(2023, 12, 31, 0, 0, 0, 1)),
    (4, "emoji 😀 and tab\t", 0.0, None),
    (5, None, 3.25, dt.datetime(2024, 6, 1)),
    (6, "", 7.0, dt.datetime(2024, 6, 2)),
]
SCHEMA = "id bigint, text string, amount double, at timestamp"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro", "json"])
def test_binary_and_json_round_trip(spark, rows, fmt):
    target = scratch_path(spark, f"round-{fmt}")
    write(rows, fmt, target, mode="overwrite")
    back = read(spark, fmt, target, schema=rows.schema if fmt == "json" else None)
    assert sorted(back.select(*rows.columns).collect()) == sorted(rows.collect())


def test_append_adds_and_overwrite_replaces(spark, rows):
    target = scratch_path(spark, "modes")
    write(rows, "avro", target, mode="append")
    write(rows, "avro", target, mode="append")
    assert read_avro(spark, target).count() == 2 * len(ROWS)
    write(rows, "parquet", target + "-p", mode="overwrite")
    write(rows, "parquet", target + "-p", mode="overwrite")
    assert read(spark, "parquet", target + "-p").count() == len(ROWS)


def test_csv_round_trip_with_inferred_types(spark, rows):
    target = scratch_path(spark, "round-csv")
    as_text = rows.withColumn("at", iso_timestamp("at"))
    write(as_text.coalesce(2), "csv", target, mode="overwrite")
    back = read_csv(spark, target)
    assert [f.dataType.simpleString() for f in back.schema.fields] == [
        "bigint", "string", "double", "timestamp",
    ]
    got = {r.id: r for r in back.collect()}
    for rid, text, amount, at in ROWS:
        r = got[rid]
        # Empty text and NULL both come back as NULL from CSV.
        assert r.text == (text or None)
        assert r.amount == amount and r.at == at


def test_json_infers_alphabetical_columns(spark, rows):
    target = scratch_path(spark, "infer-json")
    write(rows.select("text", "id", "amount"), "json", target, mode="overwrite")
    back = read_json(spark, target)
    assert back.columns == ["amount", "id", "text"]
    assert back.where("id = 5").first().text is None


def test_iso_text_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 6),)], "at timestamp")
    assert df.select(iso_timestamp("at")).first()[0].endswith("Z")


TEXT = st.text(
    alphabet=st.sampled_from(list('ab ,"\n\t\'é😀\u05d0\u0301')), min_size=1, max_size=12
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(TEXT, min_size=1, max_size=8))
def test_csv_text_round_trip(spark, values):
    # Generated text: quotes, commas, line breaks, tabs, surrounding spaces.
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v string")
    target = scratch_path(spark, "text-csv")
    write(df, "csv", target, mode="overwrite")
    back = {r.id: r.v for r in read_csv(spark, target).collect()}
    assert back == dict(enumerate(values))


def test_types_of_many_csv_files_are_those_that_spark_infers(spark, tmp_path, monkeypatch):
    # Made-up values, odd ones included; the columns settle on their types in different files.
    rows = ['1,2024-01-02T03:04:05.000006Z,1,"a, ""b""\nc",,2024-01-01,true', '2,,2.5, x ,,,', '3000000000,2024-01-02T03:04:05.000006Z,,"",,2024-01-02,false', '4,,1e3,7,,,x']
    for i, row in enumerate(rows):
        (tmp_path / f"f{i}.csv").write_text(f"id,at,pay,note,none,day,a.b\n{row}\n")
    (tmp_path / "f9.csv").write_text("id,at,pay,note,none,day,a.b\n")
    paths = sorted(str(p) for p in tmp_path.glob("*.csv"))
    direct = formats.read_csv(spark, paths)
    monkeypatch.setattr(formats, "FILES_INFERRED_DIRECTLY", 2)
    monkeypatch.setattr(formats, "scratch_path", lambda _, name: str(tmp_path / name))
    many = formats.read_csv(spark, paths)
    assert many.schema == direct.schema and [f.dataType.typeName() for f in many.schema][:3] == ["long", "timestamp", "double"]
    assert sorted(map(str, many.collect())) == sorted(map(str, direct.collect()))
    values = spark.read.text(str(tmp_path / "csv-values"))
    assert len(values.inputFiles()) < len(paths)
