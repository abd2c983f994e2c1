"""Loading, change feeds, column profiles and child tables, on given tables and rows made up here."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, norm
from tableaudit.operators.checks import verify
from tableaudit.operators.column_profile import checks_from, profile_columns
from tableaudit.plans import loading
from tableaudit.plans.quality import USER_COLUMNS
from tableaudit.sources import read_table

CASES = [
    (loading.load_registrations_job, loading.LOADED_REGISTRATIONS_SQL),
    (loading.redelivery_changes_job, loading.VERSION_CHANGES_SQL),
    (loading.unnest_profiles_job, loading.PROFILE_ELEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_jobs_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_loading_again_adds_only_new_rows(spark, sf001, tmp_path):
    rows, listing = (read_table(spark, sf001, name) for name in ("registrations", "landing_files"))
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "rejected")
    half = rows.where("id % 2 = 0")
    first = loading.load_rows(spark, half, listing, table, quarantine).count()
    assert first == half.distinct().count() == loading.load_rows(spark, half, listing, table, quarantine).count()
    assert loading.load_rows(spark, rows, listing, table, quarantine).count() == rows.distinct().count()
    loaded = spark.read.parquet(table)
    assert loaded.where("salary < 0 or size(reasons) > 0").isEmpty() and loaded.select("location").distinct().count() > 1
    assert spark.read.parquet(quarantine).where("size(reasons) = 0").isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_applying_all_changes_gives_the_last_version(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    state = Counter()
    for row in loading.redelivery_changes_job(spark, data_dir).collect():
        state[row.path, *map(norm, row[4:])] += row.copies if row.change == "added" else -row.copies
    newest = duck(data_dir).sql(
        f"""
        SELECT path, {", ".join(f"r.{c}" for c in USER_COLUMNS)} FROM version_rows r JOIN (
          SELECT * FROM file_versions QUALIFY ROW_NUMBER() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) = 1
        ) USING (version_id)
        """
    ).fetchall()
    assert +state == Counter(tuple(map(norm, row)) for row in newest) and min(state.values()) >= 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_suggested_checks_succeed_and_values_are_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reviews = read_table(spark, data_dir, "reviews")
    profile = loading.column_profile_job(spark, data_dir)
    checks = checks_from(profile)
    assert checks and verify(reviews, checks).verification_status().first()["status"] == "Success"
    con = duck(data_dir)
    for row in profile.collect():
        c = row.column_name
        share, distinct = con.sql(f"SELECT COUNT({c}) / COUNT(*), COUNT(DISTINCT {c}) FROM reviews").fetchall()[0]
        assert row.completeness == pytest.approx(share) and abs(row.distinct_values - distinct) <= 0.1 * distinct
        if reviews.schema[c].dataType.typeName() == "string":
            values = sorted(v for v, in con.sql(f"SELECT DISTINCT {c} FROM reviews WHERE {c} IS NOT NULL").fetchall()) if distinct <= 20 else None
            assert row.allowed_values == values and row.minimum is None
        elif row.minimum is not None:
            assert (row.minimum, row.maximum) == con.sql(f"SELECT CAST(MIN({c}) AS DOUBLE), CAST(MAX({c}) AS DOUBLE) FROM reviews").fetchall()[0]


def test_odd_columns_are_profiled(spark):
    rows = [(None, "", -1.5, [1]), (None, "it's", 2.0, None), (None, None, None, [1])]
    df = spark.createDataFrame(rows, "nothing string, `a.b` string, number double, list array<int>")
    found = {r.column_name: r for r in profile_columns(df).collect()}
    assert found["nothing"].allowed_values == [] and found["nothing"].suggested_checks == []
    assert found["a.b"].allowed_values == ["", "it's"] and found["a.b"].suggested_checks == ["allowed values"]
    assert (found["number"].minimum, found["number"].mean, found["number"].suggested_checks) == (-1.5, 0.25, [])
    assert found["list"].distinct_values == 1
    assert all(r.completeness is None and r.suggested_checks == [] for r in profile_columns(df.limit(0)).collect())


def test_equal_rows_keep_their_own_elements(spark):
    df = spark.createDataFrame([(1, ["a", None], {"k": None}), (1, ["a", None], None), (2, [], {})], "id int, tags array<string>, attributes map<string,string>")
    tables = loading.unnest(df, "things")
    assert tables["things"].columns == ["id", "row_key"] and tables["things"].select("row_key").distinct().count() == 3
    owned = tables["tags"].join(tables["things"], "row_key").groupBy("row_key").agg(F.sort_array(F.collect_list("position")).alias("p")).collect()
    assert [r.p for r in owned] == [[0, 1], [0, 1]]
    assert [(r.key, r.value) for r in tables["attributes"].collect()] == [("k", None)]
