"""Suites chosen by batch, on given tables and rows made up here; and tables whose columns differ only in case."""

from __future__ import annotations

import pytest

from compare import assert_same
from tableaudit.operators.checks import ERROR, Check
from tableaudit.plans import profiles, suites


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batches_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(suites.audit_by_validation_type(spark, data_dir), data_dir, suites.BATCH_SUITES_SQL)


def test_types_without_a_suite_are_reported(spark):
    rows = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7), (3, 9)], "file_id int, id int")
    files = spark.createDataFrame([(1, "a", 1, "keys"), (2, "b", 1, "keys"), (3, "c", 1, "other"), (4, "d", 1, None), (5, "e", 1, "keys")], "file_id int, location string, seq int, validation_type string")
    report, unknown = suites.verify_batches(rows, files, {"keys": [Check(ERROR, "Keys").is_unique("id")]})
    assert sorted((r.location, r.metric_value, r.check_success) for r in report.collect()) == [("a", 1 / 3, False), ("b", 1.0, True), ("e", 0.0, False)]
    assert sorted(r.location for r in unknown.collect()) == ["c", "d"]


@pytest.mark.parametrize("job", [profiles.map_to_columns, profiles.flatten_and_expand_job])
def test_columns_that_differ_in_case_can_be_written(spark, sf001, tmp_path, job):
    table = job(spark, sf001)
    table.write.parquet(str(tmp_path / "out"))
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert profiles.case_sensitive(spark).read.parquet(str(tmp_path / "out")).columns == table.columns
