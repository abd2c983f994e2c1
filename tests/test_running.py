"""The running profile against SQL, and against itself when batches come in several runs."""

from __future__ import annotations

import pytest

from compare import assert_same, spark_rows
from tableaudit.plans import running
from tableaudit.sources import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_running_profile_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(running.running_profile_job(spark, data_dir), data_dir, running.RUNNING_PROFILE_SQL)


def test_several_runs_give_the_profile_of_one(spark, odd, tmp_path):
    rows, files = read_table(spark, odd, "registrations"), read_table(spark, odd, "landing_files").where("size_bytes > 0")
    state = str(tmp_path / "state")
    # Later batches come first, then all of them, then the same again.
    for part in (files.where("seq > 3"), files, files):
        running.add_batches(rows, part, state)
    # Keys of a made-up run that broke off before its counts were written.
    spark.createDataFrame([("landing/emea/csv", 1, 1, 1, "broken")], running.KEYS).write.mode("append").parquet(f"{state}/keys")
    assert sorted(spark_rows(running.running_profile(spark, state))) == sorted(spark_rows(running.running_profile_job(spark, odd)))
    assert spark.read.parquet(f"{state}/batches").count() == files.select("location", "seq").distinct().count()
