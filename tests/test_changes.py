"""Batches audited after each change, and batches compared with earlier ones."""

from __future__ import annotations

import random

import pytest

from compare import assert_same_nested, spark_rows
from tableaudit.plans import drift, reaudit
from tableaudit.sources import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", [(reaudit.reaudit_changed_job, reaudit.REAUDITED_BATCHES_SQL), (drift.value_drift_job, drift.VALUE_DRIFT_SQL)])
def test_jobs_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_nested(query(spark, data_dir), data_dir, sql)


def test_only_changed_batches_are_audited_again(spark, sf001, tmp_path):
    versions, rows = (read_table(spark, sf001, name) for name in ("file_versions", "version_rows"))
    ledger = str(tmp_path / "ledger")
    middle = versions.selectExpr("percentile(unix_micros(modified_at), 0.5)").first()[0]
    early = versions.where(f"unix_micros(modified_at) <= {middle}")
    first = reaudit.reaudit_changed(early, rows, ledger).count()
    later = reaudit.reaudit_changed(versions, rows, ledger)
    assert first and later.count() and later.where(f"unix_micros(run_timestamp) <= {middle}").isEmpty()
    assert reaudit.reaudit_changed(versions, rows, ledger).isEmpty()
    assert sorted(spark_rows(reaudit.audits(ledger, spark))) == sorted(spark_rows(reaudit.reaudit_changed_job(spark, sf001)))


def test_drift_over_many_batches(spark):
    """Many small batches with gaps, values that come and go, and batches without values."""
    draw = random.Random(5)
    rows = [
        (place, seq, draw.choice([None, "", "a", "A", "b", f"v{seq // 4}"]), draw.choice([None, -1.5, 0.0, 2.0, float(seq), float(draw.randrange(30))]))
        for place in ("x", "y") for seq in range(1, 70, 3) for _ in range(draw.randrange(1, 9))
    ]
    found = {tuple(r[:5]): r.distance for r in drift.value_drift(spark.createDataFrame(rows, "location string, seq int, word string, pay double"), ["word"], ["pay"]).collect()}
    expected = {}
    for place, seq in {r[:2] for r in rows}:
        for column, name in ((2, "word"), (3, "pay")):
            own = [r[column] for r in rows if r[:2] == (place, seq) and r[column] is not None]
            base = [r[column] for r in rows if r[0] == place and r[1] < seq and r[column] is not None]
            if own and base:
                share = (lambda side, v: side.count(v) / len(side)) if name == "word" else (lambda side, v: sum(x <= v for x in side) / len(side))
                expected[place, seq, name, len(own), len(base)] = max(abs(share(own, v) - share(base, v)) for v in {*own, *base})
    assert found == pytest.approx(expected)
