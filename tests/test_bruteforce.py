"""Queries without exact reference SQL, checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from compare import canon, duck
from tableaudit.plans import landing as L
from tableaudit.plans import profiles as P
from tableaudit.plans import basics as B
from tableaudit.plans import quality as Q


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_counts_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    exact = con.sql("SELECT COUNT(DISTINCT customer_id) FROM reviews").fetchall()[0][0]
    got = Q.metric_approx_distinct(spark, data_dir).first()
    assert got.success and abs(got.value - exact) <= 0.1 * exact

    per_product = dict(
        con.sql(
            "SELECT product_id, COUNT(DISTINCT customer_id) FROM reviews GROUP BY product_id"
        ).fetchall()
    )
    rows = dict(
        con.sql("SELECT product_id, COUNT(*) FROM reviews GROUP BY product_id").fetchall()
    )
    result = Q.approx_distinct_customers_by_product(spark, data_dir).collect()
    assert len(result) == len(per_product)
    for r in result:
        assert r.reviews == rows[r.product_id]
        assert abs(r.customers - per_product[r.product_id]) <= 0.1 * per_product[r.product_id]

    review_metrics = {(m.name, m.instance): m for m in Q.review_analysis_job(spark, data_dir).collect()}
    ids = con.sql("SELECT COUNT(DISTINCT review_id) FROM reviews").fetchall()[0][0]
    assert abs(review_metrics[("ApproxCountDistinct", "review_id")].value - ids) <= 0.1 * ids
    exact_corr = con.sql("SELECT CORR(total_votes, star_rating) FROM reviews").fetchall()[0][0]
    assert review_metrics[("Correlation", "total_votes,star_rating")].value == pytest.approx(
        exact_corr, rel=1e-9
    )


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flatten_and_expand_by_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    keys = sorted(
        r[0] for r in con.sql(
            "SELECT DISTINCT unnest(map_keys(attributes)) FROM user_profiles"
        ).fetchall()
    )
    expand = ", ".join(
        f"map_extract_value(attributes, '{k}') AS \"attributes__{k}\"" for k in keys
    )
    sql = P.FLAT_PROFILES_SQL.replace(" FROM user_profiles", f", {expand} FROM user_profiles")
    rel = con.sql(sql)
    df = P.flatten_and_expand_job(spark, data_dir)
    assert df.columns == rel.columns
    expected = Counter(canon(dict(zip(rel.columns, r))) for r in rel.fetchall())
    got = Counter(canon(r.asDict(recursive=True)) for r in df.collect())
    assert got == expected


def test_run_times_are_single_and_current(spark, sf001):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamped = B.stamp_run(spark, sf001).collect()
    planned = L.checkpoint_advance(spark, sf001).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for rows in (stamped, planned):
        times = {r.run_timestamp for r in rows}
        assert len(times) == 1
        (t,) = times
        assert start - dt.timedelta(seconds=1) <= t <= end


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_checkpoint_advance_by_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    expected = con.sql(
        """
        WITH ranked AS (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY location
                   ORDER BY run_timestamp DESC, new_checkpoint DESC) AS rn
          FROM audit_ledger)
        SELECT location, datatype, validation_type, new_checkpoint, new_checkpoint + 1
        FROM ranked WHERE rn = 1
        UNION ALL
        SELECT DISTINCT location, string_split(location, '/')[-1], 'default', 0, 1
        FROM landing_files WHERE location NOT IN (SELECT location FROM audit_ledger)
        """
    ).fetchall()
    got = [
        (r.location, r.datatype, r.validation_type, r.checkpoint, r.new_checkpoint)
        for r in L.checkpoint_advance(spark, data_dir).collect()
    ]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_record_by_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    columns = Q.USER_COLUMNS
    per_column = "\nUNION ALL\n".join(
        f"SELECT location, seq, 'Completeness' AS name, '{c}' AS instance, "
        f"COUNT(r.{c}) AS k, COUNT(r.file_id) AS n FROM files f "
        f"LEFT JOIN registrations r ON r.file_id = f.file_id GROUP BY location, seq"
        for c in columns
    )
    expected = con.sql(
        f"""
        WITH files AS (SELECT * FROM landing_files WHERE size_bytes > 0),
        counts AS (
          SELECT location, seq, 'Size' AS name, '*' AS instance,
                 COUNT(r.file_id) AS k, 1 AS n
          FROM files f LEFT JOIN registrations r ON r.file_id = f.file_id
          GROUP BY location, seq
          UNION ALL
          {per_column}
        )
        SELECT location, seq, name, instance,
               CASE WHEN name = 'Size' THEN TRUE ELSE n > 0 END AS success,
               CASE WHEN name = 'Size' THEN CAST(k AS DOUBLE)
                    WHEN n > 0 THEN k / n ELSE 0 END AS value
        FROM counts
        """
    ).fetchall()
    rows = L.audit_record(spark, data_dir).collect()
    got = [
        (r.location, r.new_checkpoint, m.name, m.instance, m.success, m.value)
        for r in rows
        for m in r.metrics
    ]
    assert Counter(canon(g) for g in got) == Counter(canon(e) for e in expected)
    for r in rows:
        assert r.checkpoint == r.new_checkpoint - 1 and r.input_num == len(r.input_files)
        assert [v.check_name for v in r.validation][:2] == ["Size nonzero", "Salary positive"]
        assert len(r.validation) == 2 + len(columns)
