"""Properties over generated tables (values are made up by the generator)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableaudit.operators import Completeness, Compliance, Mean, Size, Uniqueness, run_analysis
from tableaudit.operators.nested import flatten

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-3, 3)),
        st.one_of(st.none(), st.sampled_from(["", "a", "A", " a", "b"])),
        st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)),
    ),
    max_size=30,
)

ANALYZERS = [
    Size(),
    Completeness("k"),
    Completeness("s"),
    Uniqueness(("k",)),
    Uniqueness(("k", "s")),
    Compliance("positive", "x > 0"),
    Mean("x"),
]

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def metrics(df):
    return {(r.name, r.instance): (r.success, r.value) for r in run_analysis(df, ANALYZERS).metrics().collect()}


def brute_uniqueness(rows, idx):
    kept = [tuple(r[i] for i in idx) for r in rows if any(r[i] is not None for i in idx)]
    if not kept:
        return None
    return sum(1 for v in kept if kept.count(v) == 1) / len(kept)


@SETTINGS
@given(rows=ROWS)
def test_ratios_bounded_partition_free_and_exact(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string, x double")
    one = metrics(df.coalesce(1))
    many = metrics(df.repartition(5))
    assert one.keys() == many.keys()
    for key in one:
        assert one[key][0] == many[key][0]
        assert abs(one[key][1] - many[key][1]) <= 1e-9 * max(1.0, abs(one[key][1]))
    for (name, _), (ok, v) in one.items():
        if name in ("Completeness", "Uniqueness", "Compliance"):
            assert 0.0 <= v <= 1.0
    for idx, inst in (((0,), "k"), ((0, 1), "k,s")):
        expected = brute_uniqueness(rows, idx)
        ok, v = one[("Uniqueness", inst)]
        assert ok == (expected is not None)
        if expected is not None:
            assert abs(v - expected) < 1e-12
    assert one[("Size", "*")] == (True, float(len(rows)))


@SETTINGS
@given(rows=ROWS)
def test_flatten_keeps_rows_and_leaves(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string, x double").select(
        "k", F.struct("s", F.struct("x").alias("inner")).alias("outer")
    )
    flat = flatten(df)
    assert flat.columns == ["k", "outer__s", "outer__inner__x"]
    got = sorted((tuple(r) for r in flat.collect()), key=repr)
    assert got == sorted(rows, key=repr)
