"""Analyzers and checks on small tables built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators import (
    ERROR,
    ApproxCountDistinct,
    Check,
    Completeness,
    Compliance,
    Correlation,
    Mean,
    NonNegative,
    Size,
    Uniqueness,
    profile,
    run_analysis,
    verify,
)

PEOPLE_SCHEMA = "id int, first_name string, last_name string, salary double"
PEOPLE = [
    (1, "Ann", "Li", 10.0),
    (2, "Bo", "Li", -5.0),
    (3, None, "", None),
    (4, "Cy", None, 0.0),
    (5, "Di", "Featherstone", 20.0),
]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)


def metric_map(df):
    return {(r.entity, r.name, r.instance): (r.success, r.value) for r in df.collect()}


def test_people_metrics(people):
    analyzers = [
        Size(),
        Completeness("first_name"),
        Completeness("last_name"),
        Completeness("salary"),
        NonNegative("salary"),
        Compliance("high pay", "salary >= 10"),
        Uniqueness(("last_name",)),
        ApproxCountDistinct("last_name"),
        Mean("salary"),
        Correlation("id", "salary"),
    ]
    got = metric_map(run_analysis(people, analyzers).metrics())
    assert got[("Dataset", "Size", "*")] == (True, 5.0)
    for c in ("first_name", "last_name", "salary"):
        assert got[("Column", "Completeness", c)] == (True, 0.8)
    assert got[("Column", "Compliance", "salary is non-negative")] == (True, 0.8)
    assert got[("Column", "Compliance", "high pay")] == (True, 0.4)
    assert got[("Column", "Uniqueness", "last_name")] == (True, 0.5)
    assert got[("Column", "ApproxCountDistinct", "last_name")] == (True, 3.0)
    assert got[("Column", "Mean", "salary")] == (True, 6.25)
    ok, corr = got[("Multicolumn", "Correlation", "id,salary")]
    assert ok and math.isclose(corr, 0.411693, abs_tol=1e-6)


def test_metrics_in_declared_order(people):
    analyzers = [Mean("salary"), Size(), Completeness("id")]
    names = [r.name for r in run_analysis(people, analyzers).metrics().collect()]
    assert names == ["Mean", "Size", "Completeness"]


def test_failures_do_not_stop_others(spark):
    # Made-up rows: a constant column, text in a number column, a NaN.
    df = spark.createDataFrame(
        [(1.0, 2.0, "x", float("nan")), (1.0, 3.0, "7", 1.0), (1.0, None, None, None)],
        "c double, d double, t string, n double",
    )
    got = metric_map(
        run_analysis(
            df,
            [
                Correlation("c", "d"),
                Mean("t"),
                Completeness("missing"),
                Completeness("n"),
                NonNegative("t"),
                Size(),
            ],
        ).metrics()
    )
    assert got[("Multicolumn", "Correlation", "c,d")] == (False, 0.0)
    assert got[("Column", "Mean", "t")] == (False, 0.0)
    assert got[("Column", "Completeness", "missing")] == (False, 0.0)
    assert got[("Column", "Completeness", "n")] == (True, 2 / 3)
    # "x" does not parse as a number and counts as a violation; NULL passes.
    assert got[("Column", "Compliance", "t is non-negative")] == (True, 2 / 3)
    assert got[("Dataset", "Size", "*")] == (True, 3.0)


def test_empty_table(spark):
    df = spark.createDataFrame([], PEOPLE_SCHEMA)
    got = metric_map(run_analysis(df, [Size(), Completeness("id"), Mean("salary")]).metrics())
    assert got[("Dataset", "Size", "*")] == (True, 0.0)
    assert got[("Column", "Completeness", "id")] == (False, 0.0)
    assert got[("Column", "Mean", "salary")] == (False, 0.0)


def test_all_null_column(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, x string")
    got = metric_map(run_analysis(df, [Completeness("x"), Uniqueness(("x",))]).metrics())
    assert got[("Column", "Completeness", "x")] == (True, 0.0)
    assert got[("Column", "Uniqueness", "x")] == (False, 0.0)


def test_multicolumn_uniqueness_null_equals_null(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("b", None), (None, None), ("c", "x")],
        "f string, l string",
    )
    got = metric_map(run_analysis(df, [Uniqueness(("f", "l"))]).metrics())
    # (a, NULL) twice, (b, NULL) once, (c, x) once; the all-NULL row is left out.
    assert got[("Multicolumn", "Uniqueness", "f,l")] == (True, 0.5)


def movies_like(spark):
    """Ids 0..3200; titles pair up below 48, id 3200 has no title."""
    rows = spark.range(0, 3201).select(
        F.when(F.col("id") == 3200, F.lit(None))
        .when(F.col("id") < 48, (F.floor(F.col("id") / 2) * 2).cast("string"))
        .otherwise(F.col("id").cast("string"))
        .alias("Title"),
        F.when(F.col("id") % 5 == 0, F.col("id")).alias("US_DVD_Sales"),
    )
    return rows


def test_recorded_movie_results(spark):
    checks = [
        Check(ERROR, "Sanity").has_size(lambda v: v > 0).is_non_negative("US_DVD_Sales"),
        Check(ERROR, "Uniqueness").is_unique("Title").is_unique("US_DVD_Sales"),
    ]
    result = verify(movies_like(spark), checks)
    rows = result.check_results().collect()
    by_constraint = {r["constraint"]: r for r in rows}
    assert by_constraint["Size"]["check_status"] == "Success"
    assert by_constraint["Compliance US_DVD_Sales is non-negative"]["constraint_status"] == "Success"
    title = by_constraint["Uniqueness Title"]
    assert title["check_status"] == "Error"
    assert title["constraint_message"] == (
        "Value: 0.985 does not meet the constraint requirement!"
    )
    assert by_constraint["Uniqueness US_DVD_Sales"]["constraint_status"] == "Success"
    names = [r.constraint_name for r in result.validations().collect()]
    assert names == [
        "SizeConstraint(Size(None))",
        "ComplianceConstraint(Compliance(US_DVD_Sales is non-negative,"
        "COALESCE(US_DVD_Sales, 0.0) >= 0,None))",
        "UniquenessConstraint(Uniqueness(List(Title),None))",
        "UniquenessConstraint(Uniqueness(List(US_DVD_Sales),None))",
    ]


def test_failed_metric_message_and_status(people):
    checks = [
        Check(ERROR, "Tiers").is_complete("loyalty_tier"),
        Check("Warning", "Pay").is_non_negative("salary"),
    ]
    result = verify(people, checks)
    rows = {r.check_name: r for r in result.report().collect()}
    assert rows["Tiers"].constraint_success is False
    assert rows["Tiers"].metric_success is False
    assert "loyalty_tier" in rows["Tiers"].constraint_message
    assert rows["Pay"].constraint_message == (
        "Value: 0.8 does not meet the constraint requirement!"
    )
    assert result.verification_status().first().status == "Error"
    statuses = {r.check_name: r.status for r in result.check_statuses().collect()}
    assert statuses == {"Tiers": "Error", "Pay": "Warning"}


def test_grouped_analysis_matches_per_group(spark, people):
    df = people.withColumn("g", F.when(F.col("id") <= 2, "a").otherwise(F.lit(None)))
    result = run_analysis(df, [Size(), Uniqueness(("last_name",))], keys=["g"])
    got = {r.g: (r._v0, r._v1) for r in result.frame.collect()}
    assert got["a"] == (2.0, 0.0)
    assert got[None] == (3.0, 1.0)


def test_ratios_ignore_partitioning(spark, people):
    analyzers = [Completeness("last_name"), Uniqueness(("last_name",)), Mean("salary")]
    one = metric_map(run_analysis(people.coalesce(1), analyzers).metrics())
    many = metric_map(run_analysis(people.repartition(7), analyzers).metrics())
    assert one == many
    assert all(0.0 <= v <= 1.0 for (e, n, i), (ok, v) in one.items() if n != "Mean")


def test_profile_is_one_scan(spark, tmp_path):
    path = str(tmp_path / "people")
    spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA).write.parquet(path)
    plan = profile(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_schema_types(people):
    df = run_analysis(people, [Size()]).metrics()
    assert df.schema == T.StructType(
        [
            T.StructField("entity", T.StringType(), False),
            T.StructField("name", T.StringType(), False),
            T.StructField("instance", T.StringType(), False),
            T.StructField("success", T.BooleanType(), False),
            T.StructField("value", T.DoubleType(), False),
        ]
    ) or [f.dataType for f in df.schema.fields] == [
        T.StringType(), T.StringType(), T.StringType(), T.BooleanType(), T.DoubleType()
    ]


def test_rollup_of_sketches_and_counts(spark):
    from tableaudit.operators import run_rollup

    # Made-up rows in files of two batches; file 3 has no rows.
    rows = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "b"), (2, None), (4, "c")], "file_id int, v string"
    )
    files = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, "z")], "file_id int, batch string")
    analyzers = [Size(), Completeness("v"), ApproxCountDistinct("v")]
    result = run_rollup(
        rows,
        analyzers,
        inner_keys=["file_id"],
        attach=lambda per_file: files.join(per_file, "file_id", "left"),
        keys=["batch"],
    )
    got = {r.batch: (r._v0, r._v1, r._v2) for r in result.frame.collect()}
    assert got["x"] == (4.0, 0.75, 2.0)
    assert got["y"][:2] == (0.0, None)
    assert got["z"] == (1.0, 1.0, 1.0)


def test_bad_rule_and_shared_metric(people):
    checks = [
        Check(ERROR, "Rules").satisfies("no_such_column > 0", "ghost rule"),
        Check(ERROR, "Names")
        .is_complete("first_name")
        .has_completeness("first_name", "{v} >= 0.5"),
    ]
    result = verify(people, checks)
    assert result.result.analyzers.count(Completeness("first_name")) == 1
    rows = result.report().collect()
    ghost = [r for r in rows if r.check_name == "Rules"][0]
    assert ghost.metric_success is False and ghost.constraint_success is False
    assert ghost.constraint_message.startswith("Can't execute the assertion")
    names = [r for r in rows if r.check_name == "Names"]
    assert [r.constraint_success for r in names] == [False, True]
    assert all(r.check_success is False for r in names)


def test_awkward_names(spark):
    # Made-up column and check names holding quotes, dots, spaces, backticks.
    df = spark.createDataFrame([(1, "x"), (2, None)], "`a b.c``d` int, `o'k` string")
    checks = [Check(ERROR, "Bob's \\ check").is_complete("a b.c`d").is_complete("o'k")]
    rows = verify(df, checks).report().collect()
    assert [(r.check_name, r.metric_instance, r.metric_value) for r in rows] == [
        ("Bob's \\ check", "a b.c`d", 1.0),
        ("Bob's \\ check", "o'k", 0.5),
    ]
    assert run_analysis(df, [Uniqueness(("a b.c`d", "o'k"))]).metrics().first().value == 1.0
