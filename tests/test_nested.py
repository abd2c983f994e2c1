"""Flattening, map expansion and name records on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions import names
from tableaudit.operators.nested import (
    expand_map,
    flatten,
    leaf_paths,
    map_keys,
    parse_path,
    select_paths,
)
from tableaudit.operators.relational import latest_per_key, union_all

NESTED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField(
            "a",
            T.StructType(
                [
                    T.StructField("b", T.StringType()),
                    T.StructField(
                        "c",
                        T.StructType(
                            [
                                T.StructField("d.e", T.StringType()),
                                T.StructField("f", T.ArrayType(T.StringType())),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("m", T.MapType(T.StringType(), T.StringType())),
    ]
)

ROWS = [
    (1, ("x", ("y", ["p"])), {"a": "1", "A": "2", "10": "t"}),
    (2, None, None),
    (3, ("z", None), {}),
    (4, (None, (None, [])), {"2": None, "0": "z", "1": "o", "11": "e"}),
]


@pytest.fixture(scope="module")
def nested(spark):
    return spark.createDataFrame(ROWS, NESTED)


def test_flatten_names_order_and_nulls(nested):
    flat = flatten(nested)
    assert flat.columns == ["id", "a__b", "a__c__d_e", "a__c__f", "m"]
    rows = {r.id: r for r in flat.collect()}
    assert rows[1].a__c__d_e == "y" and rows[1].a__c__f == ["p"]
    assert rows[2].a__b is None and rows[2].a__c__d_e is None
    assert rows[3].a__b == "z" and rows[3].a__c__f is None
    assert flat.count() == nested.count()


def test_flatten_name_clash_raises(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b: int>, a__b int")
    with pytest.raises(ValueError):
        flatten(df)


def test_leaf_paths_and_projection(nested):
    paths = leaf_paths(nested.schema)
    assert paths == ["id", "a.b", "a.c.`d.e`", "a.c.f", "m"]
    assert parse_path("a.c.`d.e`") == ("a", "c", "d.e")
    picked = select_paths(nested, ["a.c.`d.e`", "id"])
    assert picked.columns == ["a__c__d_e", "id"]


def test_map_keys_and_expansion(nested):
    keys = sorted(r.key for r in map_keys(nested, "m").collect())
    assert keys == sorted(["a", "A", "10", "2", "0", "1", "11"])
    wide = expand_map(nested, "m")
    assert wide.columns[-7:] == [
        "m__0", "m__1", "m__10", "m__11", "m__2", "m__A", "m__a",
    ]
    rows = {r.id: r for r in wide.collect()}
    assert rows[1]["m__a"] == "1" and rows[1]["m__A"] == "2"
    assert rows[4]["m__2"] is None and rows[4]["m__0"] == "z"
    assert rows[2]["m__a"] is None


def test_expand_rejects_too_many_keys(nested):
    with pytest.raises(ValueError):
        expand_map(nested, "m", max_keys=3)


def test_name_record(spark):
    # Made-up names; one holds a character outside the Basic Multilingual Plane.
    df = spark.createDataFrame(
        [("Ann", "Li"), (None, ""), ("Cy", None), (None, None), ("Ed", "A😀b c")],
        "first string, last string",
    )
    rows = df.select(names.name_struct("first", "last").alias("n")).collect()
    li, empty, no_last, nothing, wide = (r.n for r in rows)
    assert li.full == "Ann Li" and li.last_letters == {"0": "L", "1": "i"}
    assert li.components == ["Ann Li", "Ann", "Li"] and li.name.full == "Ann Li"
    assert empty.full == "" and empty.last_letters == {}
    assert no_last.full == "Cy" and no_last.last_letters is None
    assert nothing.full is None and nothing.components == [None, None, None]
    assert wide.last_letters == {"0": "A", "1": "😀", "2": "b", "3": " ", "4": "c"}


def test_latest_per_key_keeps_ties(spark):
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, 1, "d"), (2, None, "e")],
        "k int, t int, v string",
    )
    got = sorted(r.v for r in latest_per_key(df, ["k"], "t").collect())
    assert got == ["a", "b", "d"]


def test_union_all_by_position_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y")], "n int, w string")
    out = union_all([a, b])
    assert out.columns == ["k", "v"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_window_group_limit_before_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"))
    plan = latest_per_key(df, ["k"], "t")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_enrichment_appends_again_on_rerun(spark, tmp_path):
    from tableaudit.plans.profiles import enrich_with_names
    from tableaudit.sources.formats import write

    # Made-up users written as two Avro files.
    users = spark.createDataFrame(
        [(1, "Ann", "Li"), (2, None, "")], "id long, first_name string, last_name string"
    )
    source = str(tmp_path / "users")
    write(users.repartition(2), "avro", source, mode="overwrite")
    target = str(tmp_path / "nested")
    first = enrich_with_names(spark, source, target).count()
    second = enrich_with_names(spark, source, target)
    assert first == 2 and second.count() == 4
    names = {r.id: r.name for r in second.collect()}
    assert names[2].full == "" and names[2].last_letters == {}
    assert names[1].components == ["Ann Li", "Ann", "Li"]


def test_nest_write_flatten_expand_round_trip(spark, tmp_path):
    from tableaudit.operators.nested import flatten_and_expand
    from tableaudit.sources.formats import read_avro, write

    # Made-up people; the 12-letter last name yields keys 0 to 11.
    people = spark.createDataFrame(
        [(1, "Ann", "Li"), (3, None, ""), (4, "Cy", None), (5, "Di", "Featherstone")],
        "id int, first_name string, last_name string",
    )
    nested = people.withColumn("name", names.name_struct("first_name", "last_name"))
    target = str(tmp_path / "nested")
    write(nested, "avro", target, mode="append")
    wide = flatten_and_expand(read_avro(spark, target), "name__last_letters")
    keys = [c for c in wide.columns if c.startswith("name__last_letters__")]
    assert keys == [f"name__last_letters__{k}" for k in sorted(str(i) for i in range(12))]
    assert keys[:5] == [
        "name__last_letters__0", "name__last_letters__1", "name__last_letters__10",
        "name__last_letters__11", "name__last_letters__2",
    ]
    assert wide.columns[:12] == [
        "id", "first_name", "last_name", "name__full", "name__first", "name__last",
        "name__last_letters", "name__components", "name__name__full",
        "name__name__first", "name__name__last", "name__last_letters__0",
    ]
    rows = {r.id: r for r in wide.collect()}
    assert rows[5]["name__last_letters__11"] == "e"
    assert rows[3]["name__last_letters"] == {} and rows[4]["name__last_letters"] is None
    assert rows[1]["name__last_letters__1"] == "i" and rows[1]["name__last_letters__2"] is None


def test_flatten_with_paths_and_analyze(spark, nested):
    from tableaudit.operators import Completeness, analyze

    picked = flatten(nested, paths=["a.b", "a.c.`d.e`"])
    assert picked.columns == ["a__b", "a__c__d_e"]
    rows = analyze(picked, [Completeness("a__b")]).collect()
    assert [(r.instance, r.value) for r in rows] == [("a__b", 0.5)]


def test_every_key_gets_a_column(spark):
    df = spark.range(1001).select(F.create_map(F.concat(F.lit("k"), F.col("id")), F.lit("v")).alias("m"))
    assert len(expand_map(df, "m").columns) == 1002
