"""Jobs that load and split delivered rows: with quarantine, as a change feed, and as flat child tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators.column_profile import profile_columns
from tableaudit.operators.nested import flatten
from tableaudit.operators.relational import union_all
from tableaudit.plans.landing import row_fingerprint
from tableaudit.plans.quality import USER_COLUMNS
from tableaudit.sources import materialize, read_table, scratch_path


def broken_rules(columns=USER_COLUMNS, amount_column: str = "salary") -> F.Column:
    """The stock rules that a single row breaks, in the order of the stock suite."""
    rules = [F.when(F.col(amount_column) < 0, f"{amount_column} is non-negative")]
    rules += [F.when(F.col(c).isNull(), f"{c} is complete") for c in columns]
    return F.array_compact(F.array(*rules))


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(schema.names)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def load_rows(spark: SparkSession, rows: DataFrame, listing: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Append rows without a fault to ``table``, a folder per location, and the others with their faults to ``quarantine``.

    Each distinct row is stored once, however often it is delivered or the load
    repeated: both tables keep a fingerprint of every row, and only rows whose
    fingerprint is new are added.  Returns both tables together.
    """
    located = rows.distinct().join(listing.select("file_id", "location"), "file_id", "left").select(*rows.columns, "location")
    judged = located.withColumns({"reasons": broken_rules(), "fingerprint": row_fingerprint(rows.columns)})
    known = [_stored(spark, path, judged.schema).select("fingerprint") for path in (table, quarantine)]
    new = materialize(judged.join(known[0].union(known[1]), "fingerprint", "left_anti").select(judged.columns), "new-rows")
    # A location of any size becomes files of even size, a small one a single file.
    new.where("size(reasons) = 0").hint("rebalance", "location").write.mode("append").partitionBy("location").parquet(table)
    new.where("size(reasons) > 0").write.mode("append").parquet(quarantine)
    return _stored(spark, table, judged.schema).union(_stored(spark, quarantine, judged.schema)).drop("fingerprint")


def load_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct registrations, loaded or quarantined with every reason."""
    tables = [read_table(spark, data_dir, name) for name in ("registrations", "landing_files")]
    return load_rows(spark, *tables, scratch_path(spark, "registrations"), scratch_path(spark, "rejected-registrations"))


def version_changes(versions: DataFrame, rows: DataFrame, columns=USER_COLUMNS) -> DataFrame:
    """The rows that each version of a file adds and removes against the version before it.

    A row counts +1 for its own version and -1 for the next one of the same
    path; what doesn't cancel out has changed.  Only fingerprints are counted,
    and the few changed rows then fetch their content, so long texts that stay
    the same are never moved.
    """
    order = Window.partitionBy("path").orderBy("modified_at", "version_id")
    steps = versions.select("path", "version_id", F.lead("version_id").over(order).alias("next"))
    own = steps.select("version_id", F.col("version_id").alias("at"), "path", F.lit(1).alias("sign"))
    later = steps.where("next is not null").select("version_id", F.col("next").alias("at"), "path", F.lit(-1).alias("sign"))
    marked = rows.select("version_id", *columns, row_fingerprint(columns).alias("row"))
    counts = marked.groupBy("version_id", "row").count()
    signed = counts.join(own.union(later), "version_id").groupBy("at", "path", "row").agg(
        F.sum(F.col("sign") * F.col("count")).alias("change"),
        F.max("version_id").alias("_one"),
        F.min("version_id").alias("_other"),
    )
    changed = signed.where("change <> 0").select(
        # The content stands in the version itself, or in the one before it if none of it is left.
        F.when(F.col("_one") == F.col("at"), F.col("_one")).otherwise(F.col("_other")).alias("version_id"),
        "row", "at", "path", F.when(F.col("change") > 0, "added").otherwise("removed").alias("change"), F.abs("change").alias("copies"),
    )
    content = marked.join(changed, ["version_id", "row"]).dropDuplicates(["at", "row"])
    return content.select(F.col("at").alias("version_id"), "path", "change", "copies", *columns)


def redelivery_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries of files as a feed of added and removed rows."""
    return version_changes(read_table(spark, data_dir, "file_versions"), read_table(spark, data_dir, "version_rows"))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the reviews, with the checks that its values support."""
    return profile_columns(read_table(spark, data_dir, "reviews"))


def unnest(df: DataFrame, name: str) -> dict[str, DataFrame]:
    """``df`` as flat tables, stored: one for its rows, and one for each list or map, a row per element.

    The first, under ``name``, has structs flattened and no lists.  Every row
    gets a ``row_key`` that its elements carry; equal rows get different ones.
    Elements of lists have their ``position`` from 0, those of maps a ``key``.
    NULL and empty lists give no elements, NULL elements are kept.
    """
    # Keys are numbered by place in the input, so they are stored before anything refers to them.
    keyed = materialize(flatten(df).withColumn("row_key", F.monotonically_increasing_id()), f"{name}-keyed")
    nested = [f for f in keyed.schema if isinstance(f.dataType, (T.ArrayType, T.MapType))]
    tables = {name: keyed.drop(*(f.name for f in nested))}
    for field in nested:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.MapType):
            tables[field.name] = keyed.select("row_key", F.explode(column).alias("key", "value"))
            continue
        elements = keyed.select("row_key", F.posexplode(column).alias("position", "value"))
        struct = isinstance(field.dataType.elementType, T.StructType)
        tables[field.name] = elements.select("row_key", "position", "value.*") if struct else elements
    return {part: materialize(table, f"{name}-{part}") for part, table in tables.items()}


def unnest_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags, scores and attributes of all profile versions, a row each."""
    tables = unnest(read_table(spark, data_dir, "user_profiles"), "profiles")
    none = lambda kind: F.lit(None).cast(kind)
    parts = {
        "tags": (F.col("position"), none("string"), F.col("value"), none("double")),
        "scores": (F.col("position"), F.col("name"), none("string"), F.col("value")),
        "attributes": (none("int"), F.col("key"), F.col("value"), none("double")),
    }
    owners = tables["profiles"].select("row_key", "user_id", "updated_at")
    rows = [
        tables[part].select("row_key", F.lit(part).alias("part"), *(c.alias(n) for c, n in zip(columns, ("position", "name", "text", "number"))))
        for part, columns in parts.items()
    ]
    return union_all(rows).join(owners, "row_key").select("user_id", "updated_at", "part", "position", "name", "text", "number")


# ------------------------------------------------------- reference SQL

LOADED_REGISTRATIONS_SQL = f"""
SELECT r.*, f.location, list_filter([
  CASE WHEN salary < 0 THEN 'salary is non-negative' END,
  {", ".join(f"CASE WHEN {c} IS NULL THEN '{c} is complete' END" for c in USER_COLUMNS)}
], lambda reason: reason IS NOT NULL) AS reasons
FROM (SELECT DISTINCT * FROM registrations) r LEFT JOIN landing_files f USING (file_id)
"""

VERSION_CHANGES_SQL = f"""
WITH steps AS (
  SELECT version_id, path, LEAD(version_id) OVER (PARTITION BY path ORDER BY modified_at, version_id) AS next FROM file_versions
), signed AS (
  SELECT s.version_id, path, 1 AS n, {", ".join(USER_COLUMNS)} FROM steps s JOIN version_rows r ON r.version_id = s.version_id
  UNION ALL
  SELECT next, path, -1, {", ".join(USER_COLUMNS)} FROM steps s JOIN version_rows r ON r.version_id = s.version_id WHERE next IS NOT NULL
)
SELECT version_id, path, CASE WHEN SUM(n) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(ABS(SUM(n)) AS BIGINT) AS copies, {", ".join(USER_COLUMNS)}
FROM signed GROUP BY ALL HAVING SUM(n) <> 0
"""

PROFILE_ELEMENTS_SQL = """
SELECT user_id, updated_at, 'tags' AS part, CAST(i - 1 AS INT) AS position, NULL AS name, tags[i] AS text, CAST(NULL AS DOUBLE) AS number
FROM user_profiles, UNNEST(range(1, len(tags) + 1)) AS t(i)
UNION ALL
SELECT user_id, updated_at, 'scores', CAST(i - 1 AS INT), scores[i].name, NULL, scores[i].value
FROM user_profiles, UNNEST(range(1, len(scores) + 1)) AS t(i)
UNION ALL
SELECT user_id, updated_at, 'attributes', NULL, e.key, e.value, NULL
FROM (SELECT user_id, updated_at, UNNEST(map_entries(attributes)) AS e FROM user_profiles)
"""
