"""Jobs over nested user profiles and person names.

The profile table carries a struct with a nested struct (one field name holds
a dot), a string map with data-dependent keys, an array and an array of
structs.  Flattening is a single projection; expanding the map first finds
its distinct keys with one distributed ``distinct``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions import names
from tableaudit.operators.metrics import profile
from tableaudit.operators.nested import (
    expand_map,
    flatten,
    map_key_columns,
    map_keys,
    select_paths,
)
from tableaudit.operators.relational import latest_per_key as newest_rows, union_all
from tableaudit.sources import read_avro, scratch_path, write
from tableaudit.sources.tables import read_table

# Leaf paths projected by ``flatten_paths``; backticks quote a dotted name.
CHOSEN_PATHS = ("contact.email", "contact.address.city", "contact.address.`postal.code`")

# Attribute keys expanded by ``map_to_columns``, sorted as text.
CHOSEN_KEYS = ("0", "1", "10", "11", "2", "Tier", "tier")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` that tells ``tier`` from ``Tier``, so that tables with both can be written to files."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every struct leaf of the profiles as a top-level column."""
    return flatten(_profiles(spark, data_dir))


def flatten_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """A chosen list of leaf paths under flat names."""
    return select_paths(_profiles(spark, data_dir), CHOSEN_PATHS)


def map_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys of the attributes map over all profiles."""
    return map_keys(_profiles(spark, data_dir), "attributes")


def map_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attributes map expanded into one column per chosen key, in a case-sensitive session."""
    profiles = _profiles(case_sensitive(spark), data_dir)
    return profiles.select(
        "user_id", "updated_at", *map_key_columns("attributes", CHOSEN_KEYS)
    )


def flatten_and_expand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all structs, then one column per attribute key found, in a case-sensitive session."""
    flat = flatten(_profiles(case_sensitive(spark), data_dir))
    return expand_map(flat, "attributes")


def nested_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and completeness of every flattened profile column."""
    return profile(flatten(_profiles(spark, data_dir)))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's newest profile versions, ties included."""
    return newest_rows(_profiles(spark, data_dir), ["user_id"], "updated_at")


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last name of each registrant joined into a full name."""
    reg = _registrations(spark, data_dir)
    return reg.select(
        "id", "first_name", "last_name",
        names.full_name("first_name", "last_name").alias("full"),
    )


def char_position_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position-to-character map of each last name."""
    reg = _registrations(spark, data_dir)
    return reg.select("id", "last_name", names.char_position_map("last_name").alias("last_letters"))


def name_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[full, first, last]`` for each registrant."""
    reg = _registrations(spark, data_dir)
    return reg.select(
        "id", names.name_components("first_name", "last_name").alias("components")
    )


def name_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested name record of each registrant."""
    reg = _registrations(spark, data_dir)
    return reg.select("id", names.name_struct("first_name", "last_name").alias("name"))


def enrich_with_names(
    spark: SparkSession,
    avro_paths,
    target: str,
    mode: str = "append",
) -> DataFrame:
    """Add the nested ``name`` record to user files and save them as Avro.

    All input files are read in one read; the record is a native expression,
    so the job is a single scan-project-write.  Running it again with
    ``mode="append"`` appends every row again.  Returns the target read back.
    """
    users = read_avro(spark, avro_paths)
    enriched = users.withColumn("name", names.name_struct("first_name", "last_name"))
    write(enriched, "avro", target, mode=mode)
    return read_avro(spark, target)


def user_documents(spark: SparkSession, registrations: DataFrame, profiles: DataFrame, reviews: DataFrame, target: str) -> DataFrame:
    """One nested document per registered id, appended to ``target`` as Avro and read from there.

    The three tables are laid beneath each other and grouped once, so nothing is
    joined.  Lists hold distinct entries in order, NULL first.  Avro allows no
    dots in names: there ``postal.code`` is ``postal_code``.
    """
    entries = {
        "registrations": registrations.select("id", F.struct("registration_dttm", names.full_name("first_name", "last_name").alias("full"), "email", "country").alias("entry")),
        "profiles": profiles.select(F.col("user_id").alias("id"), F.struct("updated_at", "contact").alias("entry")),
        "reviews": reviews.select(F.col("customer_id").alias("id"), F.struct("review_date", "review_id", "product_id", "star_rating").alias("entry")),
    }
    beneath = union_all([
        rows.select("id", *((F.col("entry") if part == name else F.lit(None).cast(entries[name].schema["entry"].dataType)).alias(name) for name in entries))
        for part, rows in entries.items()
    ])
    documents = beneath.groupBy("id").agg(*(F.sort_array(F.collect_set(name)).alias(name) for name in entries)).where("size(registrations) > 0")
    # Whatever is read from files may be NULL, by its type.
    schema = documents.schema.json().replace('"containsNull":false', '"containsNull":true').replace('"nullable":false', '"nullable":true')
    own, stored = (T.StructType.fromJson(json.loads(text)) for text in (schema, schema.replace("postal.code", "postal_code")))
    write(documents.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in stored)), "avro", target)
    return read_avro(spark, target).select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in own))


def user_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything known of each registered user: registrations, profile contacts and reviews."""
    tables = (_registrations(spark, data_dir), _profiles(spark, data_dir), read_table(spark, data_dir, "reviews"))
    return user_documents(spark, *tables, scratch_path(spark, "user-documents"))


# ------------------------------------------------------- reference SQL
# Plain SQL over the same tables stating what the queries above return.

CHOSEN_PROFILE_PATHS_SQL = """
SELECT contact.email AS contact__email,
       contact.address.city AS contact__address__city,
       contact.address."postal.code" AS contact__address__postal_code
FROM user_profiles
"""

ATTRIBUTE_KEYS_SQL = (
    "SELECT DISTINCT unnest(map_keys(attributes)) AS key FROM user_profiles"
)

CHOSEN_ATTRIBUTE_COLUMNS_SQL = """
SELECT user_id, updated_at,
       map_extract_value(attributes, '0') AS attributes__0,
       map_extract_value(attributes, '1') AS attributes__1,
       map_extract_value(attributes, '10') AS attributes__10,
       map_extract_value(attributes, '11') AS attributes__11,
       map_extract_value(attributes, '2') AS attributes__2,
       map_extract_value(attributes, 'Tier') AS attributes__Tier,
       map_extract_value(attributes, 'tier') AS attributes__tier
FROM user_profiles
"""

_FLAT_PROFILE_COLUMNS = {
    "user_id": "user_id",
    "updated_at": "updated_at",
    "contact__email": "contact.email",
    "contact__phone": "contact.phone",
    "contact__address__street": "contact.address.street",
    "contact__address__city": "contact.address.city",
    "contact__address__postal_code": 'contact.address."postal.code"',
    "contact__address__country": "contact.address.country",
    "attributes": "attributes",
    "tags": "tags",
    "scores": "scores",
}

FLAT_PROFILE_COMPLETENESS_SQL = (
    "SELECT 'Dataset' AS entity, 'Size' AS name, '*' AS instance, TRUE AS success, "
    "CAST(COUNT(*) AS DOUBLE) AS value FROM user_profiles\n"
    + "\n".join(
        f"UNION ALL SELECT 'Column', 'Completeness', '{name}', TRUE, "
        f"COUNT({expr}) / COUNT(*) FROM user_profiles"
        for name, expr in _FLAT_PROFILE_COLUMNS.items()
    )
)

FULL_NAMES_SQL = """
SELECT id, first_name, last_name,
       CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
            ELSE concat_ws(' ', first_name, last_name) END AS full
FROM registrations
"""

NAME_COMPONENTS_SQL = """
SELECT id,
       [CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
             ELSE concat_ws(' ', first_name, last_name) END,
        first_name, last_name] AS components
FROM registrations
"""

NEWEST_PROFILE_VERSIONS_SQL = """
SELECT * FROM user_profiles
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id)
"""

FLAT_PROFILES_SQL = (
    "SELECT "
    + ", ".join(f"{expr} AS {name}" for name, expr in _FLAT_PROFILE_COLUMNS.items())
    + " FROM user_profiles"
)

_FULL = (
    "CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL "
    "ELSE concat_ws(' ', first_name, last_name) END"
)

_LETTERS = (
    "map_from_entries(list_transform(range(length(last_name)), lambda i: "
    "struct_pack(key := CAST(i AS VARCHAR), value := substring(last_name, i + 1, 1))))"
)

LAST_NAME_LETTERS_SQL = f"SELECT id, last_name, {_LETTERS} AS last_letters FROM registrations"

NAME_RECORDS_SQL = f"""
SELECT id, struct_pack(
    full := {_FULL}, first := first_name, last := last_name,
    last_letters := {_LETTERS},
    components := [{_FULL}, first_name, last_name],
    name := struct_pack(full := {_FULL}, first := first_name, last := last_name)) AS name
FROM registrations
"""
