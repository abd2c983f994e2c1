"""What identifies a record: accounts that belong to one person, and columns that tell films apart."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators.components import components
from tableaudit.sources import materialize, read_table

#: Column sets that are tried in one pass; each costs a copy of every row before they are grouped.
SETS_PER_PASS = 32


def linked_accounts(rows: DataFrame) -> DataFrame:
    """``(id, group_id, group_size)`` for each distinct id of ``rows(id, email, cc)``.

    Ids that share an email or a card are one group, however long the chain
    between them; its name is its smallest id.  Case and outer spaces of an
    email and all but the digits of a card are ignored; a value of which
    nothing is left links nobody.
    """
    email = F.lower(F.trim("email"))
    card = F.regexp_replace(F.col("cc").cast("string"), "[^0-9]", "")
    contacts = F.array(F.struct(F.lit("email").alias("kind"), email.alias("value")), F.struct(F.lit("card").alias("kind"), card.alias("value")))
    people = materialize(rows.select(F.col("id").cast("long"), F.inline(contacts)).distinct(), "contacts")
    shared = people.where("value <> ''")
    # A value links all its ids to the smallest one, so it costs a row per id, not per pair.
    first = shared.groupBy("kind", "value").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = shared.join(first, ["kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    roots = components(links).toDF("id", "root")
    grouped = materialize(people.select("id").distinct().join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("group_id")), "accounts")
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("id", "group_id", "group_size")


def linked_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered ids that share an email or a card, directly or through others."""
    return linked_accounts(read_table(spark, data_dir, "registrations"))


def _agreements(records: DataFrame, sets: list[frozenset[str]]) -> set[frozenset[str]]:
    """Columns in which two different ``records`` agree, for every value of ``sets`` that more than one record has."""
    columns = records.columns
    whole = F.struct(*(F.col(f"`{c}`") for c in columns))
    wanted = [[F.col(f"`{c}`") for c in columns if c in s] for s in sets]
    grouping = [F.col(f"`{c}`") for c in columns if any(c in s for s in sets)]
    ends = records.groupingSets(wanted, *grouping).agg(F.min(whole).alias("_low"), F.max(whole).alias("_high")).select("_low", "_high")
    same = F.array_compact(F.array(*(F.when(F.col("_low")[c].eqNullSafe(F.col("_high")[c]), c) for c in columns)))
    found = ends.select(same.alias("same")).where(F.size("same") < len(columns)).distinct()
    return {frozenset(row["same"]) for row in found.collect()}


def smallest_keys(rows: DataFrame) -> DataFrame:
    """``(instance, size, filled)``: every smallest set of columns in which no two different rows agree.

    Each pass groups the rows by column sets that may still be keys.  Where two
    rows fall together, the columns in which they agree rule out all sets
    within them at once, so few of the many sets are ever tried.  Only sets of
    column names reach the driver.  NULL agrees with NULL; ``filled`` is the
    share of rows without a NULL in the key; no rows give no keys.
    """
    records = materialize(rows.distinct(), "distinct-records")
    columns, keys, agreed = records.columns, [], set()
    for size in range(1, len(columns) + 1) if records.head(1) else ():
        possible = [frozenset(s) for s in combinations(columns, size)]
        while possible := [s for s in possible if not any(s <= a for a in agreed)]:
            tried, possible = possible[:SETS_PER_PASS], possible[SETS_PER_PASS:]
            agreed |= _agreements(records, tried)
            keys += [s for s in tried if not any(s <= a for a in agreed)]
        if keys:
            break
    if not keys:
        return rows.sparkSession.createDataFrame([], "instance string, size int, filled double")
    filled = lambda key: F.avg(F.when(F.greatest(*(F.col(f"`{c}`").isNull() for c in key), F.lit(False)), 0.0).otherwise(1.0))
    named = [[c for c in columns if c in key] for key in keys]
    found = F.array(*(F.struct(F.lit(",".join(k)).alias("instance"), F.lit(len(k)).alias("size"), filled(k).alias("filled")) for k in named))
    return records.agg(found.alias("keys")).select(F.inline("keys"))


def smallest_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of columns that identify a film; films have no id and titles repeat."""
    return smallest_keys(read_table(spark, data_dir, "movies"))
