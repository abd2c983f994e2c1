"""Pages to keep or to block by their address: rules first, then a host list in a Bloom filter cascade."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tableaudit.operators.relational import union_all
from tableaudit.sources import materialize, read_table, scratch_path

BITS_PER_KEY = 8
HASHES = 5
#: The filters that a task gets at a time take about this much, which is enough for 50 million listed keys; more keys are split.
MAX_BYTES = 64 << 20
#: At most this share of other keys passes a filter by mistake.
FALSE_POSITIVES = 0.03

#: Host and path beginnings with their verdicts.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
#: Words in host names of sites that sell, bet, track or are not for everyone.
UNWANTED = ["adult", "ads", "bets", "casino", "pills", "porn", "spam"]


def _positions(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of keys at a level, a row for each of the ``HASHES``."""
    a, b = (h.astype(np.int64).view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64) for h in (first, second))
    mixed = [(a + np.uint64(i) * (b | np.uint64(1))) * np.uint64(0xBF58476D1CE4E5B9) for i in range(HASHES)]
    return np.array([(m ^ m >> np.uint64(32)) % np.uint64(size) for m in mixed]).reshape(HASHES, -1)


def _holds(words: np.ndarray, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
    at = _positions(first, second, level, len(words) * 64)
    return (words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool).all(axis=0)


def _filter_of(keys: DataFrame, level: int) -> np.ndarray:
    """A Bloom filter that holds ``keys(h1, h2)``; tasks set the bits, the driver gets the finished words."""
    size = -(-keys.count() * BITS_PER_KEY // 64) + 1

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = _positions(batch["h1"].to_numpy(), batch["h2"].to_numpy(), level, size * 64).ravel()
            yield pd.DataFrame({"word": (at >> np.uint64(6)).view(np.int64), "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    rows = keys.mapInPandas(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    words = np.zeros(size, np.uint64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2")]


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """Filters that tell the listed keys of ``keys(key, listed)`` from all others, without an error.

    The first filter holds the listed keys.  Each next one holds the keys of
    the other kind that its predecessor lets through by mistake, until none is
    left.  ``keys`` must name every key that will ever be asked for; NULL keys
    are ignored, and a key that is listed once is listed.
    """
    known = keys.dropna(subset=["key"]).groupBy("key").agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed"))
    known = materialize(known.select(*_hashes(F.col("key")), "listed"), "url-keys")
    holds, others = known.where("listed"), known.where("not listed")
    cascade: list[np.ndarray] = []
    while holds.head(1):
        level, words = len(cascade), _filter_of(holds, len(cascade))
        cascade.append(words)
        passes = F.pandas_udf(lambda a, b, words=words, level=level: pd.Series(_holds(words, a.to_numpy(), b.to_numpy(), level)), "boolean")
        holds, others = materialize(others.where(passes("h1", "h2")), "false-positives"), holds
    return cascade


def listed(key: Column, cascade: list[np.ndarray]) -> Column:
    """Whether ``key`` is listed: the first filter without it decides, by its place."""

    @F.pandas_udf("boolean")
    def ask(first: pd.Series, second: pd.Series) -> pd.Series:
        a, b = first.to_numpy(), second.to_numpy()
        open_, answer = np.arange(len(a)), np.zeros(len(a), bool)
        for level, words in enumerate(cascade):
            open_ = open_[_holds(words, a[open_], b[open_], level)]
            # What is in this filter is listed if the level is even, an exception if odd, unless the next one holds it.
            answer[open_] = level % 2 == 0
        return pd.Series(answer)

    return ask(*_hashes(key))


def with_listed(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: whether ``keys(key, listed)`` lists their ``key``; NULL is not listed.

    Keys whose filters would be too large for a task are split by hash, and the
    rows with them.  Each part is judged and stored before the next one starts,
    so neither a task nor the driver ever holds more than one part's filters.
    """
    sizes = keys.agg(F.count_if("listed").alias("listed"), F.count("key").alias("all")).first()
    parts = int((sizes["listed"] + FALSE_POSITIVES * sizes["all"]) * BITS_PER_KEY / 8 // MAX_BYTES) + 1
    if parts == 1:
        return rows.withColumn("listed", listed(F.col(key), build_cascade(keys)))
    part = lambda column: F.pmod(F.xxhash64(column, F.lit(2)), F.lit(parts)).cast("int")
    path = scratch_path(rows.sparkSession, "split-rows")
    rows.withColumn("_part", part(key)).write.partitionBy("_part").parquet(path)
    split = rows.sparkSession.read.schema(StructType([*rows.schema, StructField("_part", IntegerType())])).parquet(path)
    keyed = materialize(keys.withColumn("_part", part("key")), "split-keys")
    judged = []
    for i in range(parts):
        cascade = build_cascade(keyed.where(F.col("_part") == i).drop("_part"))
        judged.append(materialize(split.where(F.col("_part") == i).drop("_part").withColumn("listed", listed(F.col(key), cascade)), "judged-rows"))
    return union_all(judged)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with the ``host`` (A-Z in lower case) and ``path`` of its addresses; both empty where there is no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": part(2)})


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; NULL if none does."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(f"/{start}")
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def judge(pages: DataFrame, rules: list[tuple[str, str]], blocked: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    Where no rule fits, the hosts in ``blocked(host)`` are blocked and all
    others allowed.  The list may hold hosts without pages, repeated ones and
    NULLs.  Membership is exact for every host of ``pages``.  Repeated rows are
    judged alike; an address without a host, or a NULL, is allowed unless the
    empty host is listed.
    """
    parts = with_host_and_path(pages.select("page_id", "url"))
    hosts = parts.select(F.col("host").alias("key")).distinct()
    names = blocked.select(F.col("host").alias("key"), F.lit(True).alias("listed")).distinct()
    keys = hosts.join(names, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
    ruled = with_listed(parts, "host", materialize(keys, "hosts")).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return ruled.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))


def unwanted_hosts(pages: DataFrame, words: list[str]) -> DataFrame:
    """The hosts of ``pages(url)`` with one of ``words`` as a part of their name."""
    hosts = with_host_and_path(pages.select("url")).select("host").distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.lit(words)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, judged by its address."""
    pages = read_table(spark, data_dir, "pages")
    return judge(pages, RULES, unwanted_hosts(pages, UNWANTED))
