"""Shards of near equal size from a corpus of any skew, by a histogram sort.

Rows are ordered by a hash of their text.  Where one shard ends and the next
begins is found by counting: exact bytes below evenly spaced candidate keys are
summed over all partitions, and only the gaps between candidates that still
matter are divided again.  Once every boundary is close enough, each row moves
once, straight to its place.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from tableaudit.sources import materialize, read_table

#: Bits of a key: the upper ones come from the text, the lower ones part rows of equal text.
TEXT_BITS, ROW_BITS = 40, 23
#: Each round divides the gap around a boundary by this power of two.
PROBE_BITS = 10
#: A boundary may be off by this share of a mean shard, if that keeps equal texts together.
TOLERANCE = 0.005


def text_size(text: str) -> Column:
    """UTF-8 bytes of a text and its line break; a NULL text has none but the line break."""
    return (F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1).cast("long")


def boundaries(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The least key of every shard but the first, from ``keys(key, size)``.

    A boundary between keys is exact to ``tolerance`` of a mean shard, or falls
    at the nearest edge of a single key.  The result is shorter than
    ``shards - 1`` only without rows.  The driver sees at most 2^``PROBE_BITS``
    sums for each boundary and round, whatever the number of rows.
    """
    found: dict[int, int] = {}
    around = {number: (0, 0) for number in range(1, shards)}  # the gap that holds each boundary, and the bytes below it
    shift, total = TEXT_BITS + ROW_BITS, None
    while around and shift:
        step = min(PROBE_BITS, shift)
        shift -= step
        open_gaps = sorted({gap for gap, _ in around.values()})
        held = keys.where(F.shiftright("key", shift + step).isin(open_gaps))
        sums = sorted(tuple(row) for row in held.groupBy(F.shiftright("key", shift)).agg(F.sum("size")).collect())
        if not sums:
            return []
        total = total or sum(size for _, size in sums)
        gaps = [gap for gap, _ in sums]
        below = [0, *accumulate(size for _, size in sums)]
        for number, (outer, base) in list(around.items()):
            first, last = bisect_right(gaps, (outer << step) - 1), bisect_right(gaps, ((outer + 1) << step) - 1)
            wanted = total * number / shards - base + below[first]
            at = min(bisect_right(below, wanted, first, last + 1), last) - 1
            short, over = wanted - below[at], below[at + 1] - wanted
            if min(short, over) <= tolerance * total / shards or not shift:
                found[number] = gaps[at] + (over < short) << shift
                del around[number]
            else:
                around[number] = gaps[at], base + below[at] - below[first]
    return [found[number] for number in sorted(found)]


def shard_of(key: Column, least: list[int], first: int = 0) -> Column:
    """The shard of a key, by halving the list of boundaries."""
    if not least:
        return F.lit(first)
    half = len(least) // 2
    return F.when(key < least[half], shard_of(key, least[:half], first)).otherwise(shard_of(key, least[half + 1 :], first + half + 1))


def equal_shards(docs: DataFrame, shards: int, text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, the row's place in its shard, without gaps from 0.

    Shards have near equal bytes.  Rows of equal text share a shard, unless they
    are too many for that; then the other columns decide which goes where.  A
    shard is written by many tasks, so it may be larger than a machine.

    NULL texts count as empty ones, and any other column may be NULL.  A text
    longer than a shard's share makes that shard larger.  Rows equal in every
    column can't be told apart and stay together.  An empty table gives no
    rows.  Columns named ``shard`` and ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    others = [F.col(f"`{f.name}`") for f in docs.schema if f.name != text and not isinstance(f.dataType, (MapType, VariantType))]
    content = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).bitwiseAND((1 << TEXT_BITS) - 1)
    row = F.xxhash64(F.lit(TEXT_BITS), *others)
    key = F.shiftleft(content, ROW_BITS).bitwiseOR(row.bitwiseAND((1 << ROW_BITS) - 1))

    keys = materialize(docs.select(key.alias("key"), text_size(text).alias("size")), "shard-keys")
    least = boundaries(keys, shards, tolerance)
    parts = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)

    def placed(rows: DataFrame) -> DataFrame:
        part = F.shiftright(F.col("_key").bitwiseAND((1 << ROW_BITS) - 1) * parts, ROW_BITS)
        return rows.withColumn("shard", shard_of(F.col("_key"), least)).withColumn("_part", (F.col("shard") * parts + part).cast("int"))

    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed(keys.select(F.col("key").alias("_key"))).groupBy("shard", "_part").count()
    starts = counts.select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    moved = placed(docs.withColumns({"_key": key, "_row": row})).repartitionById(shards * parts, F.col("_part"))
    order = Window.partitionBy("_part").orderBy("_key", "_row")
    numbered = moved.withColumn("_place", F.row_number().over(order) - 1)
    # One row for each task of the exchange, so this side is small by construction.
    return numbered.join(F.broadcast(starts), "_part").select(*(f"`{c}`" for c in docs.columns), "shard", (F.col("_start") + F.col("_place")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, with what a reader needs to verify each row."""
    sharded = equal_shards(read_table(spark, data_dir, "documents"), 8)
    return sharded.select(
        "doc_id",
        text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
