"""How far the values of a batch lie from those that came before it.

A batch is compared with all earlier ones of its location.  Both comparisons
group batches in blocks of 1, 2, 4, 8 and so on, so a batch asks a few blocks
and never each batch before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableaudit.sources import materialize, read_table

SERIES = ["location", "column_name"]


def _counted(rows: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """``(location, seq, column_name, value, n)``: how often each value occurs in a batch."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns))
    return rows.select("location", "seq", F.inline(cells)).where("value is not null").groupBy("location", "seq", "column_name", "value").agg(F.count("*").alias("n"))


def _numbered(counts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """``counts`` with ``at``, the batch's place in its series; the batches with the values on both sides; the levels of blocks."""
    order = Window.partitionBy(*SERIES).orderBy("seq")
    sizes = counts.groupBy(*SERIES, "seq").agg(F.sum("n").alias("batch_values"))
    before = F.coalesce(F.sum("batch_values").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    batches = materialize(
        sizes.select("*", before.alias("baseline_values"), (F.row_number().over(order) - 1).alias("at"), F.count("*").over(Window.partitionBy(*SERIES)).cast("int").alias("batches")),
        "batch-sizes",
    )
    levels = (batches.agg(F.max("batches")).first()[0] or 1).bit_length()
    return counts.join(batches.select(*SERIES, "seq", "at", "batches"), [*SERIES, "seq"]), batches, levels


def _levels(count: int, block: str, condition: str = "true") -> Column:
    """``(level, block)`` for each level ``l`` at which ``condition`` holds."""
    return F.expr(f"inline(transform(filter(sequence(0, {count}), l -> {condition}), l -> struct(l as level, {block} as block)))")


def share_distance(counts: DataFrame) -> DataFrame:
    """The largest difference, over all values, between a value's share of a batch and of the batches before it.

    Values that a batch lacks count too: from one batch with a value to the
    next, its earlier count stands still, so that stretch is noted once for
    each block that it fills.
    """
    placed, batches, levels = _numbered(counts)
    order = Window.partitionBy(*SERIES, "value").orderBy("at")
    earlier = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    seen = materialize(placed.select(*SERIES, "at", "n", earlier.alias("earlier"), F.coalesce(F.lead("at").over(order), "batches").alias("next")), "value-counts")
    shares = F.abs(F.col("n") / F.col("batch_values") - F.col("earlier") / F.col("baseline_values"))
    compared = batches.where("baseline_values > 0")
    present = compared.join(seen, [*SERIES, "at"]).groupBy(*SERIES, "at").agg(F.max(shares).alias("present"))
    # At each level, the stretch [start, next) leaves at most one block over on either side.
    start, end = "shiftright(at + shiftleft(1, l), l)", "shiftright(next, l)"
    gaps = seen.where("at + 1 < next").select(*SERIES, (F.col("earlier") + F.col("n")).alias("held"), "at", "next")
    left = gaps.select(*SERIES, "held", _levels(levels, start, f"{start} < {end} and {start} % 2 = 1"))
    right = gaps.select(*SERIES, "held", _levels(levels, f"{end} - 1", f"{start} + {start} % 2 < {end} and {end} % 2 = 1"))
    blocks = left.union(right).groupBy(*SERIES, "level", "block").agg(F.max("held").alias("held"))
    asked = compared.select(*SERIES, "at", _levels(levels, "shiftright(at, l)"))
    absent = asked.join(blocks, [*SERIES, "level", "block"]).groupBy(*SERIES, "at").agg(F.max("held").alias("held"))
    distance = F.greatest("present", F.coalesce(F.col("held") / F.col("baseline_values"), F.lit(0.0)))
    return compared.join(present, [*SERIES, "at"]).join(absent, [*SERIES, "at"], "left").select("location", "seq", "column_name", "batch_values", "baseline_values", distance.alias("distance"))


def amount_distance(counts: DataFrame) -> DataFrame:
    """The largest difference, over all amounts, between the shares of a batch and of the batches before it up to that amount.

    It is found at an amount of the batch, or just below one.  So each amount
    of a batch is ranked in the batch itself (level -1) and in the blocks that
    make up all earlier batches.  Blocks are cut into ranges of amounts, which
    are ranked on their own and then put together.
    """
    placed, batches, levels = _numbered(counts)
    placed = materialize(placed, "amounts")
    parts = 4 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(placed.agg(F.percentile_approx("value", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or []))
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("value"))) if cuts else F.lit(0)
    cut = placed.select(*SERIES, "at", "value", "n", bucket.alias("bucket"))
    own = lambda n, asks: (cut.select(*SERIES, F.lit(-1).alias("level"), F.col("at").alias("block"), "bucket", "value", n.alias("n"), asks.alias("asks")))
    in_blocks = cut.select(*SERIES, _levels(levels, "shiftright(at, l)", "shiftright(at, l) % 2 = 0"), "bucket", "value", "n", F.lit(None).cast("int").alias("asks"))
    asking = cut.select(*SERIES, _levels(levels, "shiftright(at, l) - 1", "shiftright(at, l) % 2 = 1"), "bucket", "value", F.lit(0).alias("n"), F.col("at").alias("asks"))
    events = own(F.col("n"), F.col("at")).union(in_blocks).union(asking)
    block = [*SERIES, "level", "block"]
    within = Window.partitionBy(*block, "bucket").orderBy("value")
    upto = F.sum("n").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    equal = F.sum("n").over(within.rangeBetween(Window.currentRow, Window.currentRow))
    ranked = events.select("*", upto.alias("upto"), equal.alias("equal")).where("asks is not null")
    totals = events.groupBy(*block, "bucket").agg(F.sum("n").alias("n"))
    lower = F.coalesce(F.sum("n").over(Window.partitionBy(*block).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = ranked.join(totals.select(*block, "bucket", lower.alias("lower")), [*block, "bucket"])
    here = F.col("level") == -1
    side = lambda condition, value, name: F.sum(F.when(condition, value).otherwise(0)).alias(name)
    rank, below = F.col("lower") + F.col("upto"), F.col("lower") + F.col("upto") - F.col("equal")
    sides = ranks.groupBy(*SERIES, F.col("asks").alias("at"), "value").agg(
        side(here, rank, "own"), side(here, below, "own_below"), side(~here, rank, "base"), side(~here, below, "base_below")
    )
    gap = lambda a, b: F.abs(F.col(a) / F.col("batch_values") - F.col(b) / F.col("baseline_values"))
    distance = F.max(F.greatest(gap("own", "base"), gap("own_below", "base_below"))).alias("distance")
    return batches.where("baseline_values > 0").join(sides, [*SERIES, "at"]).groupBy("location", "seq", "column_name", "batch_values", "baseline_values").agg(distance)


def value_drift(rows: DataFrame, texts: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """``(location, seq, column_name, batch_values, baseline_values, distance)`` of every batch of ``rows`` and column.

    Distances lie between 0 and 1.  NULLs are left out; a batch without values
    in a column, or with none before it, has no row for that column.
    """
    columns = ["location", "seq", "column_name", "batch_values", "baseline_values", "distance"]
    counted = [materialize(_counted(rows, names, kind), "values") for names, kind in ((texts, "string"), (amounts, "double"))]
    return share_distance(counted[0]).select(columns).union(amount_distance(counted[1]).select(columns))


def value_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed batches whose people or salaries differ from those landed before at their location."""
    files = read_table(spark, data_dir, "landing_files").select("file_id", "location", "seq")
    rows = read_table(spark, data_dir, "registrations").select("file_id", "gender", "country", "title", "salary")
    return value_drift(rows.join(files, "file_id"), ["gender", "country", "title"], ["salary"])


# ------------------------------------------------------- reference SQL

_SIDES = """
  SELECT b.location, b.seq, b.column_name, v.value, COUNT(*) FILTER (v.seq = b.seq) AS own, COUNT(*) FILTER (v.seq < b.seq) AS base
  FROM (SELECT DISTINCT location, seq, column_name FROM {0}) b JOIN {0} v ON v.location = b.location AND v.column_name = b.column_name AND v.seq <= b.seq
  GROUP BY ALL
"""

VALUE_DRIFT_SQL = f"""
WITH landed AS (SELECT location, seq, gender, country, title, salary FROM registrations JOIN landing_files USING (file_id)),
texts AS (UNPIVOT (SELECT * EXCLUDE (salary) FROM landed) ON gender, country, title INTO NAME column_name VALUE value),
amounts AS (SELECT location, seq, 'salary' AS column_name, salary AS value FROM landed WHERE salary IS NOT NULL),
text_sides AS ({_SIDES.format("texts")}), amount_sides AS ({_SIDES.format("amounts")}),
upto AS (
  SELECT location, seq, column_name, own, base, SUM(own) OVER w AS own_upto, SUM(base) OVER w AS base_upto FROM amount_sides
  WINDOW w AS (PARTITION BY location, seq, column_name ORDER BY value)
), every AS (SELECT location, seq, column_name, own, base, own AS a, base AS b FROM text_sides UNION ALL SELECT * FROM upto),
sums AS (SELECT *, SUM(own) OVER w AS batch_values, SUM(base) OVER w AS baseline_values FROM every WINDOW w AS (PARTITION BY location, seq, column_name))
SELECT location, seq, column_name, CAST(batch_values AS BIGINT) AS batch_values, CAST(baseline_values AS BIGINT) AS baseline_values,
  MAX(ABS(a / batch_values - b / baseline_values)) AS distance
FROM sums WHERE batch_values > 0 AND baseline_values > 0 GROUP BY ALL
"""
