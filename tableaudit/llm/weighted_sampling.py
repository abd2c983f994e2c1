"""Document fingerprints by consistent weighted sampling.

A fingerprint is a row of samples from a text's words, weighted by how often
they occur.  Each sample is drawn with gamma-distributed numbers that depend
on the word alone, so two texts draw the same one with a probability equal to
their generalised Jaccard similarity: shared over total word counts.  All of
it is DataFrame expressions, and texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableaudit.sources import read_table

#: Samples of a fingerprint; each is drawn from all words of the text.
SAMPLES = 64


def _unit(bits: str, shift: int, width: int) -> str:
    """A number strictly between 0 and 1 from ``width`` bits of a hash."""
    return f"(((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}) + 0.5D) * {2.0**-width!r}D)"


def sample_key(number: int) -> Column:
    """The key of a sample for each word (``z<number>``, a hash of the word) and ``log_weight``; the least key is drawn.

    With r and c from a Gamma(2, 1) distribution and b uniform, all taken from
    the hash: t = floor(log_weight / r + b), and a = c exp(-r (t - b + 1)) is
    compared.  The low 28 bits name the sample, that is the word and t.
    """
    z = f"z{number}"
    r = f"(-ln({_unit(z, 0, 10)} * {_unit(z, 10, 10)}))"
    b = _unit(z, 20, 8)
    c = f"(-ln({_unit(z, 28, 18)} * {_unit(z, 46, 18)}))"
    t = f"floor(log_weight / {r} + {b})"
    return F.expr(f"shiftleft(cast({c} * exp({r} * ({b} - 1D - {t})) * 1073741824D as bigint), 28) | (({z} + {t}) & 268435455)")


def draw_samples(words: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, own, changed)`` from ``words(*keys, form, term)``, a row per word of a text (form 0) or of its edited form (1).

    Each has ``SAMPLES`` samples of 16 bits.  Most words are as frequent in
    both forms; their keys are computed once for the two.
    """
    counted = words.groupBy(*keys, "term").agg(*(F.count_if(F.col("form") == form).alias(f"n{form}") for form in (0, 1)))
    forms = F.expr("if(n0 = n1, array(struct(n0 as n, 2 as form)), filter(array(struct(n0 as n, 0 as form), struct(n1 as n, 1 as form)), f -> f.n > 0))")
    weighted = counted.select(*keys, "term", F.inline(forms)).withColumn("log_weight", F.log(F.col("n").cast("double")))
    hashed = weighted.withColumns({f"z{i}": F.expr(f"xxhash64(term ^ {i * 7919 + 1})") for i in range(SAMPLES)})
    drawn = hashed.groupBy(*keys, "form").agg(*(F.min(sample_key(i)).alias(f"s{i}") for i in range(SAMPLES)))
    least = lambda other, i: F.min(F.when(F.col("form") != other, F.col(f"s{i}"))).bitwiseAND(65535).cast("int")
    return drawn.groupBy(*keys).agg(*(F.array(*(least(other, i) for i in range(SAMPLES))).alias(name) for name, other in (("own", 1), ("changed", 0))))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of samples that agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda s: s)) / SAMPLES


def as_text(samples: Column | str) -> Column:
    """Samples as a string of four hexadecimal digits each."""
    return F.array_join(F.transform(samples, lambda s: F.lower(F.lpad(F.hex(s), 4, "0"))), "")


def in_ranges(docs: DataFrame) -> DataFrame:
    """``docs`` with ``part``, which falls as ``doc_id`` rises, and the first row of the next part repeated at the end of each.

    Repeated rows have ``extra`` set; the last part gets the first row of all.
    So every row finds its successor, by descending id, in its own part.
    """
    count = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / count for i in range(1, count)], 10 * count)).first()[0] or []
    cuts = sorted(set(cuts))
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col("doc_id"))) if cuts else F.lit(0)
    parted = docs.withColumn("part", F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(above))
    firsts = sorted((row["part"], row["first"]) for row in parted.groupBy("part").agg(F.max("doc_id").alias("first")).collect())
    moved = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    # One row for each part: small by construction, though Spark can't know it.
    extra = docs.join(F.broadcast(docs.sparkSession.createDataFrame(moved, "doc_id long, part int")), "doc_id")
    return parted.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs(doc_id, text)`` and of its edited form, and how alike they are.

    The edited text has its last third replaced by the beginning of the next
    document, by descending id; the first document follows the last.  NULL
    counts as the empty text, whose only word is the empty one.  Repeated ids
    are ordered by their text.  Rows without an id come last.
    """
    whole = in_ranges(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    order = Window.partitionBy("part").orderBy("extra", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    followed = whole.select("part", "extra", "doc_id", "text", F.row_number().over(order).alias("row"), F.lead("text", 1, "").over(order).alias("next"), F.length("text").cast("long").alias("n_chars"))
    edited = followed.withColumn("edited", F.expr("concat(left(text, int(n_chars - n_chars div 3)), left(next, int(n_chars div 3)))"))
    # Words carry only their text's place; the rest is joined again later, in the same partition.
    keys = ["part", "row"]
    both = edited.select(*keys, F.posexplode(F.array("text", "edited")).alias("form", "text"))
    words = both.select(*keys, "form", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).select(*keys, "form", F.xxhash64("word").alias("term"))
    paired = draw_samples(words, keys)
    near_next = likeness("own", F.lead("own").over(Window.partitionBy("part").orderBy("row")))
    compared = paired.select("*", likeness("own", "changed").alias("near_edited"), F.coalesce(near_next, F.lit(0.0)).alias("near_next"))
    about = edited.where(~F.col("extra")).select(*keys, "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    return about.join(compared, keys).select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"), "near_edited", "near_next"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return fingerprints(read_table(spark, data_dir, "documents"))
