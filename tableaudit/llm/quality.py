"""Text quality by a language model of trusted text: what it finds surprising is poor.

The model is a character n-gram model with interpolated modified Kneser-Ney
smoothing.  N-grams are counted in every document; joins of the counts with
those of trusted text, spread over the cluster by n-gram, give each n-gram that
occurs anywhere its probability.  Those probabilities give every document its
perplexity: tasks carry the ones of common n-grams, and a document's other
n-grams are joined with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.frames import map_frames, marked, summed
from tableaudit.sources import materialize
from tableaudit.sources.tables import read_table

#: Characters of an n-gram, as UTF-16 units: four of them fill a 64-bit number.
ORDER = 4
#: Places for common n-grams in the table that goes to every task (12 bytes each); all others are joined.
TABLE_BITS = 22
#: The share of trusted text, per language, that may score worse than the limit.
REJECTED_TRUSTED = 0.002
#: How many characters of average text are mixed into each document, so that a few words cannot condemn it.
PRIOR_CHARS = 200
#: Room above the worst trusted text.
MARGIN = 1.1
#: Characters counted at a time, and n-grams that a task holds before it adds them up.
_BLOCK, _HELD = 1 << 18, 1 << 18


def ngrams(text: str | None) -> np.ndarray:
    """A text's n-grams as signed numbers, the first characters in the high bits; it starts after line breaks."""
    units = np.frombuffer(("\n" * (ORDER - 1) + (text or "")).encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.uint64)
    grams = np.zeros(len(units) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        grams = grams << np.uint64(16) | units[i : i + len(grams)]
    return grams.view(np.int64)


def count_ngrams(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(gram, n, seen)``: the n-grams of all ``docs(doc_id, text)``, how often each is in a document whose id is in ``trusted``, and in any."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for batch in batches:
            blocks = np.cumsum([len(t or "") for t in batch["text"]]) // _BLOCK * 2 + batch["trusted"].to_numpy(bool)
            for texts in batch["text"].groupby(blocks).agg(list).items():
                grams, n = np.unique(np.concatenate([ngrams(t) for t in texts[1]]), return_counts=True)
                parts.append((grams, n * (texts[0] % 2), n))
            if sum(len(part[0]) for part in parts) > _HELD:
                parts = [summed(parts)]
                if len(parts[0][0]) > _HELD // 2:
                    yield pd.DataFrame(dict(zip(("gram", "n", "seen"), parts.pop())))
        if parts:
            yield pd.DataFrame(dict(zip(("gram", "n", "seen"), summed(parts))))

    texts = marked(docs, trusted, "trusted").select("text", "trusted")
    return map_frames(texts, count, "gram long, n long, seen long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _smoothed(counts: DataFrame, lower: DataFrame | None, width: int) -> DataFrame:
    """``(gram, p)`` from ``counts(gram, n)``, n-grams of ``width`` characters, over the shorter ``lower(gram, p)``.

    Every n-gram in ``counts`` gets its probability, those with ``n = 0`` too.
    Other columns of ``counts`` stay.
    """
    others = [c for c in counts.columns if c not in ("gram", "n")]
    sizes = {r["n"]: r["c"] for r in counts.where("n between 1 and 4").groupBy("n").agg(F.count("*").alias("c")).collect()}
    n1, n2, n3, n4 = (sizes.get(i, 0) + 1 for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    less = [min(max(d, 0.1), i + 0.9) for i, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]
    taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])
    counts = counts.select("gram", "n", *others, taken.alias("less"), F.shiftrightunsigned("gram", 16).alias("context"))
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("free"))
    joined = counts.join(totals, "context")
    if lower is None:
        rest = F.lit(1 / 65536)
    else:
        short = lower.select(F.col("gram").alias("shorter"), F.col("p").alias("rest"))
        joined = joined.join(short, F.col("gram").bitwiseAND((1 << 16 * (width - 1)) - 1) == short["shorter"])
        rest = F.col("rest")
    p = F.when(F.col("total") == 0, rest).otherwise((F.col("n") - F.col("less") + F.col("free") * rest) / F.col("total"))
    return joined.select("gram", *others, p.alias("p"))


def probabilities(counts: DataFrame) -> DataFrame:
    """``counts(gram, n)`` with ``p``, the chance of an n-gram's last character after the others, in place of ``n``."""
    levels = [counts]
    for width in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each character it was seen after.
        shorter = F.col("gram").bitwiseAND((1 << 16 * width) - 1)
        levels.append(materialize(levels[-1].groupBy(shorter.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")), "ngrams"))
    known = None
    for width, level in enumerate(reversed(levels), 1):
        known = _smoothed(level, known, width)
    return known


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).view(np.int64)


class CommonNgrams:
    """Bits of surprise of the most frequent n-gram of every place in a table, from ``known(gram, seen, bits)``."""

    def __init__(self, known: DataFrame):
        slot = F.pandas_udf(lambda grams: pd.Series(_slots(grams.to_numpy())), "long")
        first = F.max_by(F.struct("gram", "bits"), F.struct("seen", "gram")).alias("first")
        rows = known.groupBy(slot("gram").alias("slot")).agg(first).select("slot", "first.*").toPandas()
        self.grams, self.bits = np.zeros(1 << TABLE_BITS, np.int64), np.full(1 << TABLE_BITS, np.nan, np.float32)
        self.grams[rows["slot"].to_numpy()] = rows["gram"].to_numpy()
        self.bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy()

    def total(self, grams: np.ndarray) -> tuple[float, np.ndarray]:
        """The summed bits of those ``grams`` that are in the table, and the others."""
        slots = _slots(grams)
        here = self.grams[slots] == grams
        return float(self.bits[slots[here]].sum(dtype=np.float64)), grams[~here]


def surprise(docs: DataFrame, known: DataFrame, held_out: DataFrame) -> DataFrame:
    """``(doc_id, lang, held_out, chars, bits)`` for every row of ``docs(doc_id, text, lang)``: its n-grams and their summed surprise.

    ``known(gram, seen, bits)`` has every n-gram of ``docs``; ``held_out`` has ids.
    """
    # Sent as part of the function, the table would be in every Python worker twice.
    common = docs.sparkSession.sparkContext.broadcast(CommonNgrams(known))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = ngrams(text) if text else np.empty(0, np.int64)
                bits, others = common.value.total(grams)
                rows.append((len(grams), bits, *np.unique(others, return_counts=True)))
            chars, bits, others, times = zip(*rows) if rows else ((),) * 4
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "lang": batch["lang"], "chars": chars, "bits": bits, "others": others, "times": times,
            })

    schema = "doc_id long, lang string, chars long, bits double, others array<long>, times array<long>"
    begun = materialize(map_frames(docs, read, schema).withColumn("row", F.monotonically_increasing_id()), "common-surprise")
    others = begun.select("row", F.explode(F.arrays_zip("others", "times")).alias("at")).select("row", F.col("at.others").alias("gram"), F.col("at.times").alias("times"))
    rest = others.join(known.select("gram", F.col("bits").alias("each")), "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("each")).alias("rest"))
    whole = begun.join(rest, "row", "left").select("doc_id", "lang", "chars", (F.col("bits") + F.coalesce("rest", F.lit(0.0))).alias("bits"))
    return marked(whole, held_out, "held_out").select("doc_id", "lang", "held_out", "chars", "bits")


def halves(ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``ids(doc_id)`` without NULL and repeats, dealt in turn to two tables in an order that has nothing to do with them."""
    ordered = ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    placed = materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "trusted")
    # Places are even at the start of each partition, whatever number of ids the ones before it have.
    before, odd = 0, []
    for row in placed.groupBy(F.shiftright("place", 33).alias("part")).count().orderBy("part").collect():
        odd += [row["part"]] * (before % 2)
        before += row["count"]
    second = (F.col("place") + F.shiftright("place", 33).isin(odd).cast("long")) % 2 == 1
    return placed.where(~second).select("doc_id"), placed.where(second).select("doc_id")


def score(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(doc_id, lang, perplexity, limit, accepted)`` for every row of ``docs(doc_id, text, lang)``.

    ``trusted(doc_id)`` names documents of good text.  Half of them teach the
    model; the other half, which it has not seen, sets the limit of each
    language, so that nearly all good text passes.  A language without trusted
    text gets the limit of all trusted text; if there is none at all, every
    document is accepted.  NULL and empty texts have average perplexity; a row
    without an id is scored like any other.
    """
    teaching, held_out = halves(trusted)
    plain = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"))
    known = probabilities(materialize(count_ngrams(plain.select("doc_id", "text"), teaching), "ngrams"))
    known = materialize(known.select("gram", "seen", (-F.log2("p")).alias("bits")), "ngram-surprise")
    read_once = materialize(surprise(plain, known, held_out), "surprise")
    usual = read_once.agg(F.coalesce(F.sum(F.when(F.col("held_out"), F.col("bits"))) / F.sum(F.when(F.col("held_out"), F.col("chars"))), F.lit(0.0))).first()[0]
    scored = read_once.withColumn("perplexity", F.pow(F.lit(2.0), (F.col("bits") + PRIOR_CHARS * usual) / (F.col("chars") + PRIOR_CHARS)))
    quantile = F.percentile_approx("perplexity", F.lit(1 - REJECTED_TRUSTED), F.lit(10000)) * MARGIN
    good = scored.where("held_out")
    overall = good.agg(quantile.alias("overall")).first()[0]
    limits = good.groupBy("lang").agg(quantile.alias("limit")).withColumnRenamed("lang", "language")
    limit = F.coalesce("limit", F.lit(overall).cast("double"), F.lit(float("inf")))
    return scored.join(limits, scored["lang"].eqNullSafe(limits["language"]), "left").select(
        "doc_id", "lang", "perplexity", limit.alias("limit"), (F.col("perplexity") <= limit).alias("accepted")
    )


def accepted_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the documents that read worse than trusted text of their language."""
    poor = materialize(score(docs, trusted).where("not accepted").select("doc_id").distinct(), "poor-text")
    return marked(docs, poor, "_poor").where("not _poor").select(docs.columns)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people labelled as good text and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document, the limit of its language, and whether it passes."""
    return score(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
