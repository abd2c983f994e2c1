"""The language of a text, by character models with interpolated Kneser-Ney smoothing.

Every language has a model of which character follows the two before it.
N-grams are counted and smoothed in Spark under their own numbers, so the
models grow with the corpus and no two n-grams share an entry.  Tasks carry the
most frequent n-grams in a sorted array with a column per language; all others
are joined.  The language whose model needs the fewest bits per character wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.frames import map_frames, summed
from tableaudit.sources import materialize, read_table

#: Characters of the longest n-gram; each takes 21 bits of a 64-bit number.
ORDER = 3
CHAR_BITS = 21
DISCOUNT = 0.75
#: The share of training texts, per language, that may be less certain than what is accepted.
REJECTED_TRAINING = 0.01
UNKNOWN = "und"
#: Size of the sorted array that goes to every task.
TABLE_BYTES = 32 << 20
#: N-grams that a task holds before it hands on their counts, and looks up at a time.
_HELD, _BLOCK = 1 << 20, 1 << 16


def ngrams(text: str, order: int = ORDER) -> np.ndarray:
    """All n-grams of a text in lower case, as numbers with the first character in the high bits."""
    codes = np.frombuffer((" " * (order - 1) + text.lower() + " ").encode("utf-32-le"), np.uint32).astype(np.int64)
    grams = np.zeros(len(codes) - order + 1, np.int64)
    for i in range(order):
        grams = grams << CHAR_BITS | codes[i : i + len(grams)]
    return grams


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over all rows of ``docs(text, lang)``, those without a language included; texts without letters don't count."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str | None, list] = {}
        table = lambda lang, part: pd.DataFrame({"lang": pd.Series([lang] * len(part[0]), dtype=object), "gram": part[0], "n": part[1]})
        for batch in batches:
            known = batch[[has_letter(t) for t in batch["text"]]]
            for lang, texts in known["text"].groupby(known["lang"], dropna=False):
                lang = lang if isinstance(lang, str) else None
                held.setdefault(lang, []).append(np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True))
            if sum(len(part[0]) for parts in held.values() for part in parts) > _HELD:
                held = {lang: [summed(parts)] for lang, parts in held.items()}
                for lang in [lang for lang, parts in held.items() if len(parts[0][0]) > _HELD // (2 * len(held))]:
                    yield table(lang, held.pop(lang)[0])
        for lang, parts in held.items():
            yield table(lang, summed(parts))

    return map_frames(docs.select("text", "lang"), count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def surprise_by_language(counts: DataFrame, langs: list[str]) -> DataFrame:
    """``(gram, seen, bits)`` for every n-gram of ``counts(lang, gram, n)``: how often it occurs, and its surprise in each of ``langs``.

    Rows without a language teach nothing; they only name n-grams to be judged.
    """
    each = lambda value: F.array(*(F.sum(F.when(F.col("lang") == lang, value).otherwise(0.0)) for lang in langs))
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for every character it was seen after.
        shorter = F.col("gram").bitwiseAND((1 << CHAR_BITS * order) - 1)
        levels.append(materialize(levels[-1].groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n")), "language-ngrams"))
    known = None
    for order, level in enumerate(reversed(levels), 1):
        context = F.shiftrightunsigned("gram", CHAR_BITS).alias("context")
        grams = level.groupBy("gram").agg(F.sum("n").alias("seen"), each(F.col("n") - DISCOUNT).alias("own")).select("*", context)
        contexts = level.groupBy(context).agg(each(F.col("n")).alias("total"), each(F.lit(1.0)).alias("kinds"))
        # Files of arrays are far smaller than what they hold, so Spark would take these tables for small ones.
        joined = grams.join(contexts.hint("merge"), "context")
        if known is None:
            joined = joined.withColumn("rest", F.array_repeat(F.lit(2.0**-CHAR_BITS), len(langs)))
        else:
            lower = known.select(F.col("gram").alias("shorter"), F.col("chance").alias("rest"))
            joined = joined.join(lower.hint("merge"), F.col("gram").bitwiseAND((1 << CHAR_BITS * (order - 1)) - 1) == F.col("shorter"))
        mixed = f"transform(rest, (r, i) -> if(total[i] > 0, (own[i] + {DISCOUNT}D * kinds[i] * r) / total[i], r))"
        known = joined.select("gram", "seen", F.expr(mixed).alias("chance"))
    return known.select("gram", "seen", F.expr("transform(chance, p -> -log2(p))").alias("bits"))


class FrequentNgrams:
    """The most frequent n-grams of ``known(gram, seen, bits)`` in a sorted array, as many as ``TABLE_BYTES`` hold."""

    def __init__(self, known: DataFrame, languages: int):
        room = TABLE_BYTES // (8 + 4 * languages)
        # Powers of two of the frequency, from the highest down, while there is room.
        power = F.floor(F.log2("seen")).cast("int")
        least = 63
        for row in known.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
            room -= row["count"]
            if room < 0:
                break
            least = row["power"]
        rows = known.where(power >= least).select("gram", *(F.col("bits")[i].cast("float").alias(f"b{i}") for i in range(languages))).orderBy("gram").toPandas()
        self.grams = rows["gram"].to_numpy(np.int64)
        self.bits = rows.drop(columns="gram").to_numpy(np.float32).reshape(-1, languages)

    def total(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The summed bits, per language, of those ``grams`` that are in the array, and the others."""
        bits, others = np.zeros(self.bits.shape[1]), []
        for first in range(0, len(grams), _BLOCK):
            part = grams[first : first + _BLOCK]
            place = np.searchsorted(self.grams, part)
            here = place < len(self.grams)
            here[here] = self.grams[place[here]] == part[here]
            bits += self.bits[place[here]].sum(axis=0, dtype=np.float64)
            others.append(part[~here])
        return bits, np.concatenate(others) if others else grams


def with_language(docs: DataFrame, known: DataFrame, langs: list[str]) -> DataFrame:
    """``docs(text, ...)`` with ``lang_pred`` and ``score`` (0 to 1) in place of the text, by which alone they are judged.

    ``known(gram, seen, bits)`` has every n-gram of ``docs``.  A NULL text, or
    one without a letter, is ``und`` with score 0, as all are without ``langs``.
    """
    others = [c for c in docs.columns if c != "text"]
    if not langs:
        return docs.select(*others, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    frequent = FrequentNgrams(known, len(langs))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                judged = has_letter(text)
                bits, rare = frequent.total(ngrams(text) if judged else np.empty(0, np.int64))
                rows.append((len(text) if judged else 0, bits, *np.unique(rare, return_counts=True)))
            chars, bits, grams, times = zip(*rows) if rows else ((),) * 4
            yield batch.assign(_chars=chars, _bits=bits, _grams=grams, _times=times)

    plain = docs.select(*others, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(others).schema)
    begun = map_frames(plain, read, f"{schema}, _chars long, _bits array<double>, _grams array<long>, _times array<long>")
    begun = materialize(begun.withColumn("_row", F.monotonically_increasing_id()), "language-surprise")
    rare = begun.select("_row", F.inline(F.arrays_zip("_grams", "_times"))).join(known.select(F.col("gram").alias("_grams"), "bits").hint("merge"), "_grams")
    summed_up = F.array(*(F.sum(F.col("_times") * F.col("bits")[i]) for i in range(len(langs))))
    whole = begun.join(rare.groupBy("_row").agg(summed_up.alias("_rest")), "_row", "left")
    each = whole.withColumn("_each", F.expr("transform(_bits, (b, i) -> (b + coalesce(_rest[i], 0D)) / (_chars + 1))"))
    # The likeliest language's share of the likelihood, by bits per character.
    odds = F.expr("aggregate(_each, 0D, (sum, b) -> sum + pow(2D, (array_min(_each) - b) * least(_chars, 30)))")
    best = F.array(*map(F.lit, langs))[F.array_position("_each", F.array_min("_each")).cast("int") - 1]
    judged = F.col("_chars") > 0
    return each.select(*others, F.when(judged, best).otherwise(UNKNOWN).alias("lang_pred"), F.when(judged, 1 / odds).otherwise(0.0).alias("score"))


def identify(docs: DataFrame, teaches) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, accepted)`` for every row of ``docs(doc_id, text, lang)``.

    Rows where the condition ``teaches`` holds and ``lang`` is not NULL train
    the models.  ``accepted`` is false where the score is below nearly all
    scores of training texts that were given that language, so that a caller
    can reject texts in a language nobody taught.  Texts of any length are read
    whole; repeated rows are judged alike; no rows give no rows.
    """
    marked = docs.select("doc_id", "text", "lang", F.coalesce(teaches, F.lit(False)).alias("_teaching"))
    counts = materialize(count_ngrams(marked.select("text", F.when(F.col("_teaching"), F.col("lang")).alias("lang"))), "language-ngrams")
    langs = [row[0] for row in counts.select("lang").dropna().distinct().orderBy("lang").collect()]
    known = materialize(surprise_by_language(counts, langs), "language-models") if langs else counts
    found = materialize(with_language(marked.drop("lang"), known, langs), "languages")
    limits = found.where("_teaching").groupBy("lang_pred").agg(F.percentile_approx("score", REJECTED_TRAINING, 10000).alias("_limit"))
    accepted = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= F.coalesce("_limit", F.lit(0.0)))
    return found.join(F.broadcast(limits), "lang_pred", "left").select("doc_id", (~F.col("_teaching")).alias("held_out"), "lang_pred", "score", accepted.alias("accepted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    quarter = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return identify(read_table(spark, data_dir, "documents"), quarter != 2)
