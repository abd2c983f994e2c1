"""Toxic text by the words that mark it.

A few insults hardly change how a long, fluent text reads as a whole, so every
word is judged by itself: by how much more often it stands in documents that
people called toxic than in good ones.  One such word condemns a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.frames import marked
from tableaudit.llm.quality import REJECTED_TRUSTED
from tableaudit.sources import materialize, read_table

WORD = r"[\p{L}\p{M}\p{N}]+"
#: In scripts without spaces, every two neighbouring characters count as a word.
PAIR = r"(?=([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{2}))"
#: Words that are looked for where the texts are; for longer lists, texts are joined with what was found.
SOUGHT_WORDS = 10_000


def words_of(text: Column | str) -> Column:
    """The distinct words of a text in lower case."""
    lower = F.lower(text)
    return F.array_distinct(F.concat(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.regexp_extract_all(lower, F.lit(PAIR), F.lit(1))))


def toxic_words(docs: DataFrame, toxic: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(word)``: what marks toxic text, learnt from the rows of ``docs(doc_id, text)`` named in ``toxic(doc_id)`` and ``trusted(doc_id)``.

    A word weighs as much as it is more frequent in toxic documents, less the
    error of both counts.  Half of the trusted documents are not counted; they
    set the weight from which a word condemns, so that nearly all of them pass.
    """
    bad = toxic.select("doc_id").dropna().distinct()
    good = trusted.select("doc_id").dropna().distinct().join(bad, "doc_id", "left_anti")
    kind = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0, "good").otherwise("held out")
    kinds = materialize(bad.withColumn("kind", F.lit("toxic")).unionByName(good.withColumn("kind", kind)), "labelled")
    labelled = docs.select("doc_id", "text")
    for name in ("toxic", "good", "held out"):
        labelled = marked(labelled, kinds.where(F.col("kind") == name).select("doc_id"), name)
    kind = F.coalesce(*(F.when(F.col(name), name) for name in ("toxic", "good", "held out")))
    labelled = labelled.select("doc_id", "text", kind.alias("kind")).where("kind is not null")
    sizes = {row["kind"]: row["count"] for row in labelled.groupBy("kind").count().collect()}
    words = labelled.select("doc_id", "kind", F.explode(words_of("text")).alias("word"))
    counts = words.where("kind <> 'held out'").groupBy("word").agg(F.count_if(F.col("kind") == "toxic").alias("t"), F.count_if(F.col("kind") == "good").alias("g"))
    in_toxic = (F.col("t") - F.sqrt("t")) / max(sizes.get("toxic", 0), 1)
    in_good = (F.col("g") + F.sqrt("g") + 1) / max(sizes.get("good", 0), 1)
    weighed = materialize(counts.where("t > 1").select("word", F.log2(in_toxic / in_good).alias("weight")).where("weight > 0"), "word-weights")
    held_out = words.where("kind = 'held out'").join(weighed, "word").select("doc_id", "weight")
    all_held_out = held_out.unionByName(kinds.where("kind = 'held out'").select("doc_id", F.lit(0.0).alias("weight")))
    worst = all_held_out.groupBy("doc_id").agg(F.max("weight").alias("weight"))
    limit = worst.agg(F.percentile_approx("weight", 1 - REJECTED_TRUSTED, 10000)).first()[0] or 0.0
    return weighed.where(F.col("weight") > limit).select("word")


def without_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``text`` has one of ``words(word)``; rows without an id are judged like any other."""
    listed = [row["word"] for row in words.limit(SOUGHT_WORDS + 1).collect()]
    if len(listed) <= SOUGHT_WORDS:
        return docs.where(~F.coalesce(F.exists(words_of("text"), lambda word: word.isin(listed)), F.lit(False)))
    spoken = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_mark"), F.explode(words_of("text")).alias("word"))
    found = materialize(spoken.join(words, "word", "left_semi").select("_doc", "_mark").distinct(), "toxic-text")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_mark"]), "left_anti")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people labelled as toxic."""
    return read_table(spark, data_dir, "labels").where("toxic = 1").select("doc_id")
