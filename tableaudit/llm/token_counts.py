"""Token counts with a cache by content, so that no text is ever encoded twice."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableaudit.llm.frames import map_frames
from tableaudit.sources import read_table, scratch_path

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
#: Only here may byte-level tokenizers keep a space apart from the word after it.
SPACES = re.compile(r"\s\s")
#: Words whose counts a task remembers.
_REMEMBERED = 1 << 18


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_at_spaces(definition: str) -> bool:
    """Whether this tokenizer begins anew at each single space, so that words can be counted one by one."""
    parts = json.loads(definition)
    words = parts["pre_tokenizer"] or {}
    plain = all(" " not in t["content"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in parts["added_tokens"])
    return plain and parts["normalizer"] is None and words.get("type") == "ByteLevel" and words["use_regex"] and not words["add_prefix_space"]


class TokenCounter:
    """Counts the tokens of texts; where the tokenizer allows it, each distinct word is encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.by_word = _load(definition), splits_at_spaces(definition)
        self.remembered: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self._encoded(texts)
        # A word takes the space before it along; the first one has none.
        split = [[text] if SPACES.search(text) else text.split(" ") for text in texts]
        if len(self.remembered) > _REMEMBERED:
            self.remembered = {}
        new = list(set().union(*(words[1:] for words in split)) - self.remembered.keys())
        self.remembered.update(zip(new, self._encoded([" " + word for word in new])))
        firsts = self._encoded([words[0] for words in split])
        return [first + sum(map(self.remembered.__getitem__, words[1:])) for first, words in zip(firsts, split)]


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """``(content, n_tokens)`` stored for one tokenizer version; no rows while nothing is stored."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("tokenizer") == tokenizer).select("content", "n_tokens")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``; new counts are added to the table at ``cache``.

    Texts are looked up by a digest of what the tokenizer's own normaliser
    makes of them, together with a digest of the tokenizer file, so a changed
    tokenizer never meets old counts.  Only texts that are not stored are
    encoded, and each of them once.  Whole texts are counted, without begin or
    end tokens; special strings in a text count as the tokenizer treats them
    by default.  A NULL text counts as empty.  Repeated rows and rows without
    an id keep their rows.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(definition.encode()).hexdigest()
    content = F.coalesce(F.col(text), F.lit(""))

    @F.pandas_udf("string")
    def normalised(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        normaliser = _load(definition).normalizer
        for texts in batches:
            yield texts.map(normaliser.normalize_str)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(definition)
        for batch in batches:
            yield pd.DataFrame({"tokenizer": version, "content": batch["content"], "n_tokens": counter.count(batch["text"].tolist())})

    plain = docs.select(F.col(doc_id).alias("doc_id"), content.alias("text"))
    key = "text" if _load(definition).normalizer is None else normalised("text")
    keyed = plain.withColumn("content", F.unhex(F.sha2(key, 256)))
    stored = read_cache(docs.sparkSession, cache, version)
    misses = keyed.select("content", "text").dropDuplicates(["content"]).join(stored, "content", "left_anti")
    map_frames(misses.select("content", "text"), encoded, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # Two runs at a time may store a text twice, with the same count.
    stored = read_cache(docs.sparkSession, cache, version).groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
    digests = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return digests.join(stored, "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds a 1,024-token window."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer, scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
