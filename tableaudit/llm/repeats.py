"""Passages that occur more than once in a corpus, found byte by byte with suffix arrays.

A passage counts when it has ``length`` bytes or more.  Whatever stands at
both places of a repeat also picks the same anchor: of the ``ANCHOR``-byte
strings inside any window of ``length`` bytes, the one with the least hash.
So documents are cut into segments of windows with one anchor, only segments
whose anchor occurs again are looked at, and only segments that share an anchor
yet differ need a suffix array.  Copies of a segment are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.frames import map_frames
from tableaudit.llm.suffix_arrays import SuffixArray, substring_hashes
from tableaudit.sources import materialize
from tableaudit.sources.tables import read_table

ANCHOR = 64
#: Bytes of segments that share a suffix array, about.
SHARD_BYTES = 1 << 20
#: An anchor with more differing segments than this is compared by window hashes, which spread over all tasks.
CROWDED = 4096

#: Text that is cut at a time; its arrays then fit a core's cache.
BLOCK = 1 << 16


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``text, start, windows, anchor``: runs of windows of ``length`` bytes that pick one anchor, and its hash.

    The same window picks the same anchor wherever it stands, so the same
    anchor hash comes with every occurrence of a repeated window.
    """
    size = min(ANCHOR, length)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = substring_hashes(data, size)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach, width = length - size + 1, 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[: width - reach], least[reach - width :])
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(least)]
    places = np.flatnonzero(np.arange(length, length + len(least)) <= ends[owner])
    chosen = (least[places] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fresh = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(places, prepend=-1) != 1))
    starts = places[fresh]
    text = owner[starts]
    return text, starts - (ends - lengths)[text], np.diff(fresh, append=len(places)), hashes[chosen[fresh]].view(np.int64)


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    """A row for each segment: its document, place, anchor and a digest of its bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = np.cumsum([len(text or "") for text in batch["text"]]) // BLOCK
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(blocks)) + 1):
                raws = [(text or "").encode() for text in batch["text"].iloc[rows]]
                text, start, windows, anchor = segments(raws, length)
                row = rows[text]
                places = zip(text.tolist(), start.tolist(), (start + windows + length - 1).tolist())
                digest = np.fromiter((xxhash.xxh3_64_intdigest(raws[i][a:b]) for i, a, b in places), np.uint64, len(row)).view(np.int64)
                yield pd.DataFrame({"doc": batch["doc"].to_numpy()[row], "mark": batch["mark"].to_numpy()[row], "start": start, "windows": windows, "anchor": anchor, "digest": digest})

    return map_frames(docs, cut, "doc long, mark long, start long, windows int, anchor long, digest long")


def _covered(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """``(anchor, digest, first, last)``: bytes of each segment that lie in a repeat with another segment or itself."""
    rows = rows.drop_duplicates(["anchor", "digest"])
    array = SuffixArray(rows["bytes"].tolist(), length)
    reach = np.zeros(len(array.order), np.int64)
    for common, first, last in array.maximal_repeats(length):
        np.maximum(reach[first : last + 1], common, out=reach[first : last + 1])
    hit = np.flatnonzero(reach)
    first, last = merged(array.order[hit], array.order[hit] + reach[hit])
    owner = np.searchsorted(array.bounds, first, side="right") - 1
    keys = rows[["anchor", "digest"]].to_numpy()[owner]
    return pd.DataFrame({"anchor": keys[:, 0], "digest": keys[:, 1], "first": first - array.bounds[owner], "last": last - array.bounds[owner]})


def merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, as disjoint ranges in order; ranges that only touch stay apart."""
    if not len(begin):
        return begin, end
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    fresh = np.concatenate([[True], begin[1:] >= end[:-1]])
    return begin[fresh], end[np.concatenate([np.flatnonzero(fresh)[1:] - 1, [len(end) - 1]])]


def repeated_ranges(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc, mark, begin, end)``: byte ranges of ``docs(doc, mark, text)`` that occur elsewhere too.

    Their union in a document is every byte covered by a string of ``length``
    bytes that also starts at another place of any document, itself included.
    """
    found = _anchored(docs, length)
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = materialize(found.join(again, "anchor", "left_semi"), "shared-segments")
    kinds = materialize(
        found.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc", "mark", "start", "windows")).alias("at")), "segments"
    )
    variety = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(variety, "anchor").select("anchor", "digest", "kinds", "at.*")
    places = wanted.groupBy("doc", "mark").agg(F.collect_list(F.struct("anchor", "digest", "kinds", "start", "windows")).alias("cuts"))

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch["text"], batch["cuts"]):
                raw = text.encode()
                rows += [(c["anchor"], c["digest"], c["kinds"], raw[c["start"] : c["start"] + c["windows"] + length - 1]) for c in cuts]
            yield pd.DataFrame(rows, columns=["anchor", "digest", "kinds", "bytes"])

    cut = map_frames(docs.join(places, _same_document(docs, places)).select("text", "cuts"), slices, "anchor long, digest long, kinds long, bytes binary")
    cut = materialize(cut, "differing-segments")
    crowded = F.col("kinds") > CROWDED
    total = cut.where(~crowded).agg(F.sum(F.length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_BYTES + 1))
    partly = (
        cut.where(~crowded).groupBy(shard.alias("shard")).applyInPandas(lambda rows: _covered(rows, length), "anchor long, digest long, first long, last long")
    )
    whole = kinds.where("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"), (F.col("at.windows") + length - 1).cast("long").alias("last"))
    known = partly.union(_covered_when_crowded(cut.where(crowded), length)).union(whole)
    known = known.groupBy("anchor", "digest").agg(F.collect_set(F.struct("first", "last")).alias("parts"))
    return found.join(known, ["anchor", "digest"]).select("doc", "mark", "start", F.explode("parts").alias("part")).select(
        "doc", "mark", (F.col("start") + F.col("part.first")).alias("begin"), (F.col("start") + F.col("part.last")).alias("end")
    )


def _covered_when_crowded(cut: DataFrame, length: int) -> DataFrame:
    """What ``_covered`` finds, by counting the hash of every window: no task gathers the segments of an anchor."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, digest, raw in zip(batch["anchor"], batch["digest"], batch["bytes"]):
                marks = [xxhash.xxh3_128_digest(raw[i : i + length]) for i in range(len(raw) - length + 1)]
                yield pd.DataFrame({"anchor": anchor, "digest": digest, "first": np.arange(len(marks)), "window": marks})

    every = map_frames(cut, windows, "anchor long, digest long, first long, window binary")
    again = every.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return every.join(again, "window", "left_semi").select("anchor", "digest", "first", (F.col("first") + length).alias("last"))


def _same_document(a: DataFrame, b: DataFrame):
    return a["doc"].eqNullSafe(b["doc"]) & (a["mark"] == b["mark"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, as_text: bool = False) -> DataFrame:
    """``docs`` plus ``kept`` (the bytes left of the text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    All occurrences of a string of ``length`` bytes that occurs twice go, the
    first one too; matches do not cross documents.  A NULL text counts as
    empty.  Repeated rows are documents like any other, so both lose all text
    of ``length`` bytes or more.  Rows without an id are told apart by their text.
    Columns named like the new ones are replaced.  With ``as_text``, ``kept`` is
    a string, without the characters that were cut in half.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    marked = docs.withColumns({"_doc": F.col(doc_id).cast("long"), "_mark": F.xxhash64(text), "_text": F.coalesce(text, F.lit(""))})
    plain = marked.select(F.col("_doc").alias("doc"), F.col("_mark").alias("mark"), F.col("_text").alias("text"))
    ranges = repeated_ranges(plain, length).groupBy("doc", "mark").agg(F.collect_set(F.struct("begin", "end")).alias("_ranges"))
    ranges = materialize(ranges, "repeated-ranges")

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found in zip(texts, ranges):
            raw, kept, at, spans = value.encode(), [], 0, 0
            if found is not None and len(found):
                pairs = np.array([(r["begin"], r["end"]) for r in found])
                for begin, end in zip(*(side.tolist() for side in merged(pairs[:, 0], pairs[:, 1]))):
                    spans += begin > at or not spans
                    kept.append(raw[at:begin])
                    at = end
            kept.append(raw[at:])
            left = b"".join(kept)
            rows.append((left.decode(errors="ignore") if as_text else left, len(raw), len(raw) - len(left), spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = marked.join(ranges, marked["_doc"].eqNullSafe(ranges["doc"]) & (marked["_mark"] == ranges["mark"]), "left")
    return joined.withColumn("_cut", cut("_text", "_ranges")).select(*(docs[c] for c in docs.columns), "_cut.*")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars`` to match; a character cut in half goes whole."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    # Packed together, no other column can clash with what is added.
    cut = remove_repeats(docs.select("doc_id", "text", F.struct(F.lit(0), *(f"`{c}`" for c in others)).alias("_others")), length=length, as_text=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    whole = cut.select("doc_id", text.alias("text"), *(F.col("_others").getField(c).alias(c) for c in others))
    return whole.withColumn("n_chars", F.length("text").cast("long")).select([f"`{c}`" for c in docs.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur elsewhere are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
