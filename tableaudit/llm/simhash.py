"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked.

Every pair of fingerprints within the distance is found.  Fingerprints that
differ in at most ``d`` bits agree on one of ``d + 1`` bit ranges, so only
fingerprints that share the leading bits of a range meet.  Where they meet
they are compared exactly, tile against tile, with exclusive-or and bit
counts; tiles whose bit counts lie further apart than ``d`` are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators.components import components
from tableaudit.llm.frames import map_frames, marked
from tableaudit.sources import materialize
from tableaudit.sources.tables import read_table

#: Fingerprints that meet in one task: chunks of this many are compared pairwise.
CHUNK = 4096
TILE = 512


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as a-z; words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle; a text without words, or none, gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of ``docs(doc_id, text)``, the fingerprint as a signed long."""

    def simhash(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([fingerprint(text, shingle_words) for text in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": prints.view(np.int64)})

    return map_frames(docs, simhash, "doc_id long, fingerprint long")


def close_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``i, j`` of all ``left[i]`` and ``right[j]`` at most ``distance`` bits apart."""
    bits_l, bits_r = np.bitwise_count(left), np.bitwise_count(right)
    order_l, order_r = np.argsort(bits_l, kind="stable"), np.argsort(bits_r, kind="stable")
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for i in range(0, len(left), TILE):
        a = order_l[i : i + TILE]
        low, high = int(bits_l[a[0]]) - distance, int(bits_l[a[-1]]) + distance
        for j in range(0, len(right), TILE):
            b = order_r[j : j + TILE]
            if bits_r[b[-1]] < low or bits_r[b[0]] > high:
                continue
            x, y = np.nonzero(np.bitwise_count(left[a][:, None] ^ right[b][None, :]) <= distance)
            found.append((a[x], b[y]))
    return tuple(np.concatenate(side) for side in zip(*found))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as ``a[i] - b[i]`` do, one per value at most."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[u], root[v])
        new = root.copy()
        np.minimum.at(new, root[u], least)
        np.minimum.at(new, root[v], least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``prints(fingerprint)`` that connect all within ``distance`` bits.

    Each chunk comparison returns a spanning forest of its links, not all
    pairs, so a group of near copies costs a row per fingerprint.  A crowded
    bit range is cut into chunks of bounded size, compared two at a time.
    """
    ranges = distance + 1
    width = 64 // ranges
    prefix = min(width, max(0, (prints.count() // CHUNK).bit_length()))
    places = [F.struct(F.lit(i).alias("range"), F.shiftrightunsigned("fingerprint", (i + 1) * width - prefix).bitwiseAND((1 << prefix) - 1).alias("head")) for i in range(ranges)]
    placed = prints.select("fingerprint", F.explode(F.array(*places)).alias("at")).select("fingerprint", "at.*")
    sizes = placed.groupBy("range", "head").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    dealt = (
        placed.join(sizes, ["range", "head"])
        .select("range", "head", "fingerprint", mine.alias("mine"), other)
        .select("range", "head", "fingerprint", "mine", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values, first = rows["fingerprint"].to_numpy().view(np.uint64), (rows["mine"] == rows["i"]).to_numpy()
        left, right = values[first], values[~first] if rows["i"].iat[0] != rows["j"].iat[0] else values
        i, j = close_pairs(left, right, distance)
        a, b = forest(left[i], right[j])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("range", "head", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents belong together when a chain of fingerprints, each at most
    ``distance`` bits from the next, leads from one to the other;
    ``component_id`` is the smallest id of the group.  NULL and empty texts
    have fingerprint zero and are linked like any other; repeated rows and ids
    keep their rows; a row without an id takes part and may get a NULL group
    when no member has an id.  Other columns of ``docs`` are not read.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(fingerprints(plain, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = components(link_fingerprints(distinct, distance)).toDF("fingerprint", "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: that of smallest id, or any if none has an id.

    Rows are told apart by a number of their own, so a document that comes
    twice under one id, or without an id, leaves one row too.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = materialize(near_duplicate_groups(numbered, doc_id="_row", **options).select(F.col("doc_id").alias("_row"), "component_id"), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row")
    kept = groups.join(numbered.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("_row")
    return marked(numbered, groups.join(kept, "_row", "left_anti").select("_row"), "_copy", "_row").where("not _copy").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, two bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
