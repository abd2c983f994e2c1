"""Benchmark items that leaked into a corpus, word for word or nearly so.

Every run of words as long as an item is a window.  A window that shares no
shingle with any item cannot be like one, so only windows around a shared
shingle get a SimHash; an index over blocks of the items' hashes finds all
items within the bit radius, and the shingles themselves decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.frames import map_frames
from tableaudit.sources import materialize
from tableaudit.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Texts that share 0.8 of their shingles differ in 10 of 64 bits on average, rarely in more than 15.
RADIUS = 15
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 1000
BLOCK_BITS = 16

WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingle_hashes(words: list[str]) -> np.ndarray:
    """A hash for each run of ``SHINGLE`` words."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    total = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        total = (total ^ hashes[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def window_fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of every run of ``size`` shingles: a bit is set if over half of them have it."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits((sums[size:] - sums[:-size]) * 2 > size, axis=1, bitorder="little").view(np.uint64).ravel()


class HammingIndex:
    """Finds all values within ``radius`` bits of a query.

    Two words that close differ in at most ``radius // 4`` bits in one of
    their four blocks, so each value is filed under every block content that
    near to its own.
    """

    def __init__(self, values: np.ndarray, radius: int):
        self.values, self.radius = values, radius
        masks = np.array([sum(1 << b for b in bits) for n in range(radius // 4 + 1) for bits in combinations(range(BLOCK_BITS), n)], np.uint16)
        self.blocks = []
        for block in values.view(np.uint16).reshape(-1, 4).T:
            keys = (block[:, None] ^ masks[None, :]).ravel()
            order = np.argsort(keys, kind="stable")
            self.blocks.append((np.searchsorted(keys[order], np.arange((1 << BLOCK_BITS) + 1)), (order // len(masks)).astype(np.int32)))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Rows ``(query, value)``, positions of all pairs within the radius."""
        found = []
        for block, (offsets, filed) in zip(queries.view(np.uint16).reshape(-1, 4).T, self.blocks):
            first, sizes = offsets[block], offsets[block.astype(np.int64) + 1] - offsets[block]
            query = np.repeat(np.arange(len(queries)), sizes)
            value = filed[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]
            near = np.bitwise_count(queries[query] ^ self.values[value]) <= self.radius
            found.append(query[near] * len(self.values) + value[near])
        return np.stack(np.divmod(np.unique(np.concatenate(found)), len(self.values)), axis=1)


class ItemSearch:
    """Looks for a set of items in texts, one text at a time."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(item, words) for item, text in items if len(words := words_of(text)) >= SHINGLE]
        self.ids = [item for item, _ in texts]
        self.numbers = {word: n for n, word in enumerate(sorted({w for _, words in texts for w in words}), 1)}
        self.shingles = [np.unique(shingle_hashes(words), return_counts=True) for _, words in texts]
        self.known = np.unique(np.concatenate([self._codes(words) for _, words in texts] or [np.empty(0, np.uint64)]))
        self.sizes = np.array([len(words) - SHINGLE + 1 for _, words in texts])
        prints = [window_fingerprints(shingle_hashes(words), size) for (_, words), size in zip(texts, self.sizes)]
        self.index = HammingIndex(np.concatenate([*prints, np.empty(0, np.uint64)]), RADIUS)

    def _codes(self, words: list[str]) -> np.ndarray:
        """A code for each shingle made of the items' words; zero for all others."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        codes = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        complete = np.ones(len(codes), bool)
        for i in range(SHINGLE):
            part = numbers[i : i + len(codes)]
            codes = codes * np.uint64(0x9E3779B97F4A7C15) + part
            complete &= part > 0
        return np.where(complete, codes | np.uint64(1), 0)

    def find(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """``(item, similarity, first word, words)`` of the best window for each item found."""
        words = words_of(text)
        codes = self._codes(words)
        shared = np.flatnonzero(codes)
        places = np.searchsorted(self.known, codes[shared])
        shared = shared[self.known[np.minimum(places, len(self.known) - 1)] == codes[shared]] if len(self.known) else shared[:0]
        if not len(shared):
            return []
        hashes = shingle_hashes(words)
        best: dict[int, tuple[float, int, int]] = {}
        for size in np.unique(self.sizes).tolist():
            size_here = min(size, len(hashes))
            near = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(near, np.maximum(shared - size_here + 1, 0), 1)
            np.add.at(near, np.minimum(shared + 1, len(hashes)), -1)
            starts = np.flatnonzero(np.cumsum(near)[: len(hashes) - size_here + 1])
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                if not len(run):
                    continue
                prints = window_fingerprints(hashes[run[0] : run[-1] + size_here], size_here)
                pairs = self.index.search(prints)
                for query, n in pairs[self.sizes[pairs[:, 1]] == size].tolist():
                    start = int(run[0]) + query
                    likeness = weighted_similarity(hashes[start : start + size_here], *self.shingles[n])
                    if likeness >= SIMILARITY and likeness > best.get(n, (0,))[0]:
                        best[n] = likeness, start, size_here + SHINGLE - 1
        return [(self.ids[n], *match) for n, match in sorted(best.items())]


def weighted_similarity(window: np.ndarray, shingles: np.ndarray, counts: np.ndarray) -> float:
    """Shared over all shingles, each as often as it occurs."""
    own, times = np.unique(window, return_counts=True)
    _, i, j = np.intersect1d(own, shingles, assume_unique=True, return_indices=True)
    shared = int(np.minimum(times[i], counts[j]).sum())
    return shared / (len(window) + int(counts.sum()) - shared)


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)``: where ``items(item_id, text)`` stand in ``docs``.

    A match is a window of an item's length, in words, that shares at least
    0.8 of its five-word shingles with the item, repeats counted; the best
    window is returned.  Case and punctuation do not matter.  Items of fewer
    than five words give no match, being too short to tell from chance; NULL
    and empty texts match nothing; repeated rows match each on its own.
    """
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = []
    for n in range(passes):
        part = items.where(F.pmod(F.hash("item_id", "text"), F.lit(passes)) == n).select("item_id", "text")
        search = ItemSearch([tuple(row) for row in part.collect()])

        def look(batches: Iterator[pd.DataFrame], search=search) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, *match) for doc, value in zip(batch["doc_id"], batch["text"]) for match in search.find(value)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        found.append(map_frames(plain, look, "doc_id long, item_id long, similarity double, first_word long, n_words long"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents of ``docs`` in which no item was found."""
    leaked = materialize(find_items(docs, items).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and likeness."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
