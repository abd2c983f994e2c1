"""Text to SentencePiece ids and back, with a Viterbi search over many words at a time.

One step of the search moves all words a character on.  Which substrings are
pieces is looked up by hash in a sorted array, for all words at once, and the
best way to each place leaves a pointer back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tableaudit.sources.tables import read_table

SPACE = "▁"
#: A word takes its leading spaces along; pieces never reach from one word into the next.
WORD = re.compile(r" *[^ ]+| +")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text encoded at a time, characters searched at a time, and words after which a task forgets those not used lately, with their greatest length.
_BYTES, _BLOCK, _REMEMBERED, _SHORT = 1 << 19, 1 << 16, 1 << 17, 32
#: Pairs of pieces whose border was judged, by hash; a newer pair takes an older one's place.
_PAIRS = 1 << 20


class Pieces:
    """The vocabulary of a SentencePiece model, ready for vectorised lookup.

    Segmentation maximises the sum of the model's piece scores.  Where those are
    merge ranks (whole numbers) and not log-likelihoods, the pieces are those
    that merging the best-ranked neighbours first would leave, as the model's
    own library does: then a piece may follow another only if no merge would
    ever cross the border between them, and just one way meets that everywhere.
    A character without a piece, and a literal ``▁``, become byte pieces, so that
    decoding restores every text exactly.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.raw = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([byte])
        plain = {p.replace(SPACE, " "): i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for p in [model.id_to_piece(i)]}
        # Piece 0 is never plain, so 0 stands for the beginnings of pieces.
        self.keys, self.ids = self._table({piece[:n]: 0 for piece in plain for n in range(1, len(piece) + 1)} | plain)
        self.whole_keys, self.whole_ids = self._table(plain)
        scores = np.full(len(ids), -np.inf)
        scores[list(plain.values())] = [model.get_score(i) for i in plain.values()]
        finite = scores[np.isfinite(scores)]
        self.scores, self.longest = scores, max(map(len, plain))
        self.unknown = float(finite.min()) * 100
        self.ranked = bool((np.floor(finite) == finite).all())
        if self.ranked:
            self._rank(plain)
            self.judged, self.verdicts = np.full(_PAIRS, -1), np.zeros(_PAIRS, bool)
        self.remembered: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    @classmethod
    def _table(cls, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array([cls._hash(p) for p in known], np.uint64)
        order = np.argsort(keys)
        return keys[order], np.array(list(known.values()), np.int32)[order]

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * int(_BASE) + ord(char) + 1) % 2**64
        return value

    def _rank(self, plain: dict[str, int]) -> None:
        """What ``_follows`` needs of each piece: when it is merged, from which halves, its hash and the hash's shift."""
        size = len(self.scores)
        self.merged = np.where(np.isfinite(self.scores), -self.scores, 0.0)
        self.left, self.right = np.zeros(size, np.int32), np.zeros(size, np.int32)
        self.hashes, self.shifts = np.zeros(size, np.uint64), np.ones(size, np.uint64)
        for piece, i in plain.items():
            self.hashes[i], self.shifts[i] = self._hash(piece), pow(int(_BASE), len(piece), 2**64)
            if len(piece) == 1:
                self.merged[i] = -1.0
                continue
            parts = list(piece)
            while len(parts) > 2:
                joined = [plain.get(a + b) for a, b in zip(parts, parts[1:])]
                best = min((self.merged[j], at) for at, j in enumerate(joined) if j is not None and j != i) if any(j is not None and j != i for j in joined) else None
                if best is None:
                    break
                parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
            halves = [plain.get(part, 0) for part in parts]
            if len(parts) == 2 and all(halves):
                self.left[i], self.right[i] = halves
            else:
                self.scores[i] = -np.inf  # merging never makes this piece

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When ``a`` and ``b`` side by side would merge; never if no piece is made of both."""
        keys = self.hashes[a] * self.shifts[b] + self.hashes[b]
        found = np.minimum(np.searchsorted(self.whole_keys, keys), len(self.whole_keys) - 1)
        return np.where(self.whole_keys[found] == keys, self.merged[self.whole_ids[found]], np.inf)

    def _follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces ``a`` and ``b`` alone.

        Merges are taken back one by one, the latest first.  Whatever two
        pieces then meet at the border must not have merged before that.
        """
        fine = np.ones(len(a), bool)
        places, until, first = np.arange(len(a)), np.full(len(a), np.inf), np.zeros(len(a), bool)
        while len(places):
            met = self._joined(a, b)
            # Of equal merges the left one comes first; ``first`` says that the one across the border is that.
            crossed = (met < until) | (met == until) & first & np.isfinite(met)
            fine[places[crossed]] = False
            late_a, late_b = self.merged[a], self.merged[b]
            on = ~crossed & (np.maximum(late_a, late_b) >= 0)
            places, a, b, late_a, late_b = places[on], a[on], b[on], late_a[on], late_b[on]
            first = late_b >= late_a
            until = np.maximum(late_a, late_b)
            a, b = np.where(first, a, self.right[a]), np.where(first, self.left[b], b)
        return fine

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_follows`` for pairs of which most have been seen before."""
        pairs = a.astype(np.int64) * len(self.scores) + b
        at = (pairs * 0x9E3779B97F4A7C1 >> 20) & (_PAIRS - 1)
        fine = self.verdicts[at]
        new = np.flatnonzero(self.judged[at] != pairs)
        if len(new):
            pairs, first, again = np.unique(pairs[new], return_index=True, return_inverse=True)
            fresh = new[first]
            verdicts = self._follows(a[fresh], b[fresh])
            fine[new] = verdicts[again]
            # Two new pairs may share a place, so keys and verdicts are stored for the same one.
            places, last = np.unique(at[fresh], return_index=True)
            self.judged[places], self.verdicts[places] = pairs[last], verdicts[last]
        return fine

    def _edges(self, chars: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where pieces start, their lengths and ids, the longest first; a character without a piece has an id below 0."""
        places, hashes, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
        for length in range(1, self.longest + 1):
            hashes = hashes * _BASE + chars[places + length - 1] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            on = self.keys[at] == hashes
            ids = np.where(on, self.ids[at], 0)
            if length == 1:
                ids = np.where(ids > 0, ids, -1 - chars.astype(np.int64))
            piece = (ids < 0) | (ids > 0) & np.isfinite(self.scores[ids])
            found.append((places[piece], np.full(np.count_nonzero(piece), length), ids[piece]))
            on &= rest[places] > length
            places, hashes = places[on], hashes[on]
            if not len(places):
                break
        return tuple(np.concatenate(column) for column in zip(*found[::-1]))

    def _search(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers."""
        sizes = np.array([len(word) for word in words])
        ends = np.cumsum(sizes)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        firsts = np.repeat(ends - sizes, sizes)
        starts, lengths, ids = self._edges(chars, np.repeat(ends, sizes) - np.arange(len(chars)))
        # Place ``i`` is the one behind character ``i``; what starts a word has nothing before it.
        done = starts + lengths - firsts[starts]
        order = np.argsort(done.astype(np.min_scalar_type(sizes.max())), kind="stable")
        starts, lengths, ids, opening = starts[order], lengths[order], ids[order], (starts == firsts[starts])[order]
        places = starts + lengths - 1
        best, back, last = np.full(len(chars), -np.inf), np.zeros(len(chars), np.int64), np.zeros(len(chars), np.int32)
        steps = np.cumsum(np.bincount(done)).tolist()
        for first, end in zip(steps, steps[1:]):
            piece, place, length, opens = ids[first:end], places[first:end], lengths[first:end], opening[first:end]
            before = np.where(opens, 0, last[starts[first:end] - 1])
            if self.ranked:
                fine = opens | (before != 0)
                both = np.flatnonzero((piece > 0) & (before > 0))
                fine[both] = self._may_follow(before[both], piece[both])
                chosen = np.flatnonzero(fine)
            else:
                ways = np.where(opens, 0.0, best[starts[first:end] - 1]) + np.where(piece > 0, self.scores[piece], self.unknown)
                chosen = np.argsort(ways, kind="stable")
                best[place[chosen]] = ways[chosen]
            # Of several ways to a place, the last one written stays.
            back[place[chosen]], last[place[chosen]] = length[chosen], piece[chosen]
        taken, at = np.zeros(len(chars), bool), ends - 1
        while len(at):
            taken[at] = True
            before = at - back[at]
            at = before[before >= firsts[at]]
        steps, counts = last[taken], np.cumsum(taken)[ends - 1]
        flat, cuts = steps.tobytes(), (counts * 4).tolist()
        rows = [flat[first:end] for first, end in zip([0, *cuts], cuts)]
        for i in np.unique(np.searchsorted(counts, np.flatnonzero(steps < 0), "right")).tolist():
            rows[i] = self._bytes(np.frombuffer(rows[i], np.int32))
        return rows

    def _bytes(self, ids: np.ndarray) -> bytes:
        return np.array([j for i in ids.tolist() for j in ([i] if i >= 0 else [self.byte_ids[b] for b in chr(-1 - i).encode()])], np.int32).tobytes()

    def segment(self, words: set[str]) -> dict[str, np.ndarray]:
        """The ids of each word."""
        return {word: np.frombuffer(ids, np.int32) for word, ids in self._segment(words).items()}

    def _segment(self, words: set[str]) -> dict[str, bytes]:
        ordered = sorted(words, key=len)
        found: dict[str, bytes] = {}
        blocks = np.cumsum([len(word) for word in ordered]) // _BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(ordered)] if ordered else []
        for first, last in zip(cuts, cuts[1:]):
            part = ordered[first:last]
            found.update(zip(part, self._search(part)))
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The ids of each text; none for None, an empty list for an empty text."""
        split = [WORD.findall(" " + t) if t else [] for t in texts]
        if len(self.remembered) > _REMEMBERED:
            self.remembered, self.before = {}, self.remembered
        new = set().union(*split) - self.remembered.keys()
        again = new & self.before.keys()
        self.remembered.update((word, self.before[word]) for word in again)
        self.remembered.update(self._segment(new - again))
        get = self.remembered.__getitem__
        encoded = [None if t is None else np.frombuffer(b"".join(map(get, words)), np.int32) for t, words in zip(texts, split)]
        # Long words seldom come back, and a text without spaces is one word.
        for word in new:
            if len(word) > _SHORT:
                del self.remembered[word]
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text that gave ``ids``."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py().decode(errors="replace")

    def decode_all(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The texts, in UTF-8, that gave lists of ids; none for none."""
        # Taken one after another, the pieces already lie in memory as the texts do.
        taken = pa.array(self.raw, pa.binary()).take(ids.values)
        places = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset :][ids.offsets.to_numpy()]
        # Each text comes after the space that was put before it.
        cuts = np.append(np.stack([places[:-1], np.minimum(places[:-1] + 1, places[1:])], axis=1).ravel(), places[-1])
        both = pa.Array.from_buffers(pa.binary(), 2 * len(ids), [None, pa.py_buffer(cuts), taken.buffers()[2]])
        return both.take(pa.array(np.arange(1, 2 * len(ids), 2), mask=ids.is_null().to_numpy(zero_copy_only=False)))


def with_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of the text, and ``decoded``, the text they give back.

    NULL texts have NULL in both, empty texts no ids.  Columns of these names
    are replaced.
    """
    pieces = Pieces(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()) // _BYTES
            starts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
            for first, last in zip(starts, starts[1:]):
                part = batch.slice(first, last - first)
                ids = pieces.encode(part.column(text).to_pylist())
                lists = pa.array(ids, pa.list_(pa.int32()))
                decoded = pieces.decode_all(lists).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, decoded], [*part.schema.names, "piece_ids", "decoded"])

    kept = docs.drop("piece_ids", "decoded")
    return kept.mapInArrow(encode, StructType([*kept.schema, StructField("piece_ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and the text decoded from them."""
    return with_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), default_model()).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")
