"""Enhanced suffix arrays over many byte strings, and the repeats they show."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position of ``data`` on, the same wherever those bytes stand."""
    falling, rising = _powers(_INVERSE, len(data)), _powers(_FACTOR, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * falling, out=sums[1:])
    # A string's sum holds a power that depends on its place; the rising power takes it out.
    hashes = (sums[size:] - sums[:-size]) * rising[: len(data) - size + 1]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes


def _powers(factor: int, count: int) -> np.ndarray:
    steps = np.full(count, factor, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class SuffixArray:
    """The sorted suffixes of byte strings, with the prefix each has in common with the next.

    No suffix runs past its string.  Held are the suffixes that can begin a
    maximal repeat of ``least`` bytes or more: their first ``least`` bytes
    occur again, and not always after the same byte.
    """

    def __init__(self, strings: list[bytes], least: int):
        sizes = np.array([len(s) for s in strings], np.int64)
        raw = b"".join(strings)
        self.bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.ends = np.repeat(self.bounds[1:], sizes)
        data = np.frombuffer(raw, np.uint8)
        self.before = np.concatenate([[-1], data[:-1].astype(np.int16)])[: len(data)]
        self.before[self.bounds[:-1][sizes > 0]] = -1
        starts = self._candidates(data, least)
        ends = self.ends[starts].tolist()
        order = sorted(zip(starts.tolist(), ends), key=lambda place: raw[place[0] : place[1]])
        self.order = np.array([place[0] for place in order], np.int64)
        self.common = self._common(raw, self.order[:-1], self.order[1:])

    def _candidates(self, data: np.ndarray, least: int) -> np.ndarray:
        starts = np.flatnonzero(self.ends - np.arange(len(data)) >= least)
        if not len(starts):
            return starts
        hashes = substring_hashes(data, least)[starts]
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        before = self.before[starts]
        low, high = np.minimum.reduceat(before, first), np.maximum.reduceat(before, first)
        sizes = np.diff(first, append=len(starts))
        return starts[np.repeat((sizes > 1) & ((low < 0) | (low < high)), sizes)]

    def _common(self, raw: bytes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes at ``a`` and ``b`` have in common."""
        padded = np.frombuffer(raw + bytes(8), np.uint8)
        words = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))
        most = np.minimum(self.ends[a] - a, self.ends[b] - b) if len(a) else np.empty(0, np.int64)
        length, on = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(on):
            differ = words[a[on] + length[on]] ^ words[b[on] + length[on]]
            lowest = differ & (~differ + np.uint64(1))
            length[on] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
            on = on[(differ == 0) & (length[on] < most[on])]
        return np.minimum(length, most)

    def maximal_repeats(self, least: int) -> Iterator[tuple[int, int, int]]:
        """``(length, first, last)``: the suffixes ``order[first..last]`` are all that begin with a string of ``length`` bytes.

        Scans the common-prefix intervals with a stack.  An interval is given
        out only if its occurrences differ in the byte before them, or one
        begins its string; otherwise a longer repeat, one byte further left,
        holds them all.
        """
        edges = np.flatnonzero(self.common >= least)
        for run in np.split(edges, np.flatnonzero(np.diff(edges) > 1) + 1) if len(edges) else ():
            first = int(run[0])
            lefts = self.before[self.order[first : int(run[-1]) + 2]].tolist()
            stack: list[list[int]] = []
            for i, height in enumerate([*self.common[run].tolist(), 0]):
                start, left = i, lefts[i]
                while stack and stack[-1][0] > height:
                    length, start, inner = stack.pop()
                    left = inner if inner == left else -1
                    if left < 0:
                        yield length, first + start, first + i
                if height and stack and stack[-1][0] == height:
                    stack[-1][2] = left if stack[-1][2] == left else -1
                elif height:
                    stack.append([height, start, left])
