"""Shards, whitening and shared openings against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableaudit.llm import eigen, prefix_trie, sharding, whitening

# ------------------------------------------------------------------ shards


def sizes_and_slots(df) -> dict[int, tuple[int, list[int]]]:
    found = defaultdict(lambda: [0, []])
    for row in df.collect():
        found[row["shard"]][0] += len((row["text"] or "").encode()) + 1
        found[row["shard"]][1].append(row["slot"])
    return {shard: (size, sorted(slots)) for shard, (size, slots) in found.items()}


def test_shards_are_even_and_lose_nothing(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 200), "clash") for i in range(3000)] + [(None, None, None), (5000, "", None), (7, "again", "x"), (7, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    out = sharding.equal_shards(docs, 5)
    assert Counter((r["doc_id"], r["text"]) for r in out.collect()) == Counter(r[:2] for r in rows)
    found = sizes_and_slots(out)
    mean = sum(size for size, _ in found.values()) / 5
    assert sorted(found) == list(range(5))
    assert all(abs(size - mean) <= 401 + 0.01 * mean and slots == list(range(len(slots))) for size, slots in found.values())


def test_equal_texts_share_a_shard_unless_too_many(spark):
    rows = [(i, f"text {i // 3}") for i in range(3000)]
    shards = defaultdict(set)
    for row in sharding.equal_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect():
        shards[row["text"]].add(row["shard"])
    assert all(len(found) == 1 for found in shards.values())
    crowd = spark.createDataFrame([(i, "same" if i % 3 else f"text {i}") for i in range(6000)], "doc_id long, text string")
    sizes = [size for size, _ in sizes_and_slots(sharding.equal_shards(crowd, 8)).values()]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)


def test_boundaries_match_sorted_rows(spark):
    rng = random.Random(2)
    rows = [(rng.getrandbits(rng.choice((20, 40, 63))), rng.randint(1, 50)) for _ in range(2000)]
    least = sharding.boundaries(spark.createDataFrame(rows, "key long, size long"), 7, tolerance=0)
    total = sum(size for _, size in rows)
    for number, key in enumerate(least, 1):
        assert abs(sum(size for k, size in rows if k < key) - total * number / 7) <= 25
    assert sharding.boundaries(spark.createDataFrame([], "key long, size long"), 7) == []


def test_few_and_no_documents_are_sharded(spark):
    one = spark.createDataFrame([(1, "a" * 100_000)], "doc_id long, text string")
    assert [row["slot"] for row in sharding.equal_shards(one, 8).collect()] == [0]
    assert sharding.equal_shards(one.limit(0), 8).collect() == []


# --------------------------------------------------------------- whitening


@pytest.mark.parametrize("variances", [[9, 4, 1, 0.25], [5, 5, 5, 1, 1], [2] * 20 + [1] * 10, [1, 1e-3, 1e-6, 0, 0], [0, 0], [3]])
def test_components_match_a_full_decomposition(variances):
    rng = np.random.default_rng(3)
    axes = np.linalg.qr(rng.standard_normal((len(variances), len(variances))))[0]
    matrix = axes @ np.diag(np.array(variances, float)) @ axes.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = eigen.leading_components(matrix, 16)
    assert np.allclose(values, sorted([v for v in variances if v], reverse=True)[:16], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * max(variances + [1]))


def test_inertia_counts_eigenvalues():
    a = np.random.default_rng(4).standard_normal((30, 30))
    a = a + a.T
    exact = np.linalg.eigvalsh(a)
    shape = eigen.tridiagonal(a)
    assert all(eigen.count_above(*shape, s) == (exact > s).sum() for s in np.linspace(-12, 12, 49))


def test_whitened_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20)) * 0.3).round(3).tolist()
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [0.5] * 3]
    rows = [(i, v, "kept") for i, v in enumerate([*good, *good[:1] * 200, *odd])]
    out, model, error = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string"))
    found = {row["vec_id"]: row for row in out.collect()}
    x = np.floor(np.array(good) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    away = fit - sums / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    exact = (x - sums / n) @ axes[:, :-17:-1] / np.sqrt(values[:-17:-1])
    assert sorted(found) == list(range(500)) and model.n == n and error < 1e-10
    got = np.array([found[i]["whitened"] for i in range(300)])
    assert np.allclose(got * np.sign((got * exact).sum(axis=0)), exact, atol=1e-7)
    assert [found[i]["deviation"] for i in range(300)] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    out, _, error = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema))
    assert [(r["whitened"], r["deviation"]) for r in out.collect()] == [([], 0)] * 2 and error == 0
    assert whitening.whiten(spark.createDataFrame([], schema))[0].collect() == []


def test_huge_entries_do_not_overflow(spark):
    out, _, _ = whitening.whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [-1e300, 2.0])], "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: r["deviation"] for r in out.collect()} == {1: None, 2: 0, 3: None}


# --------------------------------------------------------- shared openings


def brute_force(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node of the trie by comparing whole openings."""
    members = defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, ids in members.items():
        under = [m for m in members if m[: len(node)] == node]
        ends = ",".join(str(c) for c in ids if len(convs[c]) == len(node))
        rows.append(
            (
                ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                sum(len(m) == len(node) + 1 for m in under),
                sum(not any(o[: len(m)] == m and len(o) == len(m) + 1 for o in under) for m in under),
                sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in under if m),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda r: r[:2])


def made_up_turns(seed: int, convs: int, words: list[str]) -> list[tuple]:
    """Invented chat turns with many shared openings, NULL parts and unordered rows."""
    rng = random.Random(seed)
    rows = [(c, t if t else None, rng.choice(["user", None]), rng.choice(words)) for c in range(convs) for t in range(rng.randint(1, 6))]
    rng.shuffle(rows)
    return rows


def conversations_of(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        found[conv].append((role or "", text or ""))
    return found


TURNS = "conv_id long, turn long, role string, text string, depth string"


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_openings_match_brute_force(spark, partitions):
    rows = made_up_turns(6, 120, ["a", "bb", "é" * 128, "", None])
    rows += [(1000 + i, t, "user", "hot") for i in range(60) for t in range(3)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
        found = prefix_trie.shared_openings(prefix_trie.as_sequences(turns)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == brute_force(conversations_of(rows))


def test_openings_are_taken_from_the_first_of_five(spark):
    rows = [r for r in made_up_turns(7, 60, ["a", "b", "c"]) if r[0] not in (10, 20)]
    convs = conversations_of(rows)
    expected = {}
    for c in convs:
        taken = zlib.crc32(str(c).encode()) % 9
        expected[c] = convs.get(c - c % 5, [])[:taken] + convs[c][taken:]
    turns = spark.createDataFrame([(*r, None) for r in rows], TURNS)
    found = prefix_trie.shared_openings(prefix_trie.rebuilt(prefix_trie.as_sequences(turns))).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == brute_force(expected)


def test_no_conversations_have_no_openings(spark):
    assert prefix_trie.shared_openings(prefix_trie.as_sequences(spark.createDataFrame([], TURNS))).collect() == []


def test_long_conversations_keep_all_turns(spark):
    turns = spark.range(3000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    nodes = prefix_trie.shared_openings(prefix_trie.as_sequences(turns))
    assert nodes.count() == 3001 and nodes.agg(F.max("depth")).first()[0] == 3000
