"""Linked accounts and smallest keys against plain Python over the same rows."""

from __future__ import annotations

from itertools import combinations

import pytest

from tableaudit.plans import identity
from tableaudit.sources import read_table


def plain_groups(rows) -> dict[int, tuple[int, int]]:
    """Union by value, one pair of ids after the other."""
    group = {row.id: {row.id} for row in rows}
    owner: dict = {}
    for row in rows:
        card = "".join(c for c in row.cc or "" if c in "0123456789")
        for value in (("email", (row.email or "").strip(" ").lower()), ("card", card)):
            if value[1]:
                one, other = group[row.id], group[owner.setdefault(value, row.id)]
                if one is not other:
                    small, large = sorted((one, other), key=len)
                    large |= small
                    group.update(dict.fromkeys(small, large))
    return {i: (min(members), len(members)) for i, members in group.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_accounts_group_like_plain_union(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_table(spark, data_dir, "registrations").selectExpr("id", "email", "cast(cc as string) as cc").collect()
    found = identity.linked_accounts_job(spark, data_dir).collect()
    assert len(found) == len({r.id for r in rows})
    assert {r.id: (r.group_id, r.group_size) for r in found} == plain_groups(rows)


def test_long_chains_and_empty_values(spark):
    # Made-up contacts: each person shares an email with the one before and a card with the one after.
    chain = [(100 - i, f" P{i // 2}@x.org " if i % 2 else f"p{i // 2}@X.org", f"{(i + 1) // 2 + 10}-0") for i in range(60)]
    rows = [*chain, chain[3], (500, "", None), (501, " ", "--"), (502, None, "n/a")]
    found = identity.linked_accounts(spark.createDataFrame(rows, "id long, email string, cc string")).collect()
    assert {r.id: (r.group_id, r.group_size) for r in found} == {**{100 - i: (41, 60) for i in range(60)}, 500: (500, 1), 501: (501, 1), 502: (502, 1)}
    assert identity.linked_accounts(spark.createDataFrame([], "id long, email string, cc string")).isEmpty()


def plain_keys(rows, columns):
    films = list({tuple(r) for r in rows})
    for size in range(1, len(columns) + 1):
        sets = [s for s in combinations(range(len(columns)), size) if len({tuple(f[i] for i in s) for f in films}) == len(films)]
        if sets and films:
            share = lambda s: sum(all(f[i] is not None for i in s) for f in films) / len(films)
            return {(",".join(columns[i] for i in s), size, round(share(s), 9)) for s in sets}
    return set()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_keys_of_films(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    movies = read_table(spark, data_dir, "movies")
    found = [(r.instance, r.size, round(r.filled, 9)) for r in identity.smallest_keys_job(spark, data_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_keys(movies.collect(), movies.columns)


@pytest.mark.parametrize("rows", [
    [],
    [(1, "a", None)],
    [(1, "a", None), (1, "a", None), (1, "a", ""), (2, "a", None)],
    [(x, y, z) for x in (1, 2) for y in ("a", "A") for z in (None, "")],
])
def test_keys_of_small_tables(spark, rows):
    df = spark.createDataFrame(rows, "`a.b` int, second string, third string")
    assert {(r.instance, r.size, round(r.filled, 9)) for r in identity.smallest_keys(df).collect()} == plain_keys(rows, df.columns)
