"""Nested documents per user against plain Python over the same tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from compare import duck, norm
from tableaudit.plans import profiles


def null_first(value):
    """A sort key by which NULL comes first at every depth."""
    if isinstance(value, tuple):
        return (1, tuple(map(null_first, value)))
    return (0,) if value is None else (1, value.encode() if isinstance(value, str) else value)


def plain(value):
    return tuple(map(plain, value.values())) if isinstance(value, dict) else norm(value)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_hold_everything_known_of_a_user(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    expected = []
    for query in (
        "SELECT id, registration_dttm, CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL ELSE concat_ws(' ', first_name, last_name) END, email, country FROM registrations",
        "SELECT user_id, updated_at, contact FROM user_profiles",
        "SELECT customer_id, review_date, review_id, product_id, star_rating FROM reviews",
    ):
        found = defaultdict(set)
        for key, *entry in con.sql(query).fetchall():
            found[key].add(tuple(map(plain, entry)))
        expected.append(found)
    documents = profiles.user_documents_job(spark, data_dir)
    assert "postal.code" in documents.schema.simpleString()
    rows = {r["id"]: tuple(norm(part) for part in r[1:]) for r in documents.collect()}
    assert rows == {key: tuple(tuple(sorted(part.get(key, ()), key=null_first)) for part in expected) for key in expected[0]}
