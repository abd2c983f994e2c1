"""Queries with nested results against reference SQL, compared by content."""

from __future__ import annotations

import pytest

from compare import assert_same_nested
from tableaudit.plans import landing as L
from tableaudit.plans import profiles as P
from tableaudit.plans import storage as S

CASES = [
    (S.scan_parquet, S.LEDGER_WITHOUT_METRIC_SQL),
    (S.sink_parquet_append, S.LEDGER_TWICE_SQL),
    (S.sink_avro_append, S.LEDGER_TWICE_SQL),
    (L.ledger_bootstrap, L.LEDGER_WITH_SEEDS_SQL),
    (L.ledger_latest_state, L.LATEST_LEDGER_ROWS_SQL),
    (P.latest_per_key, P.NEWEST_PROFILE_VERSIONS_SQL),
    (P.flatten_structs, P.FLAT_PROFILES_SQL),
    (P.char_position_map, P.LAST_NAME_LETTERS_SQL),
    (P.name_struct, P.NAME_RECORDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_nested_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_nested(query(spark, data_dir), data_dir, sql)
