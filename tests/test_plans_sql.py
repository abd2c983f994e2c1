"""Relational, nested, landing and storage jobs against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from tableaudit.plans import basics as B
from tableaudit.plans import deliveries as D
from tableaudit.plans import landing as L
from tableaudit.plans import profiles as P
from tableaudit.plans import storage as S

CASES = [
    (B.records_table, B.FILE_RECORDS_SQL, False),
    (B.sql_view, B.EARLY_FILES_SQL, False),
    (B.derive_columns, B.DERIVED_FILE_COLUMNS_SQL, False),
    (B.format_rows, B.EARLY_FILE_LINES_SQL, False),
    (B.sort_rows, B.PATHS_BY_ARRIVAL_SQL, True),
    (B.project_alias, B.REGISTRATIONS_WITH_ALIASES_SQL, False),
    (B.filter_compare, B.LOW_RATED_REVIEWS_SQL, False),
    (B.limit_rows, B.FIRST_TWENTY_REVIEWS_SQL, True),
    (B.distinct_rows, B.DISTINCT_REGISTRATIONS_SQL, False),
    (B.union_all, B.CSV_REGISTRATIONS_SQL, False),
    (B.sql_records_job, B.FILE_RECORDS_SQL, False),
    (P.flatten_paths, P.CHOSEN_PROFILE_PATHS_SQL, False),
    (P.map_key_discovery, P.ATTRIBUTE_KEYS_SQL, False),
    (P.map_to_columns, P.CHOSEN_ATTRIBUTE_COLUMNS_SQL, False),
    (P.nested_profile, P.FLAT_PROFILE_COMPLETENESS_SQL, False),
    (P.full_name, P.FULL_NAMES_SQL, False),
    (P.name_components, P.NAME_COMPONENTS_SQL, False),
    (L.discover_batch_files, L.NEXT_BATCH_FILES_SQL, False),
    (L.ledger_metric_history, L.METRIC_HISTORY_SQL, False),
    (L.ledger_failures, L.FAILED_CONSTRAINTS_SQL, False),
    (L.file_arrival_report, L.FILE_ARRIVAL_SQL, False),
    (L.profile_by_location, L.LOCATION_COMPLETENESS_SQL, False),
    (L.uniqueness_violations, L.REPEATED_IDS_SQL, False),
    (L.csv_header_drift, L.HEADER_DRIFT_SQL, False),
    (S.sink_parquet_overwrite, S.REGISTRATIONS_ONCE_SQL, False),
    (S.sink_json_append, S.MOVIE_REPORT_TWICE_SQL, False),
]


@pytest.mark.parametrize(
    "query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES]
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql, ordered=ordered)


ADDED = [
    (L.ledger_metric_drift, L.METRIC_DRIFT_SQL),
    (L.late_registrations, L.LATE_REGISTRATIONS_SQL),
    (L.batch_profile_comparison, L.BATCH_COMPARISON_SQL),
    (L.duplicate_rows_by_location, L.DUPLICATE_ROWS_SQL),
    (L.profile_by_sender, L.SENDER_COMPLETENESS_SQL),
    (D.resent_files, D.RESENT_FILES_SQL),
    (D.reference_integrity_job, D.REFERENCE_INTEGRITY_SQL),
]


@pytest.mark.parametrize("query,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_added_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)
