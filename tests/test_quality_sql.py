"""Profiles and verifications against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from tableaudit.plans import quality as Q

CASES = [
    (Q.count_rows, Q.REGISTRATION_ROW_COUNT_SQL),
    (Q.count_distinct, Q.MOVIE_GENRE_COUNT_SQL),
    (Q.cached_reuse, Q.MOVIE_ROWS_AND_GENRES_SQL),
    (Q.metric_size, Q.REGISTRATION_SIZE_SQL),
    (Q.metric_completeness, Q.REGISTRATION_COMPLETENESS_SQL),
    (Q.metric_uniqueness, Q.REGISTRATION_UNIQUENESS_SQL),
    (Q.metric_compliance, Q.TOP_RATING_SHARE_SQL),
    (Q.metric_mean, Q.RATING_AND_SALARY_MEANS_SQL),
    (Q.metric_correlation, Q.VOTE_CORRELATION_SQL),
    (Q.analysis_run, Q.MOVIE_ANALYSIS_SQL),
    (Q.profile_table, Q.MOVIE_PROFILE_SQL),
    (Q.metric_records, Q.REGISTRATION_RECORDS_SQL),
    (Q.success_metrics, Q.REGISTRATION_SUCCESS_METRICS_SQL),
    (Q.review_suite_by_category, Q.REVIEW_SUITE_BY_CATEGORY_SQL),
    (Q.check_has_size, Q.SIZE_NONZERO_SQL),
    (Q.check_non_negative, Q.SALARY_NON_NEGATIVE_SQL),
    (Q.check_unique, Q.REVIEW_ID_UNIQUE_SQL),
    (Q.check_complete, Q.EMAIL_COMPLETE_SQL),
    (Q.check_all_complete, Q.ALL_FIELDS_COMPLETE_SQL),
    (Q.default_validations, Q.STOCK_SUITE_SQL),
    (Q.verification_suite, Q.REVIEW_SUITE_SQL),
    (Q.check_status, Q.MOVIE_CHECK_STATUS_SQL),
    (Q.check_results, Q.MOVIE_CHECK_RESULTS_SQL),
    (Q.verification_metrics, Q.MOVIE_VERIFICATION_METRICS_SQL),
    (Q.verification_status, Q.MOVIE_VERIFICATION_STATUS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vote_consistency(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(Q.review_vote_consistency(spark, data_dir), data_dir, Q.VOTE_CONSISTENCY_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (Q.release_date_formats, Q.RELEASE_DATE_FORMATS_SQL),
        (Q.review_value_domains, Q.REVIEW_DOMAINS_SQL),
        (Q.registration_value_formats, Q.REGISTRATION_FORMATS_SQL),
    ],
    ids=["release_date_formats", "review_value_domains", "registration_value_formats"],
)
def test_domain_rules(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)
