"""Physical plans: no Python in any job, one scan where one is enough."""

from __future__ import annotations

import pytest

from tableaudit.plans import basics, landing, profiles, quality, storage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

QUERIES = [
    getattr(module, name)
    for module, names in [
        (quality, ["default_validations", "validation_records", "verification_suite",
                   "metric_uniqueness", "analysis_run", "review_analysis_job",
                   "approx_distinct_customers_by_product", "review_suite_by_category",
                   "profile_table", "check_results", "review_vote_consistency",
                   "review_value_domains", "release_date_formats",
                   "registration_value_formats"]),
        (profiles, ["flatten_structs", "flatten_paths", "map_to_columns", "nested_profile",
                    "latest_per_key", "name_struct", "char_position_map"]),
        (basics, ["derive_columns", "format_rows", "sort_rows", "limit_rows",
                  "distinct_rows", "union_all", "project_alias"]),
        (landing, ["audit_record", "profile_by_location", "uniqueness_violations",
                   "file_arrival_report", "discover_batch_files", "ledger_failures",
                   "ledger_metric_history", "ledger_latest_state", "csv_header_drift",
                   "ledger_metric_drift", "late_registrations", "profile_by_sender",
                   "duplicate_rows_by_location", "batch_profile_comparison"]),
        (storage, ["scan_parquet"]),
    ]
    for name in names
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_stock_suite_reads_the_table_once(spark, sf001):
    plan = plan_text(quality.default_validations(spark, sf001))
    assert plan.count("FileScan") == 1
    assert "Exchange SinglePartition" in plan and "partial_count" in plan


def test_uniqueness_is_one_keyed_shuffle_per_column_set(spark, sf001):
    plan = plan_text(quality.metric_uniqueness(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 3


def test_newest_versions_limit_before_the_shuffle(spark, sf001):
    plan = plan_text(profiles.latest_per_key(spark, sf001))
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:]


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = plan_text(basics.filter_compare(spark, sf001))
    assert "PushedFilters: [IsNotNull(star_rating), LessThan(star_rating,3)]" in plan
    assert "ReadSchema: struct<review_id:string,product_id:string,star_rating:int>" in plan


def test_stock_suite_shares_its_aggregates(spark, sf001):
    plan = plan_text(quality.default_validations(spark, sf001))
    partial = [line for line in plan.split("\n") if "partial_count" in line][0]
    # One row count for all sixteen metrics, one count per column, one rule.
    assert partial.count("partial_count(1)") == 1
    assert partial.count("partial_count(") == 16
