"""Profiles and verifications of the registration, movie and review tables.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  All of them are one shared aggregation per table (plus one
frequency aggregation per uniqueness metric), evaluated by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators.analyzers import (
    ApproxCountDistinct,
    Completeness,
    Compliance,
    Correlation,
    Mean,
    Size,
    Uniqueness,
)
from tableaudit.operators.checks import ERROR, WARNING, Check, default_checks, verify
from tableaudit.operators.metrics import profile, run_analysis
from tableaudit.plans.sqlbits import (
    IS_ONE,
    POSITIVE,
    completeness_sql,
    compliance_sql,
    correlation_sql,
    mean_sql,
    metric_row,
    profile_rows,
    report_sql,
    size_sql,
    union,
    uniqueness_sql,
)
from tableaudit.sources.tables import read_table

# The thirteen user columns of a registration file, in file column order.
USER_COLUMNS = (
    "registration_dttm",
    "id",
    "first_name",
    "last_name",
    "email",
    "gender",
    "ip_address",
    "cc",
    "country",
    "birthdate",
    "salary",
    "title",
    "comments",
)


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


# ---------------------------------------------------------------- checks


def check_has_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registration table is not empty."""
    check = Check(ERROR, "Size nonzero").has_size("{v} > 0")
    return verify(_registrations(spark, data_dir), [check]).report()


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """No salary is negative; NULL and zero pass."""
    check = Check(ERROR, "Salary positive").is_non_negative("salary")
    return verify(_registrations(spark, data_dir), [check]).report()


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """No review id occurs in more than one row."""
    check = Check(ERROR, "Keys").is_unique("review_id")
    return verify(_reviews(spark, data_dir), [check]).report()


def check_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration has an email (empty text counts as present)."""
    check = Check(ERROR, "Email complete").is_complete("email")
    return verify(_registrations(spark, data_dir), [check]).report()


def check_all_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """No column of the registration table holds a NULL, one constraint each."""
    reg = _registrations(spark, data_dir)
    check = Check(ERROR, "Fields complete").are_complete(reg.columns)
    return verify(reg, [check]).report()


def default_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock Error-level suite on the registration table, one row each."""
    reg = _registrations(spark, data_dir)
    return verify(reg, default_checks(reg.columns)).report()


def validation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock suite's outcome as validation records with nested metrics."""
    reg = _registrations(spark, data_dir)
    return verify(reg, default_checks(reg.columns)).validations()


def movie_checks(with_ratings: bool = False) -> list[Check]:
    """Sanity and Uniqueness checks of the movie table, Ratings optionally."""
    checks = [
        Check(ERROR, "Sanity")
        .has_size("{v} > 0")
        .is_non_negative("US_DVD_Sales"),
        Check(ERROR, "Uniqueness").is_unique("Title").is_unique("US_DVD_Sales"),
    ]
    if with_ratings:
        checks.append(Check(WARNING, "Ratings").is_complete("IMDB_Rating"))
    return checks


def check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each movie check: Success, or its level when it fails."""
    return verify(_movies(spark, data_dir), movie_checks(True)).check_statuses()


def check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check status, constraint status and message of the movie verification."""
    return verify(_movies(spark, data_dir), movie_checks()).check_results()


def verification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics computed for the movie verification."""
    return verify(_movies(spark, data_dir), movie_checks()).verification_metrics()


def verification_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict for the movie verification, the worst check level."""
    return verify(_movies(spark, data_dir), movie_checks(True)).verification_status()


def review_checks() -> list[Check]:
    """Sanity (Error) and key (Warning) checks of the review table."""
    return [
        Check(ERROR, "Reviews sane")
        .has_size("{v} > 0")
        .is_complete("review_id")
        .is_non_negative("star_rating"),
        Check(WARNING, "Reviews keys").is_unique("review_id"),
    ]


def verification_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several checks on the review table; each metric computed once."""
    return verify(_reviews(spark, data_dir), review_checks()).report()


# ---------------------------------------------------------------- metrics


def metric_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the registration table as a metric."""
    return run_analysis(_registrations(spark, data_dir), [Size()]).metrics()


def metric_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL share of every registration column, in one scan."""
    reg = _registrations(spark, data_dir)
    return run_analysis(reg, [Completeness(c) for c in reg.columns]).metrics()


def metric_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of values seen exactly once: id, email, and first plus last name."""
    analyzers = [
        Uniqueness(("id",)),
        Uniqueness(("email",)),
        Uniqueness(("first_name", "last_name")),
    ]
    return run_analysis(_registrations(spark, data_dir), analyzers).metrics()


def metric_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews with a top rating (4 or more); NULL does not comply."""
    rule = Compliance("top star_rating", "star_rating >= 4.0")
    return run_analysis(_reviews(spark, data_dir), [rule]).metrics()


def metric_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct reviewing customers."""
    a = ApproxCountDistinct("customer_id")
    return run_analysis(_reviews(spark, data_dir), [a]).metrics()


def metric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating of the reviews and mean salary of the registrations."""
    stars = run_analysis(_reviews(spark, data_dir), [Mean("star_rating")]).metrics()
    pay = run_analysis(_registrations(spark, data_dir), [Mean("salary")]).metrics()
    return stars.unionByName(pay)


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of total and helpful votes over complete pairs."""
    a = Correlation("total_votes", "helpful_votes")
    return run_analysis(_reviews(spark, data_dir), [a]).metrics()


def movie_analyzers() -> list:
    """A chosen analysis of the movie table."""
    return [
        Size(),
        Completeness("Title"),
        Uniqueness(("Title",)),
        Mean("IMDB_Rating"),
        Compliance("rating range", "IMDB_Rating BETWEEN 1 AND 10"),
        Correlation("US_Gross", "Worldwide_Gross"),
    ]


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several analyzers over the movie table in one analysis."""
    return run_analysis(_movies(spark, data_dir), movie_analyzers()).metrics()


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and the completeness of every movie column, in one scan."""
    return profile(_movies(spark, data_dir))


def record_analyzers() -> list:
    """Analyzers of which two cannot run: a missing column and a text mean."""
    return [
        Completeness("salary"),
        Completeness("loyalty_tier"),
        Mean("comments"),
        Mean("salary"),
    ]


def metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyzer results as metric rows, failures included."""
    reg = _registrations(spark, data_dir)
    return run_analysis(reg, record_analyzers()).metrics()


def success_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the analyzer results that could be computed."""
    reg = _registrations(spark, data_dir)
    return run_analysis(reg, record_analyzers()).success_metrics()


def review_analyzers() -> list:
    """The review analysis: size, key quality, rating and vote statistics."""
    return [
        Size(),
        Completeness("review_id"),
        ApproxCountDistinct("review_id"),
        Mean("star_rating"),
        Compliance("top star_rating", "star_rating >= 4.0"),
        Correlation("total_votes", "star_rating"),
        Correlation("total_votes", "helpful_votes"),
    ]


def review_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven review metrics computed in one scan of the review table."""
    return run_analysis(_reviews(spark, data_dir), review_analyzers()).metrics()


def approx_distinct_customers_by_product(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Reviews and estimated distinct customers per product.

    Each partition builds one HyperLogLog sketch per product before the
    shuffle, so a product holding a large share of the rows costs one sketch
    per partition, not one row per review.
    """
    a = ApproxCountDistinct("customer_id")
    result = run_analysis(
        _reviews(spark, data_dir).select("product_id", "customer_id"),
        [Size(), a],
        keys=["product_id"],
    )
    return result.frame.select(
        "product_id",
        result.value(Size()).cast("bigint").alias("reviews"),
        result.value(a).cast("bigint").alias("customers"),
    )


REVIEW_CATEGORY_RULES = (
    ("size", Size()),
    ("review_id complete", Completeness("review_id")),
    ("star_rating range", Compliance("star_rating range", "star_rating BETWEEN 1 AND 5")),
    ("review_id unique", Uniqueness(("review_id",))),
)


def review_suite_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review checks evaluated separately for each product category."""
    reviews = _reviews(spark, data_dir).select(
        "product_category", "review_id", "star_rating"
    )
    result = run_analysis(
        reviews, [a for _, a in REVIEW_CATEGORY_RULES], keys=["product_category"]
    )
    items = []
    for label, a in REVIEW_CATEGORY_RULES:
        v = result.value(a)
        ok = (v > 0) if label == "size" else (v == 1.0)
        items.append(
            F.struct(
                F.lit(label).alias("constraint"),
                F.coalesce(v, F.lit(0.0)).alias("value"),
                F.coalesce(ok, F.lit(False)).alias("success"),
            )
        )
    return result.frame.select(
        F.col("product_category").alias("category"), F.inline(F.array(*items))
    )


# ---------------------------------------------------------------- counts


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of registration rows."""
    return _registrations(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL movie genres."""
    return _movies(spark, data_dir).agg(
        F.count_distinct("Major_Genre").alias("genres")
    )


def cached_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two analyses of the movie table answered from one cached read.

    The table is cached, both answers are computed from the cache, then the
    cache is released; the one-row answer is returned as a DataFrame.
    """
    movies = _movies(spark, data_dir).cache()
    try:
        rows = movies.count()
        genres = movies.agg(F.count_distinct("Major_Genre")).first()[0]
    finally:
        movies.unpersist()
    schema = T.StructType(
        [T.StructField("rows", T.LongType()), T.StructField("genres", T.LongType())]
    )
    return spark.createDataFrame([(rows, genres)], schema)


# ---------------------------------------------------------------- jobs


def movie_quality(spark: SparkSession, json_paths) -> tuple[DataFrame, DataFrame, int]:
    """Read movie records from JSON lines, profile them and verify them.

    The schema is inferred from the values.  The table is cached for the
    three analyses (distinct genres, the profile of every column, the Sanity
    and Uniqueness checks) and released afterwards; the small results (one
    row per column and per constraint) are materialised before that.
    Returns ``(profile, validation_report, genres)``.
    """
    from tableaudit.sources.formats import read_json

    movies = read_json(spark, json_paths).cache()
    try:
        genres = movies.agg(F.count_distinct("Major_Genre")).first()[0]
        metrics = profile(movies)
        report = verify(movies, movie_checks()).report()
        metrics_rows, report_rows = metrics.collect(), report.collect()
    finally:
        movies.unpersist()
    return (
        spark.createDataFrame(metrics_rows, metrics.schema),
        spark.createDataFrame(report_rows, report.schema),
        genres,
    )


def review_vote_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: share of reviews whose helpful votes do not exceed total votes.

    A Warning-level compliance check; a review missing either count does not
    comply.  One shared aggregation grouped by category.
    """
    rule = Compliance("helpful within total", "helpful_votes <= total_votes")
    result = run_analysis(
        _reviews(spark, data_dir).select(
            "product_category", "helpful_votes", "total_votes"
        ),
        [Size(), rule],
        keys=["product_category"],
    )
    value = result.value(rule)
    return result.frame.select(
        F.col("product_category").alias("category"),
        result.value(Size()).cast("bigint").alias("reviews"),
        value.alias("value"),
        F.when(F.coalesce(value == 1.0, F.lit(False)), F.lit("Success"))
        .otherwise(F.lit(WARNING))
        .alias("status"),
    )


# Release date formats seen in movie records: day-month-year with a
# three-letter month ("13-Jan-41"), ISO dates ("1941-01-13"), and "TBD".
RELEASE_DATE_FORMATS = (
    ("Release_Date D-Mon-YY", "Release_Date RLIKE '^[0-9]{1,2}-[A-Z][a-z]{2}-[0-9]{2}$'"),
    ("Release_Date ISO", "Release_Date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"),
    ("Release_Date TBD", "Release_Date = 'TBD'"),
)


def release_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of movie rows whose release date is in each recognised format.

    Compliance metrics over all rows (NULL complies with none), in one scan;
    shares that add up to less than one point at unrecognised text.
    """
    rules = [Compliance(rule, predicate) for rule, predicate in RELEASE_DATE_FORMATS]
    return run_analysis(_movies(spark, data_dir), rules).metrics()


# Allowed values of coded review fields.
REVIEW_DOMAINS = (
    ("marketplace upper case", "marketplace = upper(marketplace)"),
    ("verified_purchase Y or N", "verified_purchase IN ('Y', 'N')"),
    ("vine Y or N", "vine IN ('Y', 'N')"),
    ("star_rating 1 to 5", "star_rating BETWEEN 1 AND 5"),
    ("helpful within total", "helpful_votes <= total_votes"),
)


def review_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews whose coded fields hold allowed values, one scan."""
    rules = [Compliance(rule, predicate) for rule, predicate in REVIEW_DOMAINS]
    return run_analysis(_reviews(spark, data_dir), rules).metrics()


# Expected shapes of registration fields: an e-mail address with one "@"
# and a dotted domain; a card number of 13 to 19 digits, bare or in dashed
# groups of four; a birth date written month/day/year.
REGISTRATION_FORMATS = (
    ("email address", "email", "[^@ ]+@[^@ ]+[.][^@ ]+"),
    ("cc digits", "cc", "[0-9]{13,19}|[0-9]{4}(-[0-9]{4}){3}"),
    ("birthdate M/D/YYYY", "birthdate", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"),
)


def registration_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of registrations whose email, card number and birth date are well formed.

    Compliance metrics over all rows in one scan; NULL and empty text do not
    comply, so each share also reflects missing values.
    """
    rules = [
        Compliance(rule, f"{column} RLIKE '^({pattern})$'")
        for rule, column, pattern in REGISTRATION_FORMATS
    ]
    return run_analysis(_registrations(spark, data_dir), rules).metrics()


# ------------------------------------------------------- reference SQL
# Plain SQL over the same tables stating what the queries above return.


REGISTRATION_COLUMNS = (*USER_COLUMNS, "file_id")

# Movie columns as inferred from JSON lines (alphabetical).
MOVIE_COLUMNS = (
    "Creative_Type",
    "Director",
    "Distributor",
    "IMDB_Rating",
    "IMDB_Votes",
    "MPAA_Rating",
    "Major_Genre",
    "Production_Budget",
    "Release_Date",
    "Rotten_Tomatoes_Rating",
    "Running_Time_min",
    "Source",
    "Title",
    "US_DVD_Sales",
    "US_Gross",
    "Worldwide_Gross",
)

_SALARY_OK = "COALESCE(salary, 0.0) >= 0"
_DVD_OK = "COALESCE(US_DVD_Sales, 0.0) >= 0"

REGISTRATION_ROW_COUNT_SQL = "SELECT COUNT(*) AS n FROM registrations"

MOVIE_GENRE_COUNT_SQL = "SELECT COUNT(DISTINCT Major_Genre) AS genres FROM movies"

MOVIE_ROWS_AND_GENRES_SQL = (
    "SELECT COUNT(*) AS rows, COUNT(DISTINCT Major_Genre) AS genres FROM movies"
)

REGISTRATION_SIZE_SQL = metric_row("Dataset", "Size", "*", size_sql("registrations"))

REGISTRATION_COMPLETENESS_SQL = union(
    [
        metric_row("Column", "Completeness", c, completeness_sql("registrations", c))
        for c in REGISTRATION_COLUMNS
    ]
)

REGISTRATION_UNIQUENESS_SQL = union(
    [
        metric_row("Column", "Uniqueness", "id", uniqueness_sql("registrations", ["id"])),
        metric_row("Column", "Uniqueness", "email", uniqueness_sql("registrations", ["email"])),
        metric_row(
            "Multicolumn",
            "Uniqueness",
            "first_name,last_name",
            uniqueness_sql("registrations", ["first_name", "last_name"]),
        ),
    ]
)

TOP_RATING_SHARE_SQL = metric_row(
    "Column", "Compliance", "top star_rating", compliance_sql("reviews", "star_rating >= 4.0")
)

RATING_AND_SALARY_MEANS_SQL = union(
    [
        metric_row("Column", "Mean", "star_rating", mean_sql("reviews", "star_rating")),
        metric_row("Column", "Mean", "salary", mean_sql("registrations", "salary")),
    ]
)

VOTE_CORRELATION_SQL = metric_row(
    "Multicolumn",
    "Correlation",
    "total_votes,helpful_votes",
    correlation_sql("reviews", "total_votes", "helpful_votes"),
)

MOVIE_ANALYSIS_SQL = union(
    [
        metric_row("Dataset", "Size", "*", size_sql("movies")),
        metric_row("Column", "Completeness", "Title", completeness_sql("movies", "Title")),
        metric_row("Column", "Uniqueness", "Title", uniqueness_sql("movies", ["Title"])),
        metric_row("Column", "Mean", "IMDB_Rating", mean_sql("movies", "IMDB_Rating")),
        metric_row(
            "Column",
            "Compliance",
            "rating range",
            compliance_sql("movies", "IMDB_Rating BETWEEN 1 AND 10"),
        ),
        metric_row(
            "Multicolumn",
            "Correlation",
            "US_Gross,Worldwide_Gross",
            correlation_sql("movies", "US_Gross", "Worldwide_Gross"),
        ),
    ]
)

MOVIE_PROFILE_SQL = profile_rows("movies", MOVIE_COLUMNS)

REGISTRATION_RECORDS_SQL = union(
    [
        metric_row("Column", "Completeness", "salary", completeness_sql("registrations", "salary")),
        metric_row("Column", "Completeness", "loyalty_tier", "0", success=False),
        metric_row("Column", "Mean", "comments", "0", success=False),
        metric_row("Column", "Mean", "salary", mean_sql("registrations", "salary")),
    ]
)

REGISTRATION_SUCCESS_METRICS_SQL = (
    "SELECT entity, name, instance, value FROM ("
    + REGISTRATION_RECORDS_SQL
    + ") WHERE success"
)

REVIEW_SUITE_BY_CATEGORY_SQL = """
WITH per_category AS (
  SELECT product_category AS category,
         CAST(COUNT(*) AS DOUBLE) AS size,
         COUNT(review_id) / COUNT(*) AS complete,
         COUNT(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) / COUNT(*) AS in_range
  FROM reviews GROUP BY product_category
), ids AS (
  SELECT product_category AS category, COUNT(*) AS n
  FROM reviews WHERE review_id IS NOT NULL GROUP BY product_category, review_id
), uniq AS (
  SELECT category, COUNT(*) FILTER (WHERE n = 1) / SUM(n) AS unique_share
  FROM ids GROUP BY category
)
SELECT p.category, 'size' AS "constraint", p.size AS value, p.size > 0 AS success
FROM per_category p
UNION ALL
SELECT category, 'review_id complete', complete, complete = 1 FROM per_category
UNION ALL
SELECT category, 'star_rating range', in_range, in_range = 1 FROM per_category
UNION ALL
SELECT p.category, 'review_id unique', COALESCE(u.unique_share, 0),
       COALESCE(u.unique_share = 1, FALSE)
FROM per_category p LEFT JOIN uniq u ON p.category IS NOT DISTINCT FROM u.category
"""


def _constraint(check, level, entity, name, instance, value, assertion=IS_ONE):
    return (check, level, entity, name, instance, value, assertion)


SIZE_NONZERO_SQL = report_sql(
    [_constraint("Size nonzero", "Error", "Dataset", "Size", "*", size_sql("registrations"), POSITIVE)]
)

SALARY_NON_NEGATIVE_SQL = report_sql(
    [
        _constraint(
            "Salary positive", "Error", "Column", "Compliance", "salary is non-negative",
            compliance_sql("registrations", _SALARY_OK),
        )
    ]
)

REVIEW_ID_UNIQUE_SQL = report_sql(
    [_constraint("Keys", "Error", "Column", "Uniqueness", "review_id", uniqueness_sql("reviews", ["review_id"]))]
)

EMAIL_COMPLETE_SQL = report_sql(
    [_constraint("Email complete", "Error", "Column", "Completeness", "email", completeness_sql("registrations", "email"))]
)

_FIELDS_COMPLETE = [
    _constraint("Fields complete", "Error", "Column", "Completeness", c, completeness_sql("registrations", c))
    for c in REGISTRATION_COLUMNS
]

ALL_FIELDS_COMPLETE_SQL = report_sql(_FIELDS_COMPLETE)

STOCK_SUITE_SQL = report_sql(
    [
        _constraint("Size nonzero", "Error", "Dataset", "Size", "*", size_sql("registrations"), POSITIVE),
        _constraint(
            "Salary positive", "Error", "Column", "Compliance", "salary is non-negative",
            compliance_sql("registrations", _SALARY_OK),
        ),
        *_FIELDS_COMPLETE,
    ]
)

REVIEW_SUITE_SQL = report_sql(
    [
        _constraint("Reviews sane", "Error", "Dataset", "Size", "*", size_sql("reviews"), POSITIVE),
        _constraint("Reviews sane", "Error", "Column", "Completeness", "review_id", completeness_sql("reviews", "review_id")),
        _constraint(
            "Reviews sane", "Error", "Column", "Compliance", "star_rating is non-negative",
            compliance_sql("reviews", "COALESCE(star_rating, 0.0) >= 0"),
        ),
        _constraint("Reviews keys", "Warning", "Column", "Uniqueness", "review_id", uniqueness_sql("reviews", ["review_id"])),
    ]
)

_MOVIE_CONSTRAINTS = [
    _constraint("Sanity", "Error", "Dataset", "Size", "*", size_sql("movies"), POSITIVE),
    _constraint(
        "Sanity", "Error", "Column", "Compliance", "US_DVD_Sales is non-negative",
        compliance_sql("movies", _DVD_OK),
    ),
    _constraint("Uniqueness", "Error", "Column", "Uniqueness", "Title", uniqueness_sql("movies", ["Title"])),
    _constraint("Uniqueness", "Error", "Column", "Uniqueness", "US_DVD_Sales", uniqueness_sql("movies", ["US_DVD_Sales"])),
]

MOVIE_CHECKS_SQL = report_sql(_MOVIE_CONSTRAINTS)

_MOVIE_WITH_RATINGS_SQL = report_sql(
    [
        *_MOVIE_CONSTRAINTS,
        _constraint("Ratings", "Warning", "Column", "Completeness", "IMDB_Rating", completeness_sql("movies", "IMDB_Rating")),
    ]
)

MOVIE_CHECK_STATUS_SQL = f"""
SELECT check_name, check_level,
       CASE WHEN bool_and(check_success) THEN 'Success' ELSE check_level END AS status
FROM ({_MOVIE_WITH_RATINGS_SQL})
GROUP BY check_name, check_level
"""

MOVIE_CHECK_RESULTS_SQL = f"""
SELECT check_name AS "check", check_level,
       CASE WHEN check_success THEN 'Success' ELSE check_level END AS check_status,
       CASE WHEN metric_instance = '*' THEN metric_name
            ELSE metric_name || ' ' || metric_instance END AS "constraint",
       CASE WHEN constraint_success THEN 'Success' ELSE 'Failure' END AS constraint_status,
       constraint_message
FROM ({MOVIE_CHECKS_SQL})
"""

MOVIE_VERIFICATION_METRICS_SQL = f"""
SELECT DISTINCT metric_entity AS entity, metric_name AS name,
       metric_instance AS instance, metric_value AS value
FROM ({MOVIE_CHECKS_SQL})
"""

MOVIE_VERIFICATION_STATUS_SQL = f"""
SELECT CASE WHEN bool_or(NOT check_success AND check_level = 'Error') THEN 'Error'
            WHEN bool_or(NOT check_success AND check_level = 'Warning') THEN 'Warning'
            ELSE 'Success' END AS status
FROM ({_MOVIE_WITH_RATINGS_SQL})
"""

VOTE_CONSISTENCY_SQL = """
SELECT product_category AS category, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE helpful_votes <= total_votes) / COUNT(*) AS value,
       CASE WHEN COUNT(*) FILTER (WHERE helpful_votes <= total_votes) = COUNT(*)
            THEN 'Success' ELSE 'Warning' END AS status
FROM reviews GROUP BY product_category
"""

RELEASE_DATE_FORMATS_SQL = union(
    [
        metric_row("Column", "Compliance", "Release_Date D-Mon-YY", compliance_sql(
            "movies", "regexp_full_match(Release_Date, '[0-9]{1,2}-[A-Z][a-z]{2}-[0-9]{2}')")),
        metric_row("Column", "Compliance", "Release_Date ISO", compliance_sql(
            "movies", "regexp_full_match(Release_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')")),
        metric_row("Column", "Compliance", "Release_Date TBD", compliance_sql(
            "movies", "Release_Date = 'TBD'")),
    ]
)

REVIEW_DOMAINS_SQL = union(
    [
        metric_row("Column", "Compliance", rule, compliance_sql("reviews", predicate))
        for rule, predicate in REVIEW_DOMAINS
    ]
)

REGISTRATION_FORMATS_SQL = union(
    [
        metric_row("Column", "Compliance", rule, compliance_sql(
            "registrations", f"regexp_full_match({column}, '{pattern}')"))
        for rule, column, pattern in REGISTRATION_FORMATS
    ]
)
