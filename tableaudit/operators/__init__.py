"""Analyzers, checks, nested-data and relational operators."""

from tableaudit.operators.analyzers import (
    Analyzer,
    ApproxCountDistinct,
    Completeness,
    Compliance,
    Correlation,
    Mean,
    NonNegative,
    Size,
    Uniqueness,
)
from tableaudit.operators.checks import (
    ERROR,
    WARNING,
    Check,
    Constraint,
    Verification,
    default_checks,
    verify,
)
from tableaudit.operators.metrics import (
    METRIC_TYPE,
    AnalysisResult,
    analyze,
    profile,
    profile_analyzers,
    run_analysis,
    run_rollup,
)

__all__ = [
    "Analyzer",
    "AnalysisResult",
    "analyze",
    "ApproxCountDistinct",
    "Check",
    "Completeness",
    "Compliance",
    "Constraint",
    "Correlation",
    "ERROR",
    "METRIC_TYPE",
    "Mean",
    "NonNegative",
    "Size",
    "Uniqueness",
    "Verification",
    "WARNING",
    "default_checks",
    "profile",
    "profile_analyzers",
    "run_analysis",
    "run_rollup",
    "verify",
]
