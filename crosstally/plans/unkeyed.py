"""Jobs to run before re-integrating missing items, in case they were already entered manually."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import unkeyed
from crosstally.operators.unkeyed import MAX_DAYS_APART
from crosstally.plans.inputs import build_item_reconciliation
from crosstally.sources.extract import Extract


def unkeyed_posting_candidates(
    spark: SparkSession, data_dir: str, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Find manual postings without a document key that may match a missing item."""
    return unkeyed.find_candidate_postings(
        *_load_match_inputs(Extract(spark, data_dir), max_days)
    )


def unkeyed_posting_assignment(
    spark: SparkSession, data_dir: str, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Match manual postings to missing items one-to-one, closest dates first."""
    return unkeyed.assign_postings(
        *_load_match_inputs(Extract(spark, data_dir), max_days)
    )


def _load_match_inputs(extract: Extract, max_days: int) -> tuple[DataFrame, DataFrame]:
    reconciliation = build_item_reconciliation(extract)
    candidate_groups = unkeyed.find_candidate_groups(reconciliation.tallies(), max_days)
    return candidate_groups, unkeyed.get_unkeyed_postings(reconciliation.postings)
