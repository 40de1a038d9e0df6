"""Jobs that audit key uniqueness and referential integrity in an extract."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import audits
from crosstally.sources.extract import Extract


def key_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Find duplicate keys, which fan out joins and distort sums. With ``strict``, raise on any."""
    duplicates_df = audits.find_duplicate_keys(Extract(spark, data_dir).table)
    if strict:
        audits.assert_unique(duplicates_df)
        return duplicates_df.limit(0)
    return duplicates_df


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, whose rows the reconciliations would silently skip."""
    return audits.find_orphan_keys(Extract(spark, data_dir).table)
