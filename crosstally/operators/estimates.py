"""Fast approximate ledger queries based on sketches and key hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    nullif,
    percentile_approx,
    xxhash64,
)

from crosstally.functions.dates import extract_year_month, parse_date, seconds_between
from crosstally.functions.text import normalize_text, normalize_columns
from crosstally.operators.ledger import is_active_movement

# 2**14 registers keep the standard error of a distinct count below one percent.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

LAG_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(ledger: DataFrame) -> DataFrame:
    """Count movements and estimate distinct documents and orders by branch-month, branch and overall.

    HyperLogLog sketches are built once per branch and month, then merged for the coarser grains.
    """

    def build_sketch(col_name: str) -> Column:
        return hll_sketch_agg(
            nullif(normalize_text(col_name), lit("")), HLL_PRECISION
        ).alias(col_name)

    monthly_sketches = (
        ledger.filter(is_active_movement())
        .groupBy(
            *normalize_columns("branch"), extract_year_month("issued_on").alias("month")
        )
        .agg(
            count("*").alias("movements"),
            build_sketch("doc_key"),
            build_sketch("order_id"),
        )
    )
    # A rollup over empty input has no grand total row. This zero-count placeholder guarantees one.
    placeholder = ledger.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS movements"
    )
    return (
        monthly_sketches.unionByName(placeholder, allowMissingColumns=True)
        .rollup("branch", "month")
        .agg(
            expr("decode(grouping_id(), 0, 'month', 1, 'branch', 'all') AS grain"),
            F.sum("movements").alias("movements"),
            hll_sketch_estimate(hll_union_agg("doc_key", True)).alias("documents"),
            hll_sketch_estimate(hll_union_agg("order_id", True)).alias("order_count"),
        )
        .filter("movements > 0 OR grain = 'all'")
        .select("grain", "branch", "month", "movements", "documents", "order_count")
    )


def estimate_lag_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from issue date to posting, per branch and movement code."""
    issue_day_start = parse_date("issued_on").cast("timestamp_ntz")
    lag_seconds = seconds_between(issue_day_start, col("inserted_at")).cast("bigint")
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        ledger.filter(is_active_movement())
        .select(*normalize_columns("branch", "mv_code"), lag_seconds.alias("lag"))
        .groupBy("branch", "mv_code")
        .agg(
            count("lag").alias("movements"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
        .filter("movements > 0")
    )


def find_unposted_by_hash(headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the documents whose key hash matches no active movement.

    The ledger is reduced to distinct 8-byte hashes before the shuffle. A hash collision can hide an
    unposted document, but a posted document is never reported.
    """
    key_hash = xxhash64(normalize_text("doc_key")).alias("key_hash")
    posted_hashes = (
        ledger.filter(is_active_movement() & isnotnull("doc_key"))
        .select(key_hash)
        .distinct()
    )
    documents = headers.select(
        "direction", *normalize_columns("doc_key"), key_hash
    ).distinct()
    return documents.join(posted_hashes, "key_hash", "left_anti").select(
        "direction", "doc_key"
    )
