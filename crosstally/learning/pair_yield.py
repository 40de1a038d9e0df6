"""Predict a slaughter lot's finished weight from its head count, product and sex.

Reconciliation can't detect a data entry error present in both systems. An implausible weight per
head reveals such an error in either the weight or the head count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, ln, percentile_approx

from crosstally.functions.dates import timestamp_literal
from crosstally.functions.text import normalize_columns
from crosstally.learning.lifecycle import (
    DEFAULT_CUTOFF,
    publish_scores,
    load_or_train_model,
)
from crosstally.operators.items import ITEM_KEY
from crosstally.operators.joins import join_lookup
from crosstally.operators.pairs import filter_slaughter_headers
from crosstally.sources.extract import Extract
from crosstally.sources.publish import StagedPublication, Publication
from crosstally.sources.scratch import materialize, resolve_output_folder

# Minimum number of lots needed to estimate a separate weight per head for a product or sex.
MIN_LOTS = 3

# Default carcass weight in kilograms per head, used when there is no training data.
FALLBACK_PER_HEAD = 250.0

# A lot is flagged as suspect if its weight differs from the prediction by more than this factor.
SUSPECT_FACTOR = 2


def learn_pair_yield(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict each slaughter lot's finished weight and flag likely data entry errors.

    The model is the median weight per head for the lot's main product, falling back to its sex and
    then to all lots. Medians are robust to errors in the training data. The evaluation metric is
    the mean absolute log ratio.
    """
    folder = resolve_output_folder(spark, output) / "pair_yield"
    lots_df = materialize(_build_examples(Extract(spark, data_dir)))
    is_train = col("dated") < timestamp_literal(cutoff)
    saved_model = load_or_train_model(
        folder, cutoff, lambda staged: _train(lots_df.filter(is_train), staged)
    )
    actual = col("finished_qty").cast("double")
    predicted = col("predicted_qty")
    is_outlier = (actual > predicted * SUSPECT_FACTOR) | (
        actual < predicted / SUSPECT_FACTOR
    )
    scored_df = _predict(lots_df.filter(~is_train), saved_model).select(
        *ITEM_KEY, "raw_qty", "finished_qty", predicted, is_outlier.alias("suspect")
    )
    return publish_scores(
        folder,
        saved_model,
        scored_df,
        "predicted_qty",
        lambda qty: F.abs(ln(qty / actual)),
    )


def _build_examples(extract: Extract) -> DataFrame:
    doc_dates_df = (
        filter_slaughter_headers(extract.table("inbound_headers"))
        .groupBy(*normalize_columns("doc_key"))
        .agg(F.min("moved_on").alias("dated"))
    )
    product_sex_df = (
        extract.table("product_refs")
        .select(*normalize_columns("product", "sex"))
        .groupBy("product")
        .agg(expr("CASE WHEN min(sex) = max(sex) THEN min(sex) END AS sex"))
    )
    lines_df = extract.table("inbound_items").select(
        *normalize_columns("doc_key", "product"),
        "item_no",
        "sub_item",
        "qty_pri",
        "qty_aux",
    )
    lots_df = (
        join_lookup(
            lines_df.filter("item_no IS NOT NULL"), doc_dates_df, ["doc_key"], "inner"
        )
        .distinct()
        .groupBy(*ITEM_KEY, "dated")
        .agg(
            expr("sum(qty_pri) FILTER (WHERE sub_item = 0) AS raw_qty"),
            expr("sum(qty_pri) FILTER (WHERE sub_item > 0) AS finished_qty"),
            expr(
                "max_by(product, (qty_pri, product)) FILTER (WHERE sub_item = 0) AS product"
            ),
        )
    )
    return join_lookup(
        lots_df.filter("raw_qty > 0 AND finished_qty > 0"), product_sex_df, ["product"]
    )


def _train(lots_df: DataFrame, staged: StagedPublication) -> None:
    def approx_median(value: Column) -> Column:
        return percentile_approx(value.cast("double"), 0.5)

    weights_df = (
        lots_df.groupingSets([["product"], ["sex"], []], "product", "sex")
        .agg(
            expr("decode(grouping_id(), 1, 'product', 2, 'sex', 'all') AS level"),
            count("*").alias("lots"),
            approx_median(col("finished_qty") / col("raw_qty")).alias("per_head"),
        )
        .filter(f"lots >= {MIN_LOTS} OR level = 'all'")
    )
    baseline_df = lots_df.agg(approx_median(col("finished_qty")).alias("median_qty"))
    staged.write_all({"weights": weights_df, "baseline": baseline_df})


def _predict(lots_df: DataFrame, model: Publication) -> DataFrame:
    weights_df = model.read("weights")
    for level in ("product", "sex"):
        lookup_df = weights_df.filter(col("level") == level).selectExpr(
            level, f"per_head AS by_{level}"
        )
        lots_df = join_lookup(lots_df, lookup_df, [level])
    global_median = (
        weights_df.filter("level = 'all'").select(F.max("per_head")).scalar()
    )
    per_head = coalesce("by_product", "by_sex", global_median, lit(FALLBACK_PER_HEAD))
    return lots_df.withColumn("predicted_qty", col("raw_qty") * per_head)
