"""Predict the probability that a document item fails integration, using only document features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from crosstally.functions.dates import timestamp_literal
from crosstally.learning.lifecycle import (
    DEFAULT_CUTOFF,
    publish_scores,
    load_or_train_model,
)
from crosstally.operators.items import DIRECTED_ITEM_KEY, FINE, ItemReconciliation
from crosstally.plans.inputs import build_item_reconciliation
from crosstally.sources.extract import Extract
from crosstally.sources.publish import StagedPublication
from crosstally.sources.scratch import materialize, resolve_output_folder

# Features available before an item is sent, as aggregates over its lines.
FEATURES = {
    "branch": "min(branch)",
    "mv_type": "min(mv_type)",
    "product_family": "min(left(product, 1))",
    "weekday": "string(dayofweek(min(stock_date)))",
    "month_end": "datediff(last_day(min(stock_date)), min(stock_date)) < 2",
    "unmapped": "bool_or(erp_code IS NULL)",
    "several_lines": "count(*) > 1",
    "time_of_day": "bool_or(stock_date <> CAST(date(stock_date) AS TIMESTAMP_NTZ))",
}

_HASHED_FEATURES = 4096


def learn_item_failure_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train on past reconciliation results and score new items' risk of failing integration.

    The model is a logistic regression, evaluated by mean squared error.
    """
    folder = resolve_output_folder(spark, output) / "failure_risk"
    items = materialize(
        _build_examples(build_item_reconciliation(Extract(spark, data_dir)))
    )
    is_train = col("dated") < timestamp_literal(cutoff)
    saved_model = load_or_train_model(
        folder, cutoff, lambda staged: _train(items.filter(is_train), staged)
    )
    model = LogisticRegressionModel.load(f"{saved_model.folder.path}/regression")
    scored_df = model.transform(_hashed(items.filter(~is_train))).select(
        *DIRECTED_ITEM_KEY,
        "failed",
        vector_to_array(col("probability"))[1].alias("risk"),
    )
    failed = col("failed").cast("double")
    return publish_scores(
        folder, saved_model, scored_df, "risk", lambda risk: (risk - failed) ** 2
    )


def _build_examples(reconciliation: ItemReconciliation) -> DataFrame:
    features_df = reconciliation.lines.groupBy(*DIRECTED_ITEM_KEY).agg(
        F.min("stock_date").alias("dated"),
        *(F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items()),
    )
    labels_df = reconciliation.verdicts().select(
        *DIRECTED_ITEM_KEY, (col("verdict") != FINE).alias("failed")
    )
    return features_df.join(labels_df, list(DIRECTED_ITEM_KEY))


def _train(items: DataFrame, staged: StagedPublication) -> None:
    """Fit the model and write it with its baseline.

    Items with the same features and label are aggregated into one weighted row, so the cost of an
    iteration doesn't grow with the data.
    """
    label = col("failed").cast("double").alias("label")
    weighted_df = items.groupBy(*FEATURES, label).agg(count("*").alias("weight"))
    # Add one pseudo-observation per class so the fit is defined even with little or no history.
    prior_df = items.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) label", "1L weight"
    )
    train_df = materialize(weighted_df.unionByName(prior_df, allowMissingColumns=True))
    regression = LogisticRegression(
        weightCol="weight", regParam=0.002, maxIter=20, tol=1e-4
    )
    regression.fit(_hashed(train_df)).save(f"{staged.folder.path}/regression")
    staged.write("baseline", items.agg(avg(label).alias("failure_share")))


def _hashed(items: DataFrame) -> DataFrame:
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features")
    return hasher.setNumFeatures(_HASHED_FEATURES).transform(items)
