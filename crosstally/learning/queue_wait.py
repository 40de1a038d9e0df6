"""Predict a message's queue wait time from its size and the traffic just before it arrives."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    octet_length,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from crosstally.functions.dates import (
    SECONDS_PER_MINUTE,
    timestamp_literal,
    time_bucket_index,
    seconds_between,
)
from crosstally.learning.lifecycle import (
    DEFAULT_CUTOFF,
    publish_scores,
    load_or_train_model,
)
from crosstally.operators.joins import join_lookup
from crosstally.operators.messages import parse_import_time
from crosstally.sources.extract import Extract
from crosstally.sources.publish import StagedPublication
from crosstally.sources.scratch import materialize, resolve_output_folder

_LOAD_FEATURES = ("recent_arrivals", "hourly_arrivals", "build_up")

_MINUTES_PER_DAY = 24 * 60
_LOOK_BACK_MINUTES = 3 * 60

# About a year, in log-seconds. Keeps predictions finite for loads outside the training range.
_LONGEST_LOG_WAIT = 17.0


def learn_queue_wait(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict each message's wait time from its payload size and the queue load on arrival.

    The model is a linear regression in log space, evaluated by mean absolute error of
    log(1 + wait).
    """
    folder = resolve_output_folder(spark, output) / "queue_wait"
    messages = materialize(
        _build_examples(Extract(spark, data_dir).table("integration_queue"))
    )
    messages = messages.withColumn("features", array_to_vector(col("features")))
    is_train = col("imported_ts") < timestamp_literal(cutoff)
    saved_model = load_or_train_model(
        folder, cutoff, lambda staged: _train(messages.filter(is_train), staged)
    )
    model = LinearRegressionModel.load(f"{saved_model.folder.path}/regression")
    scored_df = model.transform(messages.filter(~is_train)).selectExpr(
        "record_id",
        "wait_seconds",
        f"expm1(least(greatest(prediction, 0), {_LONGEST_LOG_WAIT})) AS predicted_seconds",
    )
    log_actual = log1p("wait_seconds")
    return publish_scores(
        folder,
        saved_model,
        scored_df,
        "predicted_seconds",
        lambda wait: F.abs(log1p(wait) - log_actual),
    )


def _build_examples(queue_df: DataFrame) -> DataFrame:
    imported_ts = col("imported_ts")
    processed_at = col("processed_at")
    messages = (
        queue_df.withColumn("imported_ts", parse_import_time())
        .withColumn("processed_at", when(processed_at >= imported_ts, processed_at))
        .withColumn("minute", time_bucket_index(imported_ts, SECONDS_PER_MINUTE))
    )
    payload_size = zeroifnull(octet_length("payload"))
    wait_seconds = seconds_between(imported_ts, processed_at).cast("bigint")
    features = [log1p(payload_size), sqrt(payload_size), *map(log1p, _LOAD_FEATURES)]
    return join_lookup(
        messages.filter(processed_at.isNotNull()),
        _compute_traffic_features(messages),
        ["minute"],
    ).select(
        "record_id",
        "imported_ts",
        wait_seconds.alias("wait_seconds"),
        log1p(wait_seconds).alias("label"),
        array(*features).alias("features"),
    )


def _compute_traffic_features(messages: DataFrame) -> DataFrame:
    """Compute rolling traffic features for each minute, excluding the minute itself.

    Windows are partitioned by day. The last hours of each day are replicated into the next day's
    partition to cover the lookback period.
    """
    departures_df = messages.select(
        time_bucket_index(col("processed_at"), SECONDS_PER_MINUTE), lit(0), lit(-1)
    )
    per_minute_df = (
        messages.selectExpr("minute", "1 AS arrivals", "1 AS growth")
        .union(departures_df)
        .filter("minute IS NOT NULL")
        .groupBy("minute")
        .agg(F.sum("arrivals").alias("arrivals"), F.sum("growth").alias("growth"))
    )
    event_day = floor(col("minute") / _MINUTES_PER_DAY)
    last_affected_day = floor((col("minute") + _LOOK_BACK_MINUTES) / _MINUTES_PER_DAY)

    def rolling_sum(window_minutes: int, name: str) -> Column:
        window = (
            Window.partitionBy("day")
            .orderBy("minute")
            .rangeBetween(-window_minutes, -1)
        )
        return greatest(F.sum(name).over(window), lit(0))

    load_cols = (
        rolling_sum(15, "arrivals"),
        rolling_sum(60, "arrivals"),
        rolling_sum(_LOOK_BACK_MINUTES, "growth"),
    )
    return (
        per_minute_df.withColumn("day", explode(sequence(event_day, last_affected_day)))
        .withColumns(dict(zip(_LOAD_FEATURES, load_cols)))
        .filter(col("day") == event_day)
        .select("minute", *_LOAD_FEATURES)
    )


def _train(messages: DataFrame, staged: StagedPublication) -> None:
    # Add a pseudo-observation (empty message, idle queue, no wait) so the fit works without data.
    zero_features = array_to_vector(array_repeat(lit(0.0), 2 + len(_LOAD_FEATURES)))
    prior_df = messages.sparkSession.range(1, numPartitions=1).select(
        lit(0.0), zero_features
    )
    regression = LinearRegression(solver="normal", regParam=0.001)
    model = regression.fit(messages.select("label", "features").union(prior_df))
    model.save(f"{staged.folder.path}/regression")
    staged.write(
        "baseline",
        messages.selectExpr("percentile_approx(wait_seconds, 0.5) AS median"),
    )
