"""Shared helpers for the ML jobs: train a model once and report its holdout error."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from crosstally.sources.files import Location
from crosstally.sources.publish import StagedPublication, Publication, PublicationSeries

DEFAULT_CUTOFF = date(2023, 8, 1)

_log = logging.getLogger(__name__)


def load_or_train_model(
    folder: Location, cutoff: date, train_fn: Callable[[StagedPublication], None]
) -> Publication:
    """Return the published model, training it first if it doesn't exist.

    ``train_fn`` must write the model and a ``baseline`` table holding a constant prediction.
    """
    model = Publication(folder, "model", cutoff)
    if not model.is_published():
        with model.draft() as staged:
            train_fn(staged)
    return model


def publish_scores(
    folder: Location,
    model: Publication,
    scored_df: DataFrame,
    prediction_col: str,
    error_fn: Callable[[Column], Column],
) -> DataFrame:
    """Publish the scores and an ``evaluation`` table with the mean model and baseline errors."""
    baseline_prediction = lit(model.read("baseline").first()[0]).cast("double")
    publication = PublicationSeries(folder, "scoring").next_part()
    with publication.draft() as staged:
        evaluation_df = staged.write("scores", scored_df).agg(
            count("*").alias("scored"),
            avg(error_fn(col(prediction_col))).alias("model_error"),
            avg(error_fn(baseline_prediction)).alias("baseline_error"),
        )
        _log.info(
            "%s: %s",
            folder.path,
            staged.write("evaluation", evaluation_df).first().asDict(),
        )
    return publication.read("scores")
