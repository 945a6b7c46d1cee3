"""Train and evaluate several candidate load models for each transformer.

Each candidate is fitted with an aggregate and applied with a column expression. Both steps are
distributed across the cluster, so a transformer with many readings does not cause task skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    format_string,
    inline,
    lit,
    raise_error,
    regr_slope,
    row_number,
    sqrt,
    when,
)

from evenshelf.functions.clock import hour_of_day
from evenshelf.operators.skew import TieredLookup

RMSE_DECIMALS = 6


@dataclass(frozen=True)
class CandidateModel:
    """A model that predicts a reading's ``wh`` from its other columns and its UTC ``hour`` of day.

    ``fit`` aggregates one transformer's training readings into an array of double parameters, and
    ``predict`` uses that array to compute a prediction for the current reading.
    """

    name: str
    fit: Callable[[], Column]
    predict: Callable[[Column], Column]


def _fit_hourly_means() -> Column:
    hourly_means = (avg(when(col("hour") == hour, col("wh"))) for hour in range(24))
    return array(*(coalesce(mean, avg("wh")) for mean in hourly_means))


def _fit_temperature_regression() -> Column:
    slope = when(
        F.min("temp_c") < F.max("temp_c"), regr_slope("wh", "temp_c")
    ).otherwise(0.0)
    return array(avg("wh") - slope * avg("temp_c"), slope)


MEAN_MODEL = CandidateModel("mean", lambda: array(avg("wh")), lambda params: params[0])
HOURLY_MODEL = CandidateModel(
    "hour", _fit_hourly_means, lambda params: params[col("hour")]
)
TEMPERATURE_MODEL = CandidateModel(
    "temperature",
    _fit_temperature_regression,
    lambda params: params[0] + params[1] * col("temp_c"),
)


def evaluate_candidates(
    readings: DataFrame, candidates: Sequence[CandidateModel], split_at: datetime
) -> DataFrame:
    """Train each candidate on the readings before ``split_at`` and evaluate it on the rest.

    Readings with a null temperature are ignored. Returns one row per ``model`` and transformer
    with both training and test data, containing ``parameters``, ``n_train``, ``n_test``, ``rmse``
    and ``is_best``. The best model has the lowest RMSE, with ties broken by model name.
    """
    valid_df = readings.where(col("temp_c").isNotNull()).withColumn(
        "hour", hour_of_day("read_at")
    )
    is_training = col("read_at") < lit(split_at)
    params = array(*(candidate.fit() for candidate in candidates)).alias("fits")
    train_groups = valid_df.where(is_training).groupBy("transformer_id")
    params_lookup = TieredLookup.of(
        train_groups.agg(count("*").alias("n_train"), params),
        ["transformer_id"],
        "n_train",
    )

    residuals = (
        col("wh") - c.predict(col("fits")[i]) for i, c in enumerate(candidates)
    )
    rmses = array(*(sqrt(avg(residual * residual)) for residual in residuals)).alias(
        "errors"
    )
    metrics_df = (
        params_lookup.attach(valid_df.where(~is_training))
        .where(col("n_train").isNotNull())
        .groupBy("transformer_id")
        .agg(count("*").alias("n_test"), rmses)
    )

    names = lit([candidate.name for candidate in candidates])
    trials = inline(arrays_zip(names, "fits", "errors")).alias(
        "model", "parameters", "rmse"
    )
    rank_window = Window.partitionBy("transformer_id").orderBy(
        F.round("rmse", RMSE_DECIMALS), "model"
    )
    return (
        metrics_df.join(params_lookup.table(), "transformer_id")
        .select("transformer_id", "n_train", "n_test", trials)
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def predict_with_best_model(
    readings: DataFrame, trials: DataFrame, candidates: Sequence[CandidateModel]
) -> DataFrame:
    """Add the transformer's best ``model`` from ``trials`` and ``predicted_wh`` to each reading.

    Both columns are null for a transformer without trials. The job fails if a selected model is
    not in ``candidates``.
    """
    best_df = trials.where("is_best").select(
        "transformer_id", "model", "parameters", "n_train"
    )
    model_lookup = TieredLookup.of(best_df, ["transformer_id"], "n_train")
    prediction = when(col("model").isNull(), None)
    for candidate in candidates:
        is_selected = col("model") == candidate.name
        prediction = prediction.when(is_selected, candidate.predict(col("parameters")))
    prediction = prediction.otherwise(
        raise_error(format_string("unknown model %s", "model"))
    )
    return model_lookup.attach(
        readings.withColumn("hour", hour_of_day("read_at"))
    ).select(*readings.columns, "model", prediction.alias("predicted_wh"))
