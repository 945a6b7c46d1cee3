"""Jobs that process raw power meter readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from evenshelf.models import load_forecast
from evenshelf.models.load_trials import (
    CandidateModel,
    predict_with_best_model,
    evaluate_candidates,
)
from evenshelf.operators import readings
from evenshelf.scratch import materialize
from evenshelf.sources.tables import save, save_tables


def clean_readings(raw_readings: DataFrame, output: str) -> DataFrame:
    """Deduplicate, then write valid rows to ``readings`` and invalid rows to ``quarantine``."""
    valid, invalid = readings.validate_readings(
        materialize(readings.deduplicate_readings(raw_readings))
    )
    return save_tables(
        output, readings=readings.prepare_model_inputs(valid), quarantine=invalid
    )["readings"]


def run_model_trials(
    raw_readings: DataFrame,
    candidates: Sequence[CandidateModel],
    split_at: datetime,
    output: str,
) -> DataFrame:
    """Fit and score models per transformer. Writes the tables ``trials`` and ``quarantine``."""
    valid, invalid = readings.validate_readings(
        materialize(readings.deduplicate_readings(raw_readings))
    )
    trials = evaluate_candidates(valid, candidates, split_at)
    return save_tables(output, trials=trials, quarantine=invalid)["trials"]


def apply_saved_models(
    raw_readings: DataFrame, candidates: Sequence[CandidateModel], trials_folder: str
) -> DataFrame:
    """Add a prediction to each valid reading using the best model saved by ``run_model_trials``."""
    trials = raw_readings.sparkSession.read.parquet(f"{trials_folder}/trials")
    predictions = predict_with_best_model(
        readings.get_valid_readings(raw_readings), trials, candidates
    )
    return predictions.select(
        *readings.READING_KEY, "transformer_id", "wh", "model", "predicted_wh"
    )


def forecast_loads(
    raw_readings: DataFrame, start: datetime, n_hours: int, output: str
) -> DataFrame:
    """Fit and save each transformer's load profile on data before ``start``, then forecast."""
    history = readings.get_valid_readings(
        raw_readings.where(col("read_at") < lit(start))
    )
    profiles = load_forecast.fit_load_profiles(readings.hourly_loads(history))
    return load_forecast.forecast(save(profiles, f"{output}/profiles"), start, n_hours)
