"""Per-transformer queries on power meter readings, with heavily skewed group sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from evenshelf.models.load_trials import HOURLY_MODEL, MEAN_MODEL, TEMPERATURE_MODEL
from evenshelf.operators import capacity, readings, sketches
from evenshelf.plans import metering
from evenshelf.queries.inputs import METER_SPLIT_TIME
from evenshelf.scratch import new_scratch_path
from evenshelf.sources.tables import read_table

CLUSTER_SIZES = (2, 4, 6, 8, 12, 16, 32, 64)
FORECAST_HOURS = 48
MODELS = (MEAN_MODEL, HOURLY_MODEL, TEMPERATURE_MODEL)


def screen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated, valid readings, converted for modelling."""
    return metering.clean_readings(
        _read_raw_readings(spark, data_dir), new_scratch_path(spark, "readings")
    )


def meter_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time-ordered load profile for each meter and day."""
    return readings.build_daily_profiles(
        readings.get_valid_readings(_read_raw_readings(spark, data_dir))
    )


def network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single row of control totals from the raw readings."""
    return readings.compute_control_totals(_read_raw_readings(spark, data_dir))


def apply_per_transformer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and smoothed peak load with a Python function over each transformer's group."""
    return readings.compute_peak_loads(_read_raw_readings(spark, data_dir))


def fold_per_transformer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transformer peaks from partial aggregates, so no task reads an entire hot key."""
    return readings.compute_peak_loads_two_phase(_read_raw_readings(spark, data_dir))


def transformer_model_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of three models per transformer and flag the best one."""
    raw_readings = _read_raw_readings(spark, data_dir)
    model_dir = new_scratch_path(spark, "trials")
    trials = metering.run_model_trials(
        raw_readings, MODELS, METER_SPLIT_TIME, model_dir
    )
    return trials.select(
        "transformer_id", "model", "n_train", "n_test", "rmse", "is_best"
    )


def apply_transformer_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading with the prediction from its transformer's best saved model."""
    raw_readings = _read_raw_readings(spark, data_dir)
    model_dir = new_scratch_path(spark, "trials")
    metering.run_model_trials(raw_readings, MODELS, METER_SPLIT_TIME, model_dir)
    return metering.apply_saved_models(raw_readings, MODELS, model_dir)


def forecast_transformer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each transformer's hourly load for the two days after its training data."""
    raw_readings = _read_raw_readings(spark, data_dir)
    output_dir = new_scratch_path(spark, "forecast")
    return metering.forecast_loads(
        raw_readings, METER_SPLIT_TIME, FORECAST_HOURS, output_dir
    )


def bin_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rows per worker when packing whole transformers for 2 to 64 workers."""
    weights = _count_rows_by_key(spark, data_dir, "transformer_id")
    return capacity.sweep_bin_counts(weights, "transformer_id", CLUSTER_SIZES)


def split_heavy_transformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split oversized transformers into slices of whole meters, sized for the largest cluster."""
    weights = _count_rows_by_key(spark, data_dir, "transformer_id", "meter_id")
    slices = capacity.split_heavy_groups(
        weights, "transformer_id", "meter_id", max(CLUSTER_SIZES)
    )
    return slices.withColumnRenamed("weight", "n_rows")


def approx_heavy_transformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transformers with roughly 2% or more of all rows, without shuffling by key."""
    raw_readings = _read_raw_readings(spark, data_dir)
    return sketches.find_hot_keys(
        raw_readings, "transformer_id", min_share=0.02, max_error=0.001
    )


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def _count_rows_by_key(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    keyed_readings = _read_raw_readings(spark, data_dir).where(
        col("transformer_id").isNotNull()
    )
    return keyed_readings.groupBy(*keys).agg(count("*").alias("weight"))
