from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, unix_seconds

from evenshelf.models import load_forecast
from evenshelf.models.load_trials import (
    HOURLY_MODEL,
    MEAN_MODEL,
    TEMPERATURE_MODEL,
    CandidateModel,
)
from evenshelf.models.shelf_cost import ShelfCost
from evenshelf.operators import readings
from evenshelf.plans import metering
from evenshelf.queries import inputs, meters, streams_sql
from tests.support import at, create_df, run_sql, settings, collect_sorted_rows

TIMING_SCHEMA = "n_books long, n_bytes long, millis long"


def make_reading_row(hour, wh, temp_c=None, transformer_id=1, received=0):
    return (
        transformer_id or 0,
        transformer_id,
        at(hour),
        at(hour + received),
        wh,
        temp_c,
    )


def test_invalid_correction_is_quarantined_without_restoring_original(spark, tmp_path):
    rows = [
        make_reading_row(0, 5),
        make_reading_row(0, -1, received=1),
        make_reading_row(1, 1500, received=2.5),
        make_reading_row(2, None),
    ]
    valid_df = metering.clean_readings(
        create_df(spark, rows * 2, "meter_readings"), str(tmp_path)
    )
    assert collect_sorted_rows(valid_df, "kwh", "is_late") == [(1.5, True)]
    reasons = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "reason"
    )
    assert reasons == [("negative value",), ("no value",)]


def test_days_and_hours_use_utc_regardless_of_session_time_zone(spark):
    readings_df = create_df(
        spark,
        [
            make_reading_row(23.75, 2),
            make_reading_row(23.25, 1),
            make_reading_row(24, 4),
        ],
        "meter_readings",
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        daily_rows = collect_sorted_rows(
            readings.build_daily_profiles(readings_df), "read_date", "wh_values"
        )
        hourly_rows = collect_sorted_rows(
            readings.hourly_loads(readings_df), unix_seconds("hour_start"), "total_wh"
        )
    assert daily_rows == [(date(2024, 3, 1), [1, 2]), (date(2024, 3, 2), [4])]
    assert hourly_rows == [(at(23).timestamp(), 3), (at(24).timestamp(), 4)]


def test_dst_transition_does_not_mark_readings_late_or_skip_hours(spark):
    # Daylight saving time starts in New York at hour 223.
    readings_df = create_df(
        spark, [make_reading_row(222, 1, received=1.5)], "meter_readings"
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert collect_sorted_rows(
            readings.prepare_model_inputs(readings_df), "is_late"
        ) == [(False,)]
        profiles_df = load_forecast.fit_load_profiles(
            readings.hourly_loads(readings_df)
        )
        hours = collect_sorted_rows(
            load_forecast.forecast(profiles_df, at(192), 48), unix_seconds("hour_start")
        )
    assert hours == [(at(hour).timestamp(),) for hour in range(192, 240)]


def test_peaks_are_independent_of_chunk_boundaries():
    rows = [
        (9, 1, 20, 10),
        (9, 1, 10, 5),
        (9, 2, 30, 100),
        (9, 2, 20, 90),
        (9, 3, 10, 5),
    ]
    group_pdf = pd.DataFrame(
        rows, columns=["transformer_id", "meter_id", "micros", "wh"]
    )
    for chunk_size in range(1, 6):
        peaks_pdf = readings.find_peaks(
            group_pdf[start : start + chunk_size] for start in range(0, 5, chunk_size)
        )
        assert peaks_pdf.values.tolist() == [[9, 5, 3, 100, 20, pytest.approx(55.9)]]


def test_selects_data_generating_model_for_each_transformer(
    spark, tmp_path, either_plan
):
    load_functions = {
        1: lambda hour, temp: 7,
        2: lambda hour, temp: 3 * temp + 1,
        3: lambda hour, temp: hour % 24,
        4: lambda hour, temp: min(hour, 47),
    }
    rows = [
        make_reading_row(hour, load_fn(hour, hour % 7), hour % 7, transformer_id)
        for transformer_id, load_fn in load_functions.items()
        for hour in range(60)
    ]
    peak_model = CandidateModel(
        "peak", lambda: array(F.max("wh").cast("double")), lambda params: params[0]
    )
    readings_df = create_df(
        spark,
        [*rows, make_reading_row(0, 1, 1, 5), make_reading_row(0, 1, 1, None)],
        "meter_readings",
    )
    trials_df = metering.run_model_trials(
        readings_df,
        [MEAN_MODEL, HOURLY_MODEL, TEMPERATURE_MODEL, peak_model],
        at(48),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        trials_df.where("is_best"), "transformer_id", "model", F.round("rmse", 6)
    ) == [
        (1, "hour", 0),
        (2, "temperature", 0),
        (3, "hour", 0),
        (4, "peak", 0),
    ]
    coefficients = trials_df.where("transformer_id = 2 AND is_best").first().parameters
    assert coefficients == pytest.approx([1, 3])
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_forecast_ignores_future_readings_and_fills_unseen_hours(spark, tmp_path):
    rows = [
        make_reading_row(0, 10),
        make_reading_row(24, 10),
        make_reading_row(48, 100),
        make_reading_row(1, 0),
        make_reading_row(72, 9999),
    ]
    forecast_df = metering.forecast_loads(
        create_df(spark, rows, "meter_readings"), at(72), 3, str(tmp_path)
    )
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == [25.0, 0.0, 30.0]
    saved_profiles_df = spark.read.parquet(f"{tmp_path}/profiles")
    assert collect_sorted_rows(
        load_forecast.forecast(saved_profiles_df, at(72), 3)
    ) == collect_sorted_rows(forecast_df)


def test_forecast_beats_hourly_mean_baseline_on_holdout_days(spark, data_dir):
    loads_pdf = run_sql(streams_sql.HOURLY_LOADS, data_dir).to_pandas()
    loads_pdf["hour"] = loads_pdf["hour_start"].dt.hour
    train_pdf = loads_pdf[loads_pdf["hour_start"] < inputs.METER_SPLIT_TIME]
    hourly_means = (
        train_pdf.groupby(["transformer_id", "hour"])["total_wh"]
        .mean()
        .rename("hourly")
    )
    overall_means = (
        train_pdf.groupby("transformer_id")["total_wh"].mean().rename("overall")
    )

    forecast_pdf = (
        meters.forecast_transformer_load(spark, data_dir).toArrow().to_pandas()
    )
    assert (
        len(forecast_pdf) == 48 * len(overall_means)
        and forecast_pdf["forecast_wh"].ge(0).all()
    )
    holdout_pdf = (
        forecast_pdf.merge(loads_pdf)
        .join(hourly_means, ["transformer_id", "hour"])
        .join(overall_means, "transformer_id")
    )
    baseline = holdout_pdf["hourly"].fillna(holdout_pdf["overall"])
    actual = holdout_pdf["total_wh"]
    assert (holdout_pdf["forecast_wh"] - actual).abs().sum() < (
        baseline - actual
    ).abs().sum()


def test_shelf_cost_recovers_coefficients_from_nearly_collinear_features(
    spark, tmp_path
):
    features = [(n_books, n_books * 10**11 + n_books % 3) for n_books in range(1, 30)]
    timings = [
        (n_books, n_bytes, 500 + 40 * n_books + 2 * n_bytes)
        for n_books, n_bytes in features
    ]
    invalid_timings = [(1, 1, None), (1, 1, -1), (None, 1, 9), (1, None, 9)]
    ShelfCost.fit(create_df(spark, timings + invalid_timings, TIMING_SCHEMA)).save(
        spark, f"{tmp_path}/cost"
    )
    assert ShelfCost.load(spark, f"{tmp_path}/cost") == ShelfCost(500, 40, 2)


@pytest.mark.parametrize(
    "timings", [[], [(1, 5, 9), (2, 3, 4)], [(n, 3 * n + 1, n % 4) for n in range(9)]]
)
def test_shelf_cost_falls_back_to_unit_weight_without_unique_fit(spark, timings):
    cost_model = ShelfCost.fit(create_df(spark, timings, TIMING_SCHEMA))
    shelf_df = create_df(spark, [(1, 1, None)], TIMING_SCHEMA)
    assert collect_sorted_rows(
        shelf_df, cost_model.predicted_millis(), cost_model.packing_weight()
    ) == [(None, 1)]
