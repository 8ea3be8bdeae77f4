"""Tests for model accuracy on held-out data and for target leakage.

The ticket descriptions and load profiles in this module are synthetic.
"""

import math
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from meterlake.models import (
    anomalies,
    clustering,
    disaggregation,
    forecast,
    triage,
    usage_type,
)
from meterlake.operators.buildings import finite_readings
from meterlake.operators.household import SUBMETERS, stage_readings
from meterlake.queries import learning
from meterlake.queries.catalog import expand_sql
from meterlake.queries.inputs import Inputs, create_scratch_store
from meterlake.rules import TICKET_CATEGORIES
from meterlake.sources.store import Store
from tests.builders import (
    parse_timestamp,
    make_building,
    make_input_df,
    minute,
    reading,
    values,
)
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb

LOAD_SHAPES_SQL = """
SELECT building_id, list(kwh / level ORDER BY hour)
FROM (
    SELECT building_id, hour(ts) AS hour, avg(kwh) AS kwh,
        avg(avg(kwh)) OVER (PARTITION BY building_id) AS level
    FROM {{finite_feed}} WHERE meter_type = 'electricity' GROUP BY building_id, hour
)
WHERE level > 0 GROUP BY ALL HAVING count(*) = 24
"""
NAIVE_FORECAST_SQL = """
SELECT *, avg(actual_kwh) OVER (
    PARTITION BY building_id ORDER BY ts::DATE
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
) AS naive_kwh
FROM (
    SELECT building_id, ts, avg(kwh) AS actual_kwh
    FROM {{finite_feed}} WHERE meter_type = 'electricity' GROUP BY ALL
)
QUALIFY year(ts) = 2017 AND naive_kwh IS NOT NULL
"""
MEASURED_ZONES_SQL = """
SELECT household_id, hour_ts, readings_count, kitchen_wh, laundry_wh, climate_wh
FROM {{household_metric_hourly}} WHERE hour_ts >= '2008-01-01'
"""
HELD_OUT_TICKETS_SQL = """
SELECT work_order_id, category FROM {{work_order_table}}
WHERE (created_date < '2017-01-01'
    AND category IN ('HVAC', 'Electrical', 'Envelope', 'Lighting', 'Plumbing')) IS NOT TRUE
"""


@pytest.fixture
def sample(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.fixture
def new_store(spark):
    return lambda: create_scratch_store(spark, "test")


def assert_finite_and_non_negative(df, *columns):
    assert all(0 <= value < math.inf for row in values(df, *columns) for value in row)


def test_clusters_are_compact_and_distances_are_to_centroids(spark, data_dir, store):
    shapes = dict(connect_duckdb(data_dir).sql(expand_sql(LOAD_SHAPES_SQL)).fetchall())
    rows = learning.load_shape_clusters(spark, data_dir, store).collect()
    assert sorted(row.building_id for row in rows) == sorted(shapes)

    centroids = {}
    for summary in store.read(clustering.CLUSTERS_TABLE).collect():
        members = [
            shapes[row.building_id] for row in rows if row.cluster == summary.cluster
        ]
        centroids[summary.cluster] = np.mean(members, axis=0)
        assert summary.buildings == len(members)
        assert summary.mean_shape == approx(centroids[summary.cluster], abs=1e-8)
    assert set(centroids) <= set(range(6))
    assigned_to_nearest = 0
    for row in rows:
        distances = {
            key: math.dist(centroid, shapes[row.building_id])
            for key, centroid in centroids.items()
        }
        assert row.distance == approx(distances[row.cluster], abs=1e-7)
        assigned_to_nearest += distances[row.cluster] <= min(distances.values()) + 1e-9
    assert assigned_to_nearest >= 0.9 * len(rows)
    if len(rows) >= 30:
        total_sum_of_squares = np.var(list(shapes.values()), axis=0).sum() * len(rows)
        assert sum(row.distance**2 for row in rows) <= 0.4 * total_sum_of_squares


def test_clustering_is_invariant_to_scale_and_row_order(sample, new_store):
    readings_df = sample.readings()
    scaled_df = readings_df.withColumns(
        {"building_id": F.concat("building_id", F.lit("+")), "kwh": F.col("kwh") * 3}
    )
    combined_df = readings_df.union(scaled_df)
    clusters_df = clustering.cluster_load_shapes(combined_df, new_store())
    assert_same_rows(
        clustering.cluster_load_shapes(combined_df.repartition(5), new_store()),
        clusters_df,
    )
    assignments = dict(values(clusters_df, "building_id", "cluster"))
    assert all(
        assignments[name] == assignments[name.rstrip("+")] for name in assignments
    )


def test_clustering_raises_when_not_converged(sample, store, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        clustering.cluster_load_shapes(sample.readings(), store)


def test_forecasts_cover_every_hour_with_history(spark, data_dir, store):
    forecasts_df = learning.building_load_forecast(spark, data_dir, store)
    assert_finite_and_non_negative(forecasts_df, "predicted_kwh")
    baseline_df = store.read(forecast.FORECASTS_TABLE).drop("predicted_kwh")
    assert_matches_sql(
        baseline_df, connect_duckdb(data_dir), expand_sql(NAIVE_FORECAST_SQL)
    )


def test_forecasts_beat_naive_baseline_without_lookahead(sample, store, new_store):
    forecasts_df = forecast.backtest_forecasts(sample.readings(), store, 2017)
    errors = store.read(forecast.ERRORS).first()
    absolute_errors = [
        abs(a - b) for a, b in values(forecasts_df, "actual_kwh", "predicted_kwh")
    ]
    assert errors.model_mean_error_kwh == approx(np.mean(absolute_errors))
    assert errors.model_mean_error_kwh <= 0.5 * errors.naive_mean_error_kwh

    day, kwh = F.to_date("ts"), F.col("kwh")
    perturbed_kwh = F.when(day >= "2017-06-15", kwh * 9).otherwise(kwh)
    perturbed_df = sample.readings().withColumn("kwh", perturbed_kwh)
    perturbed_forecasts_df = forecast.backtest_forecasts(
        perturbed_df, new_store(), 2017
    )
    assert_same_rows(
        perturbed_forecasts_df.where(day <= "2017-06-15").drop("actual_kwh"),
        forecasts_df.where(day <= "2017-06-15").drop("actual_kwh"),
    )


def test_next_day_forecast_is_robust_to_recent_spike(spark):
    rows = [
        reading(f"2017-01-0{day} 08:00", kwh)
        for day, kwh in [(2, 4.0), (3, 5.0), (4, 90.0)]
    ]
    next_day_df = forecast.forecast_day(
        make_input_df(spark, "meter_readings", rows), date(2017, 1, 5)
    )
    assert (
        values(next_day_df.orderBy("ts"), "predicted_kwh")
        == [(33,)] * 8 + [(5,)] + [(33,)] * 15
    )
    assert set(values(next_day_df, "last_reading_date")) == {(date(2017, 1, 4),)}


def test_next_day_forecast_matches_backtest(spark, odd_dir, store):
    backtest_df = learning.building_load_forecast(spark, odd_dir, store).drop(
        "actual_kwh"
    )
    for day in (date(2017, 4, 1), date(2017, 4, 11)):
        expected_df = backtest_df.where(
            (F.to_date("ts") == day) & (F.minute("ts") == 0)
        )
        next_day_df = learning.next_day_load_forecast(spark, odd_dir, day=day).drop(
            "last_reading_date"
        )
        assert not expected_df.isEmpty()
        assert_same_rows(
            next_day_df.join(expected_df, ["building_id", "ts"], "left_semi"),
            expected_df,
        )


def test_usage_inference_predicts_known_label_for_every_metered_building(
    spark, data_dir
):
    predictions_df = learning.usage_type_inference(spark, data_dir)
    expected_sql = """SELECT DISTINCT building_id, primaryspaceusage FROM {{finite_feed}}
        LEFT JOIN building_metadata USING (building_id) WHERE meter_type = 'electricity'"""
    assert_matches_sql(
        predictions_df.drop("predicted_usage"),
        connect_duckdb(data_dir),
        expand_sql(expected_sql),
    )
    rows = values(predictions_df)
    assert {predicted for *_, predicted in rows} <= {label for _, label, _ in rows} - {
        None
    }


def test_usage_inference_beats_majority_class_regardless_of_batching(
    sample, store, new_store, monkeypatch
):
    predictions_df = usage_type.infer_usage(
        sample.readings(), sample.buildings(), store
    )
    labelled = values(predictions_df.dropna(), "primaryspaceusage", "predicted_usage")
    correct_count = sum(label == predicted for label, predicted in labelled)
    majority_count = max(Counter(label for label, _ in labelled).values())
    assert correct_count >= majority_count + 0.3 * len(labelled)
    assert (
        store.read(usage_type.ACCURACY).agg(F.sum("correct")).first()[0]
        == correct_count
    )

    monkeypatch.setattr(usage_type, "USAGES_PER_PASS", 2)
    batched_df = usage_type.infer_usage(
        sample.readings(), sample.buildings(), new_store()
    )
    assert_same_rows(batched_df, predictions_df)


@pytest.mark.parametrize("label", [None, "Office", "Something else"])
def test_building_label_does_not_leak_into_its_prediction(sample, new_store, label):
    metered_df = sample.buildings().join(sample.readings(), "building_id", "left_semi")
    is_target = (
        F.col("building_id")
        == metered_df.where("primaryspaceusage = 'Healthcare'").first()[0]
    )
    relabelled_df = sample.buildings().withColumn(
        "primaryspaceusage",
        F.when(is_target, label).otherwise(F.col("primaryspaceusage")),
    )
    before, after = (
        usage_type.infer_usage(sample.readings(), buildings_df, new_store())
        .where(is_target)
        .first()
        for buildings_df in (sample.buildings(), relabelled_df)
    )
    assert before.predicted_usage == after.predicted_usage


@pytest.mark.parametrize("label", [None, "Day", "Night"])
def test_borderline_building_is_excluded_from_its_class_centroid(spark, store, label):
    noon_kwh = {"day": 10.0, "night": 0.0, "borderline": 5.5}
    rows = [reading("2017-01-02 12:00", kwh, name) for name, kwh in noon_kwh.items()]
    rows += [
        reading("2017-01-02 00:00", 10 - kwh, name) for name, kwh in noon_kwh.items()
    ]
    buildings = [
        make_building(name, usage=usage)
        for name, usage in zip(noon_kwh, ["Day", "Night", label])
    ]
    predictions_df = usage_type.infer_usage(
        make_input_df(spark, "meter_readings", rows),
        make_input_df(spark, "building_metadata", buildings),
        store,
    )
    assert (
        dict(values(predictions_df, "building_id", "predicted_usage"))["borderline"]
        == "Day"
    )


def test_usage_inference_is_robust_to_misspelt_labels(spark, store):
    rng, rows, buildings = Random(0), [], []
    for i in range(200):
        usage, busy_hours = [("Office", range(9, 18)), ("Lodging", range(18, 24))][
            i % 2
        ]
        buildings.append(
            make_building(str(i), usage=usage.lower() if i < 20 else usage)
        )
        for hour in range(24):
            kwh = rng.uniform(0.7, 1.3) * (4 if hour in busy_hours else 1)
            rows.append(reading(f"2017-01-02 {hour:02}:00", kwh, str(i)))
    predictions_df = usage_type.infer_usage(
        make_input_df(spark, "meter_readings", rows),
        make_input_df(spark, "building_metadata", buildings),
        store,
    )
    assert predictions_df.where("predicted_usage = primaryspaceusage").count() >= 175


def test_triage_covers_every_held_out_ticket(spark, data_dir):
    predictions_df = learning.work_order_triage(spark, data_dir)
    held_out_sql = expand_sql(HELD_OUT_TICKETS_SQL)
    assert_matches_sql(
        predictions_df.drop("predicted_category"),
        connect_duckdb(data_dir),
        held_out_sql,
    )
    assert all(
        name in TICKET_CATEGORIES
        for (name,) in values(predictions_df, "predicted_category")
    )


def test_triage_is_accurate_and_saved_model_classifies_new_tickets(
    spark, sample_dir, store
):
    rows = values(learning.work_order_triage(spark, sample_dir, store))
    is_correct = [
        label == predicted for _, label, predicted in rows if label in TICKET_CATEGORIES
    ]
    assert np.mean(is_correct) >= 0.8
    assert store.read(triage.ACCURACY_TABLE).agg(F.sum("correct")).first()[0] == sum(
        is_correct
    )

    texts = [
        "The switchboard hums",
        " the  SWITCHBOARD\nHUMS",
        "点検 " * 9000 + "switchboard",
        None,
    ]
    new_tickets_df = spark.createDataFrame(
        [(str(i), None, text) for i, text in enumerate(texts)],
        "work_order_id string, category string, description string",
    )
    predictions_df = triage.predict_categories(
        new_tickets_df, Store(spark, store.location)
    ).orderBy("work_order_id")
    assert values(predictions_df, "predicted_category") == [("Electrical",)] * 3 + [
        ("HVAC",)
    ]


def test_triage_predicts_null_only_without_training_data(sample, new_store):
    untrained_df = triage.triage_tickets(
        sample.tickets(), new_store(), date(2000, 1, 1)
    )
    assert set(values(untrained_df, "predicted_category")) == {(None,)}
    lighting_df = sample.tickets().where("category = 'Lighting'")
    single_class_df = triage.triage_tickets(lighting_df, new_store(), date(2017, 1, 1))
    assert set(values(single_class_df, "predicted_category")) == {("Lighting",)}


def test_zone_estimates_cover_every_held_out_hour(spark, data_dir):
    estimates_df = learning.zone_disaggregation(spark, data_dir)
    estimate_cols = [f"est_{zone}_wh" for zone in SUBMETERS]
    assert_finite_and_non_negative(estimates_df, *estimate_cols)
    measured_df = estimates_df.drop(*estimate_cols)
    assert_matches_sql(
        measured_df, connect_duckdb(data_dir), expand_sql(MEASURED_ZONES_SQL)
    )


def test_zone_estimates_beat_mean_baseline_without_submeter_leakage(
    sample, store, new_store
):
    staged_df = sample.household_staged()
    cutoff = date(2008, 1, 1)
    estimates_df = disaggregation.disaggregate_zones(staged_df, store, cutoff)
    hourly_pdf = estimates_df.toPandas()
    is_training = F.year("reading_ts") < 2008
    training_pdf = (
        staged_df.where(is_training).select(*SUBMETERS.values()).dropna().toPandas()
    )
    errors = store.read(disaggregation.ERRORS_TABLE).collect()
    for row in errors:
        actual = hourly_pdf[f"{row.zone}_wh"]
        naive = training_pdf[SUBMETERS[row.zone]].mean() * hourly_pdf.readings_count
        assert row.naive_error_wh == approx((naive - actual).abs().sum())
        assert row.model_error_wh == approx(
            (hourly_pdf[f"est_{row.zone}_wh"] - actual).abs().sum()
        )
    assert sum(row.model_error_wh - 0.5 * row.naive_error_wh for row in errors) < 0

    masked_df = staged_df.withColumns(
        {c: F.when(is_training, F.col(c)) for c in SUBMETERS.values()}
    )
    measured_cols = [f"{zone}_wh" for zone in SUBMETERS]
    masked_estimates_df = disaggregation.disaggregate_zones(
        masked_df, new_store(), cutoff
    )
    assert_same_rows(
        masked_estimates_df.drop(*measured_cols), estimates_df.drop(*measured_cols)
    )


def test_zone_estimates_are_null_without_training_data(sample, store):
    staged_df = sample.household_staged()
    estimates_df = disaggregation.disaggregate_zones(staged_df, store, date(2000, 1, 1))
    assert set(values(estimates_df, "est_kitchen_wh")) == {(None,)}


def test_zone_training_handles_large_values_and_ignores_infinite_readings(spark, store):
    rows = [minute("2007-01-01", kw=3e5, submeters=(4e6, 0, 0))] * 5000
    rows += [minute("2007-01-01", kw=2e5, submeters=(2e6, 0, 0))] * 5000
    rows += [minute("2007-01-01", kw=3e5, submeters=("1e999", 0, 0))]
    rows += [
        minute(f"2008-01-0{n}", kw=kw)
        for n, kw in enumerate([3e5, 2e5, "1e999"], start=1)
    ]
    staged_df = stage_readings(make_input_df(spark, "household_readings", rows))
    estimates_df = disaggregation.disaggregate_zones(staged_df, store, date(2008, 1, 1))
    kitchen_wh = [
        wh for (wh,) in values(estimates_df.orderBy("hour_ts"), "est_kitchen_wh")
    ]
    assert kitchen_wh == approx([4e6, 2e6, 3e6])


def test_anomaly_scores_cover_every_reading(spark, data_dir):
    scores_df = learning.hourly_anomaly_scores(spark, data_dir)
    columns = ["building_id", "meter_type", "ts", "kwh"]
    expected_sql = f"""SELECT {", ".join(columns)} FROM meter_readings
        WHERE ts IS NOT NULL AND (kwh >= 0 OR NOT isfinite(kwh))"""
    assert_matches_sql(
        scores_df.select(*columns), connect_duckdb(data_dir), expected_sql
    )
    assert_finite_and_non_negative(finite_readings(scores_df), "anomaly_score")


def test_weekly_closing_day_is_anomalous_only_when_load_is_high(spark, store):
    rng, rows = Random(0), []
    for hour_offset in range(24 * 7 * 13):
        ts = parse_timestamp("2017-01-02") + timedelta(hours=hour_offset)
        is_busy = 0 < ts.weekday() < 5 and 8 <= ts.hour < 18
        rows.append(reading(ts, (100 if is_busy else 10) * rng.uniform(0.9, 1.1)))
    injected_anomalies = {
        parse_timestamp("2017-01-16 12:00"): 100.0,
        parse_timestamp("2017-03-13 12:00"): 100.0,
        parse_timestamp("2017-02-01 12:00"): math.nan,
        parse_timestamp("2017-02-02 12:00"): math.inf,
    }
    rows = [
        {**row, "kwh": injected_anomalies.get(row["ts"], row["kwh"])} for row in rows
    ]
    readings_df = make_input_df(spark, "meter_readings", rows)
    anomalies.fit_load_baselines(
        readings_df, make_input_df(spark, "building_metadata", []), store
    )
    scores_df = anomalies.score_readings(readings_df, store)
    assert {ts for (ts,) in values(scores_df.where("is_anomaly"), "ts")} == set(
        injected_anomalies
    )


def test_anomaly_detection_accounts_for_hour_weekday_and_season(spark, store):
    rng, rows = Random(0), []
    for start, scale in [("2017-01-02", 1), ("2017-06-05", 3)]:
        for hour_offset in range(24 * 56):
            ts = parse_timestamp(start) + timedelta(hours=hour_offset)
            is_busy = ts.weekday() < 5 and 8 <= ts.hour < 18
            rows.append(
                reading(ts, scale * (100 if is_busy else 10) * rng.uniform(0.9, 1.1))
            )
    injected_anomalies = {
        parse_timestamp("2017-01-11 03:00"): 100.0,
        parse_timestamp("2017-01-14 12:00"): 100.0,
        parse_timestamp("2017-01-17 12:00"): 300.0,
        parse_timestamp("2017-06-14 12:00"): 30.0,
    }
    rows = [
        {**row, "kwh": injected_anomalies.get(row["ts"], row["kwh"])} for row in rows
    ]
    readings_df = make_input_df(spark, "meter_readings", rows)
    buildings_df = make_input_df(spark, "building_metadata", [make_building("A")])
    anomalies.fit_load_baselines(readings_df, buildings_df, store)
    scores_df = anomalies.score_readings(readings_df, store)
    assert {ts for (ts,) in values(scores_df.where("is_anomaly"), "ts")} == set(
        injected_anomalies
    )

    unseen_season_rows = [
        reading("2017-10-04 03:00", 20.0),
        reading("2017-10-04 04:00", 200.0),
    ]
    unseen_scores_df = anomalies.score_readings(
        make_input_df(spark, "meter_readings", unseen_season_rows), store
    )
    assert values(unseen_scores_df.orderBy("ts"), "is_anomaly") == [(False,), (True,)]
