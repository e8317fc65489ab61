"""Tests for the error bounds of sketches and samples, and for model accuracy on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from changequay.functions.times import HOUR_MS, day_start_ms
from changequay.operators import sampling, sketches, volumes
from changequay.plans import estimates
from changequay.plans.inputs import Inputs
from changequay.plans.schemas import sampled_schema_discovery
from changequay.sources.file_log import filter_by_arrival_date
from tests.helpers import bag, make_change, make_df, records, sql_rows

LAST_WEEK = date(2025, 3, 24)


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    ids = defaultdict(list)
    for table, day, row_id in sql_rows(
        tables, "SELECT tableName, dt, id FROM registered_changes WHERE id IS NOT NULL"
    ):
        ids[table, day].append(row_id)
    actual = estimates.approx_rows_touched(spark, tables).collect()
    assert bag(row[:3] for row in actual) == bag(
        (*key, len(daily_ids)) for key, daily_ids in ids.items()
    )
    for table, day, _, rows_day, rows_week in actual:
        weekly_ids = {
            n
            for (other_table, other_day), daily_ids in ids.items()
            if other_table == table and 0 <= (day - other_day).days < 7
            for n in daily_ids
        }
        assert (rows_day, rows_week) == pytest.approx(
            (len(set(ids[table, day])), len(weekly_ids)), rel=0.05, abs=2
        )


def test_estimates_distinct_ids_over_date_range_from_compact_sketches(spark):
    ids_df = spark.range(600_000).selectExpr(
        "'parcels' AS tableName",
        "date_add(DATE'2025-03-01', int(id / 200000)) AS dt",
        "id % 300000 AS id",
    )
    daily_sketches_df = sketches.build_daily_id_sketches(ids_df)
    assert daily_sketches_df.select(F.max(F.length("sketch"))).first()[0] < 17_000
    [(_, n_rows)] = sketches.estimate_distinct_ids(
        daily_sketches_df, date(2025, 3, 2), date(2025, 3, 3)
    ).collect()
    assert n_rows == pytest.approx(300_000, rel=0.05)


def test_lag_quantiles_are_observed_values_within_rank_error(spark, tables):
    lags = defaultdict(list)
    query = "SELECT topic, kafka_ts::DATE, capture_ms - __source_ts_ms, arrival_ms - __source_ts_ms FROM changes"
    for topic, day, capture_lag, delivery_lag in sql_rows(tables, query):
        lags[topic, day, "delivery"].append(delivery_lag)
        if capture_lag is not None:
            lags[topic, day, "capture"].append(capture_lag)
    actual = estimates.approx_lag_quantiles(spark, tables).collect()
    expected = (
        (*key, len(group), sum(lag < 0 for lag in group), max(group))
        for key, group in lags.items()
    )
    assert bag(row[:6] for row in actual) == bag(expected)
    for row in actual:
        group = lags[row[:3]]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[6:]):
            assert estimate in group
            assert fmean(lag < estimate for lag in group) <= quantile + 0.005
            assert fmean(lag <= estimate for lag in group) >= quantile - 0.005


def assert_hot_keys_are_found(actual_df, counts: Counter) -> None:
    n_keyed = Counter(topic for topic, _ in counts.elements())
    reported = {(row.topic, row.key_text): row for row in actual_df.collect()}
    assert reported.keys() >= {
        key for key, n in counts.items() if n >= 0.002 * n_keyed[key[0]]
    }
    for key, row in reported.items():
        assert row.n_keyed == n_keyed[row.topic]
        assert counts[key] >= 0.001 * row.n_keyed >= abs(row.est_records - counts[key])


def test_detects_hot_keys_in_change_log(spark, tables):
    keys = sql_rows(
        tables,
        "SELECT topic, decode(kafka_key) FROM change_log WHERE kafka_key IS NOT NULL",
    )
    assert_hot_keys_are_found(estimates.approx_hot_keys(spark, tables), Counter(keys))


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys = (
        ["hot"] * 30_000
        + ["warm"] * 300
        + ["mild"] * 75
        + [str(n) for n in range(60_000)]
    )
    random.Random(1).shuffle(keys)
    log_df = make_df(
        spark,
        [("main", key.encode()) for key in keys],
        "topic string, kafka_key binary",
    )
    assert_hot_keys_are_found(
        sketches.find_frequent_keys(log_df, 0.002),
        Counter(("main", key) for key in keys),
    )


def test_sampled_rows_retain_full_change_history(spark, tables):
    population = sql_rows(
        tables,
        "SELECT tableName, id, count(*) FROM registered_changes WHERE id IS NOT NULL GROUP BY ALL",
    )
    sample = bag(estimates.sample_feed_by_row(spark, tables))
    assert sample <= bag(population)
    n_sampled = Counter(table for table, *_ in sample)
    for table, n_ids in Counter(table for table, *_ in population).items():
        assert abs(n_sampled[table] - n_ids / 10) <= 2 + 1.5 * math.sqrt(n_ids)


def test_row_sampling_depends_only_on_table_and_id(spark):
    values = [make_change("parcels", {"id": n}) for n in range(200)]
    first_sample, second_sample = (
        {
            row.value
            for row in sampling.sample_rows(
                records(spark, *log), ["parcels"], 0.1
            ).collect()
        }
        for log in (values, [None, *values[::-1], *values[:50]])
    )
    assert first_sample and first_sample == second_sample


def test_stratified_sample_has_exact_size_and_is_uniform(spark):
    sizes = {"large": 6_000, "middling": 300, "small": 7}
    log_df = records(
        spark,
        *(make_change(table) for table, size in sizes.items() for _ in range(size)),
    )
    sample = sampling.sample_changes(log_df, per_table=100).collect()
    assert Counter(row.tableName for row in sample) == {
        "large": 100,
        "middling": 100,
        "small": 7,
    }
    assert fmean(
        row.kafka_offset for row in sample if row.tableName == "large"
    ) == pytest.approx(3_000, abs=600)


def test_sampled_column_shares_are_within_tolerance_and_exact_for_small_tables(
    spark, tables
):
    n_changes = dict(
        sql_rows(tables, "SELECT tableName, count(*) FROM changes GROUP BY ALL")
    )
    query = "SELECT tableName, column_name, json_type, count(*) FROM sent_values WHERE is_payload GROUP BY ALL"
    shares = {row[:3]: row[3] / n_changes[row[0]] for row in sql_rows(tables, query)}
    actual = {row[:3]: row for row in sampled_schema_discovery(spark, tables).collect()}
    assert (
        shares.keys()
        >= actual.keys()
        >= {key for key, share in shares.items() if share >= 0.01}
    )
    for key, row in actual.items():
        assert row.n_sampled == min(2_000, n_changes[row.tableName])
        assert row.est_share == pytest.approx(
            shares[key], abs=0.06 if n_changes[row.tableName] > 2_000 else 1e-12
        )


def test_table_classifier_is_accurate_on_held_out_payloads(spark, medium_tables):
    predictions = estimates.route_untagged_messages(spark, medium_tables).collect()
    labels_query = f"SELECT DISTINCT tableName FROM changes WHERE arrival_ms < {day_start_ms(LAST_WEEK)}"
    labels = {table for (table,) in sql_rows(medium_tables, labels_query)}
    assert (
        fmean(
            row.predicted_table == row.actual_table
            for row in predictions
            if row.actual_table in labels
        )
        >= 0.95
    )
    assert all(
        row.predicted_table in labels and 0 <= row.confidence <= 1
        for row in predictions
    )


def test_predicts_table_for_every_payload_outside_training_set(spark, odd_tables):
    expected_query = f"""
        SELECT topic, kafka_partition, kafka_offset, tableName FROM keyed_records
        WHERE (tableName IS NULL OR arrival_ms >= {day_start_ms(LAST_WEEK)})
          AND len([key FOR key IN json_keys(message) IF NOT starts_with(key, '__')]) > 0
    """
    predictions = estimates.route_untagged_messages(spark, odd_tables).collect()
    assert bag(row[:4] for row in predictions) == bag(
        sql_rows(odd_tables, expected_query)
    )


def test_predicts_no_table_without_training_data(spark, odd_tables):
    predictions_df = estimates.route_untagged_messages(
        spark, odd_tables, train_before=date(2000, 1, 1)
    )
    assert set(bag(predictions_df.select("predicted_table", "confidence"))) == {
        (None, 0.0)
    }


def test_forecast_beats_mean_baseline_on_held_out_week(spark, medium_tables):
    hourly_counts = Counter(
        sql_rows(
            medium_tables,
            f"SELECT topic, arrival_ms - arrival_ms % {HOUR_MS} FROM records",
        )
    )
    n_train = Counter(
        topic
        for topic, hour in hourly_counts.elements()
        if hour < day_start_ms(LAST_WEEK)
    )
    forecasts = estimates.forecast_topic_volume(spark, medium_tables).collect()
    holdout_keys = [
        (topic, day_start_ms(LAST_WEEK) + n * HOUR_MS)
        for topic in n_train
        for n in range(168)
    ]
    assert bag(row[:3] for row in forecasts) == bag(
        (*key, hourly_counts[key]) for key in holdout_keys
    )
    baseline_error = sum(
        (row.n_records - n_train[row.topic] / (21 * 24)) ** 2 for row in forecasts
    )
    assert (
        sum((row.n_records - row.forecast) ** 2 for row in forecasts)
        <= 0.8 * baseline_error
    )


def test_held_out_records_do_not_leak_into_forecast(spark, odd_tables):
    log_df = Inputs(spark, odd_tables).log()
    with_holdout, without_holdout = (
        {
            row[:2]: row.forecast
            for row in volumes.forecast_hourly_volume(
                df, date(2025, 3, 3), LAST_WEEK
            ).collect()
        }
        for df in (log_df, filter_by_arrival_date(log_df, before=LAST_WEEK))
    )
    assert with_holdout == pytest.approx(without_holdout)
    assert min(without_holdout.values()) >= 0
