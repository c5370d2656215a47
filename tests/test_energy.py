"""Tests for loading, reporting, modelling and augmenting readings. Malformed inputs are synthetic."""

import statistics
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gridgauge import schemas
from gridgauge.energy import cleaning, models, queries, reports, synthetic
from gridgauge.sinks.tables import append_batch, read_batches
from gridgauge.sources.database import session_database
from gridgauge.sources.tables import load
from tests.helpers import (
    assert_same_rows,
    make_readings,
    collect_rows,
    run_duckdb_sql,
    second,
)

HOUR, DAY = 3_600, 86_400
JITTER = synthetic.Jitter(undated=second(7 * HOUR), seed=5)
CURRENT_CONSUMPTION_SQL = """
    SELECT idexcel, fecha, arg_max_null(consumo, id)::DOUBLE AS latest FROM energy_readings
    WHERE idexcel IS NOT NULL AND fecha IS NOT NULL
    GROUP BY ALL HAVING latest IS NOT NULL ORDER BY ALL
"""


def line(plant, consumo="1", hour=0):
    return f"2024-01-01 {hour:02}:00:00,{consumo},2,{hour},{plant}"


def test_hourly_means_round_half_away_from_zero(spark):
    rows = [(1, 0, 0.001, -0.001)] + [(1, 0, 0, 0)] * 31 + [(1, None, None, 1)]
    assert collect_rows(reports.compute_hourly_profile(make_readings(spark, rows))) == [
        (None, None, Decimal(1)),
        (0, Decimal("0.0000313"), Decimal("-0.0000313")),
    ]


def test_date_range_filter_is_inclusive_and_sorted_by_time(spark):
    readings_df = make_readings(
        spark, [(1, offset, 1, 1) for offset in (11, 10, None, 5, 0, -1)]
    )
    filtered_df = reports.filter_readings_between(
        readings_df, second(0), "2024-01-01 00:00:10"
    )
    assert collect_rows(filtered_df, "id") == [(5,), (4,), (2,)]


def test_hourly_series_interpolates_gaps_up_to_24_hours(spark):
    rows = [
        (1, 0, 0, 0),
        (1, 24 * HOUR, 24, 0),
        (1, 49 * HOUR, 1, 0),
        (1, 49 * HOUR + 5, 2, 0),
    ]
    assert_same_rows(
        collect_rows(cleaning.build_hourly_series(make_readings(spark, rows))),
        [(1, second(h * HOUR), float(h), int(h in (0, 24))) for h in range(25)]
        + [(1, second(49 * HOUR), 1.5, 2)],
    )


def test_repeated_deduplication_removes_no_additional_rows(spark):
    rows = [
        (1, 0, 1, 1),
        (1, 0, None, None),
        (None, 0, 1, 1),
        (None, 0, 1, 1),
        (1, None, 1, 1),
    ]
    deduplicated_df = cleaning.deduplicate_readings(make_readings(spark, rows))
    assert sorted(collect_rows(deduplicated_df, "id", "n_versions")) == [
        (2, 2),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    assert cleaning.deduplicate_readings(deduplicated_df).count() == 4


def test_database_append_is_atomic_and_tolerates_task_retries(spark):
    readings_df = make_readings(spark, [(plant, 0, 1, None) for plant in range(8)])
    failing_df = readings_df.withColumn(
        "idexcel", expr("IF(id = 8, raise_error('lost'), idexcel)")
    )
    with session_database(spark) as database:
        database.create_if_absent(readings_df, "readings")
        with pytest.raises(Exception, match="lost"):
            database.append(failing_df, "readings", connections=1)
        assert database.extent(spark, "readings", "id") == (0, 0, 0)
        database.append(readings_df.union(readings_df.limit(3)), "readings")
        assert database.extent(spark, "readings", "id") == (8, 1, 8)


def test_preview_returns_first_ten_rows_in_load_order(spark):
    readings_df = make_readings(spark, [(1, -n, 1, 1) for n in range(30)]).orderBy(
        "fecha"
    )
    assert collect_rows(
        reports.preview_readings(readings_df.repartition(3)), "id"
    ) == list(zip(range(1, 11)))


def test_balance_rollup_separates_surplus_and_deficit_at_every_grain(spark):
    rows = [
        (1, 0, 9, 9),
        (1, 0, 1, 4),
        (1, 31 * DAY, 5, 3),
        (2, 0, 2, 1),
        (2, HOUR, 7, None),
    ]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert set(
        collect_rows(reports.compute_balance_rollup(make_readings(spark, rows)))
    ) == {
        ("plant_month", 1, january, 1, 1, 4, 3, 0),
        ("plant_month", 1, february, 1, 5, 3, 0, 2),
        ("plant_month", 2, january, 1, 2, 1, 0, 1),
        ("plant", 1, None, 2, 6, 7, 3, 2),
        ("plant", 2, None, 1, 2, 1, 0, 1),
        ("month", None, january, 2, 3, 5, 3, 1),
        ("month", None, february, 1, 5, 3, 0, 2),
        ("total", None, None, 3, 8, 8, 3, 3),
    }


def test_peak_days_and_peak_readings_break_ties_by_earliest_time(spark):
    rows = [(1, 0, 3, 0), (1, HOUR, 3, 0), (1, DAY, 6, 0), (1, 2 * DAY, 7, 0)]
    assert sorted(
        collect_rows(reports.find_peak_days(make_readings(spark, rows), n_days=2))
    ) == [
        (1, 1, date(2024, 1, 3), 7, 1, 7, second(2 * DAY)),
        (1, 2, date(2024, 1, 1), 6, 2, 3, second(0)),
    ]


def test_quality_report_counts_reading_under_each_failed_check(spark):
    rows = [(1, 0, 1, 1), (1, 0, -1, None), (1, None, 1, 1), (1, HOUR, 1, 1)]
    readings_df = make_readings(spark, rows)
    hour_mismatch_df = readings_df.withColumn(
        "hora_dia", expr("IF(id = 4, 2, hora_dia)")
    )
    actual = collect_rows(cleaning.build_quality_report(hour_mismatch_df))
    assert actual == [(1, 4, 1, 1, 1, 2, 1, second(0), second(HOUR))]


def test_day_ahead_forecast_uses_trailing_two_week_hourly_means(spark):
    rows = [
        (1, 0, 900, 900),
        (1, DAY, 2, -5),
        (1, 14 * DAY, 4, 1),
        (1, 14 * DAY + HOUR, 8, None),
    ]
    actual = sorted(collect_rows(models.forecast_day_ahead(make_readings(spark, rows))))
    assert [row[1] for row in actual] == [
        second(15 * DAY + hour * HOUR) for hour in range(24)
    ]
    assert [row[2:] for row in actual] == [
        (3.0, 0.0),
        (8.0, None),
        *[(None, None)] * 22,
    ]


def test_sample_is_uniform_and_independent_of_partitioning(spark, data_root):
    readings_df = load(spark, str(data_root / "sf0.01"), "energy_readings")
    complete_rows = sorted(collect_rows(readings_df.dropna(subset=reports.MEASURES)))
    sampled_rows = collect_rows(synthetic.sample(readings_df))
    assert len(set(sampled_rows)) == 200
    quartile_counts = Counter(
        complete_rows.index(row) * 4 // len(complete_rows) for row in sampled_rows
    )
    assert all(22 <= quartile_counts[quartile] <= 78 for quartile in range(4))
    assert_same_rows(
        collect_rows(synthetic.sample(readings_df.repartition(7))), sampled_rows
    )
    assert set(collect_rows(synthetic.sample(readings_df, seed=1))) != set(sampled_rows)


def test_jitter_is_bounded_and_independent_across_columns(spark):
    rows = [(1, 0, 1_000, -1_000)] * 5_000 + [(None, None, 0, 0), (1, 0, 1, None)]
    readings_df = make_readings(spark, rows)
    jittered_rows = sorted(
        collect_rows(synthetic.generate_jittered_copies(readings_df, JITTER))
    )
    assert jittered_rows == sorted(
        collect_rows(
            synthetic.generate_jittered_copies(readings_df.repartition(3), JITTER)
        )
    )
    assert jittered_rows.pop()[2:] == (0, 0, 7, None)

    day_offsets = [(row[1] - second(0)).total_seconds() / DAY for row in jittered_rows]
    consumo, generacion = (
        [abs(float(row[index])) for row in jittered_rows] for index in (2, 3)
    )
    assert set(day_offsets) == set(range(1, 366))
    assert statistics.fmean(day_offsets) == pytest.approx(
        183, abs=600 / len(day_offsets) ** 0.5
    )
    for measure in (consumo, generacion):
        assert 850 <= min(measure) < 851 < 1_149 < max(measure) <= 1_150
    assert (
        np.abs(np.corrcoef([day_offsets, consumo, generacion]) - np.eye(3)).max() < 0.05
    )


@pytest.mark.parametrize("consumo", [None, 9_999_999])
def test_augment_leaves_table_unchanged_on_no_eligible_rows_or_overflow(
    spark, tmp_path, consumo
):
    append_batch(make_readings(spark, [(1, 0, consumo, 1)]), str(tmp_path))
    if consumo is None:
        assert synthetic.augment_table(spark, str(tmp_path), JITTER, 100).count() == 0
    else:
        with pytest.raises(Exception, match="does not fit"):
            synthetic.augment_table(spark, str(tmp_path), JITTER, 100)
    assert read_batches(spark, str(tmp_path), schemas.READINGS).count() == 1


@pytest.mark.parametrize("data_set", ["sf0.001", "sf0.01"])
def test_consumption_model_halves_baseline_error_on_holdout(spark, data_root, data_set):
    rows_by_plant = defaultdict(list)
    for row in run_duckdb_sql(CURRENT_CONSUMPTION_SQL, data_root / data_set)[1]:
        rows_by_plant[row[0]].append(row)
    expected = []
    for rows in rows_by_plant.values():
        n_training = len(rows) - len(rows) // 5
        mean = statistics.fmean(row[2] for row in rows[:n_training])
        expected += [(*row, mean) for row in rows[n_training:]]

    predictions = collect_rows(
        queries.energy_consumption_model(spark, str(data_root / data_set))
    )
    assert_same_rows(
        [(*row[:2], float(row[2]), row[3]) for row in predictions], expected
    )
    baseline_error, model_error = (
        statistics.median(abs(float(row[2]) - row[index]) for row in predictions)
        for index in (3, 4)
    )
    assert model_error <= baseline_error / 2


def test_holdout_values_do_not_leak_into_predictions(spark):
    def get_predictions(holdout_value):
        rows = [(1, h * HOUR, h if h < 16 else holdout_value, 0) for h in range(20)]
        return collect_rows(
            models.predict_holdout_consumption(make_readings(spark, rows)).drop(
                "consumo"
            )
        )

    assert (
        sorted(get_predictions(0))
        == sorted(get_predictions(9_999))
        == [(1, second(h * HOUR), 7.5, 7.5) for h in range(16, 20)]
    )


@pytest.mark.parametrize("data_set", ["sf0.001", "sf0.01"])
def test_plants_are_assigned_to_nearest_centroid(spark, data_root, data_set):
    hourly_consumption = defaultdict(lambda: [[] for _ in range(24)])
    for plant, timestamp, consumo in run_duckdb_sql(
        CURRENT_CONSUMPTION_SQL, data_root / data_set
    )[1]:
        if consumo > 0:
            hourly_consumption[plant][timestamp.hour].append(consumo)
    plants = sorted(plant for plant, hours in hourly_consumption.items() if all(hours))
    means = np.array(
        [[np.mean(values) for values in hourly_consumption[plant]] for plant in plants]
    )
    profiles = means / means.sum(axis=1, keepdims=True)

    actual = sorted(
        collect_rows(queries.energy_profile_clusters(spark, str(data_root / data_set)))
    )
    assert [row[:2] for row in actual] == [
        (p, sum(map(len, hourly_consumption[p]))) for p in plants
    ]
    labels = np.array([row[2] for row in actual])
    cluster_ids = np.unique(labels)
    assert [
        np.array(plants)[labels == cluster_id].min() for cluster_id in cluster_ids
    ] == list(cluster_ids)
    assert len(cluster_ids) == 4
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert [row[3] for row in actual] == pytest.approx(
        squared_distances.min(axis=1), abs=1e-15
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= profiles.var(axis=0).sum() * len(plants) / 4
    )


@pytest.mark.parametrize("n_shapes", [1, 2, 4])
def test_few_distinct_profiles_form_one_cluster_each(spark, n_shapes):
    rows = [
        (plant, h * HOUR, 1.001 + (h == plant % n_shapes) * 10 ** (2 * h - 3), 0)
        for plant in range(9)
        for h in range(24)
    ]
    assert_same_rows(
        collect_rows(models.cluster_daily_profiles(make_readings(spark, rows))),
        [(plant, 24, plant % n_shapes, 0.0) for plant in range(9)],
    )
