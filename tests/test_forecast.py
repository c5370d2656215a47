"""Tests for forecast runs, the run store, forecast reports and the trained CPU model."""

import statistics

import pytest
from pyspark.sql.functions import col, when

from gridgauge import schemas
from gridgauge.forecast import linear, models, queries, reports
from gridgauge.functions.times import (
    MICROS_PER_SECOND,
    timestamp_lit,
    from_micros,
    to_utc,
)
from gridgauge.history.points import get_metric_points, compute_minute_means
from gridgauge.sinks.run_store import RunStore
from gridgauge.sources.tables import load
from tests import brute_force
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_history,
    collect_rows,
    run_duckdb_sql,
    second,
    stopping_at_move,
    read_visible_files,
)

SERIES = {
    "up": [(0, 10), (60, 12), (120, 99), (120, 14), (180, 16), (240, 18), (240, None)],
    "down": [(0, 22), (30, 20), (120, 14), (180, 10), (240, 6)],
    "flat": [(t, 150) for t in range(0, 300, 60)],
    "short": [(0, 1), (60, 2), (120, 3), (180, 4), (180, 5)],
}


@pytest.fixture(scope="module")
def history(spark):
    return make_history(
        spark, [(service, t, v) for service in SERIES for t, v in SERIES[service]]
    )


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path))


def make_forecasts_df(spark, rows):
    records = [
        (
            second(run_offset),
            second(0),
            service,
            schemas.CPU,
            1.0,
            None,
            linear.MODEL_NAME,
            slope,
        )
        for run_offset, service, slope in rows
    ]
    return spark.createDataFrame(records, schemas.FORECASTS)


def test_forecast_extrapolates_each_series_from_its_last_point(
    history, store, tmp_path
):
    report = linear.run_forecast(history, store, second(0))
    assert (report.samples_read, report.services_skipped, report.rows_written) == (
        21,
        1,
        45,
    )
    assert collect_rows(report.skipped) == [("short", 4)]
    coefficients = {"up": (10, 2.0), "down": (22, -4.0), "flat": (150, 0.0)}
    assert_same_rows(
        collect_rows(store.read().drop("generado_en", "metrica", "unidad", "modelo")),
        [
            (second(minute * 60), service, max(0.0, intercept + slope * minute), slope)
            for service, (intercept, slope) in coefficients.items()
            for minute in range(5, 20)
        ],
    )
    csv_bytes = b"".join(
        read_visible_files(tmp_path / "prediccion_cpu_20240101T000000Z").values()
    )
    assert (
        b"00:00,2024-01-01 00:05:00,up,cpu_usage,20.0,percent,regresion_lineal_r,2.0\n"
        in csv_bytes
    )


def test_rerun_overwrites_same_timestamp_and_preserves_older_runs(history, store):
    linear.run_forecast(history, store, second(0))
    linear.run_forecast(history, store, second(600))
    linear.run_forecast(
        history, store, second(600), linear.Horizon(1, 30), min_samples=4
    )
    row_counts = collect_rows(store.read().groupBy("generado_en").count())
    assert dict(row_counts) == {second(0): 45, second(600): 4}
    forecast_df = store.read(second(600)).where("contenedor = 'up'")
    assert collect_rows(forecast_df, "instante_prediccion", "valor_predicho") == [
        (second(630), 31.0)
    ]


def test_all_skipped_services_are_stored_separately_from_forecasts(
    spark, history, store
):
    short_history = make_history(
        spark, [(f"s{n}", t, 1) for n in range(50) for t in range(n % 4 + 1)]
    )
    linear.run_forecast(history.union(short_history), store, second(0))
    expected = {"short": 4, **{f"s{n}": n % 4 + 1 for n in range(50)}}
    assert dict(collect_rows(store.skipped(second(0)))) == expected
    assert store.read().count() == 45


def test_latest_run_is_found_by_name_and_plain_file_is_replaced(
    history, store, tmp_path
):
    linear.run_forecast(history, store, second(0))
    csv_path = tmp_path / "prediccion_cpu_20240101T001000Z.csv"
    csv_path.write_text(
        "2024-01-01 00:10:00,2024-01-01 00:11:00,old,cpu_usage,1,percent,m,0\n"
    )
    assert store.read_latest().inputFiles() == [csv_path.as_uri()]
    linear.recompute_latest_run(history, store)
    row_counts = dict(collect_rows(store.read().groupBy("generado_en").count()))
    assert row_counts == {second(0): 45, second(600): 45}


@pytest.mark.parametrize("keep", ["valor IS NULL", "contenedor = 'short'"])
def test_nothing_is_written_without_an_eligible_service(history, store, tmp_path, keep):
    with pytest.raises(linear.NothingToForecast):
        linear.run_forecast(history.where(keep), store, second(0))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("move", "names"), [(2, {"gone"}), (3, {"up", "down", "flat"})]
)
def test_interrupted_rerun_is_atomic(spark, history, store, move, names):
    other_runs = [(None, "", None), (None, "", None), (600, 'a,"b" ', float("nan"))]
    store.put_all(make_forecasts_df(spark, [*other_runs, (600.5, "gone", 1.0)]))
    with stopping_at_move(move), pytest.raises(SimulatedCrash):
        linear.recompute_latest_run(history, store)
    rows = collect_rows(store.read())
    assert {row[2] for row in rows if row[0] == second(600.5)} == names
    assert_same_rows(
        [row for row in rows if row[0] != second(600.5)],
        collect_rows(make_forecasts_df(spark, other_runs)),
    )


def test_trends_are_classified_before_rounding_for_latest_run_only(spark):
    slopes = {
        "up": 2.0,
        "over": 0.01000001,
        "edge": -0.01,
        "down": -4.0,
        "unknown": None,
    }
    rows = [(60, service, slope) for service, slope in slopes.items()]
    forecasts = make_forecasts_df(
        spark, [*rows, (0, "gone", 5.0), (None, "undated", 5.0)]
    )
    assert collect_rows(reports.trends(forecasts)) == [
        ("up", 2.0, reports.RISING),
        ("over", 0.01, reports.RISING),
        ("edge", -0.01, reports.STABLE),
        ("down", -4.0, reports.FALLING),
        ("unknown", None, reports.STABLE),
    ]


def test_summary_and_series_reports_are_sorted(spark):
    points = [
        ("a", 120, 1.0),
        ("b", 60, 9.0),
        ("c", 60, None),
        ("a", 60, 4.0),
        (None, 120, 5.0),
    ]
    rows = [
        (second(0), second(t), service, "m", value, "u", "x", 0.0)
        for service, t, value in points
    ]
    forecasts = spark.createDataFrame(rows, schemas.FORECASTS)
    assert collect_rows(reports.summary(forecasts)) == [
        ("b", 9.0, 9.0, 9.0),
        (None, 5.0, 5.0, 5.0),
        ("a", 1.0, 2.5, 4.0),
        ("c", None, None, None),
    ]
    assert [row[1] for row in collect_rows(reports.series(forecasts))] == [
        "a",
        "b",
        "c",
        None,
        "a",
    ]


def test_trend_change_is_reported_only_when_classification_changes(spark):
    slopes = {0: 0.5, 60: 0.02, 120: 0.01, 200_000: -1.0}
    changes = reports.find_trend_changes(
        make_forecasts_df(spark, [(t, "a", s) for t, s in slopes.items()])
    )
    assert sorted(collect_rows(changes)) == [
        ("a", second(120), 0.01, reports.STABLE, second(60), 0.02, reports.RISING),
        (
            "a",
            second(200_000),
            -1.0,
            reports.FALLING,
            second(120),
            0.01,
            reports.STABLE,
        ),
    ]


def test_eligibility_counts_distinct_valid_timestamps(history):
    assert sorted(collect_rows(linear.check_eligibility(history))) == [
        ("down", 5, 5, 5, True, 15),
        ("flat", 5, 5, 5, True, 15),
        ("short", 5, 5, 4, False, 0),
        ("up", 7, 6, 5, True, 15),
    ]


def test_forecasts_time_until_memory_limit(spark):
    coefficients = {"leaking": (1_000, 12), "steady": (100, 0), "full": (3_000, -1)}
    rows = [
        (service, 60 * m, a + b * m)
        for service, (a, b) in coefficients.items()
        for m in range(5)
    ]
    growth = linear.forecast_memory_growth(make_history(spark, rows, schemas.MEMORY))
    assert_same_rows(
        collect_rows(growth.drop("n_points", "last_at")),
        [
            ("leaking", 12.0, 1_048.0, 1_000 / 12),
            ("steady", 0.0, 100.0, None),
            ("full", -1.0, 2_996.0, 0.0),
        ],
    )


def test_next_minute_fit_converges_and_logs_overflow(spark, caplog):
    columns = [
        "last_point",
        *(f"mean_{lag}_before" for lag in range(1, 6)),
        "cpu_actual",
    ]
    rows = [
        (50.0, 50.0 + n, *[50.0] * 4, 50 + n / 2 + 900 * (n % 5 == 0))
        for n in range(1, 41)
    ]
    weights = models.fit_next_minute_model(
        spark.createDataFrame(rows, columns), tolerance=1e-6
    )
    assert weights == pytest.approx([0.5, 0, 0, 0, 0], abs=0.005)
    overflow_df = spark.createDataFrame(
        [(0.0, 1e300, 0.0, 0.0, 0.0, 0.0, 1.0)], columns
    )
    assert models.fit_next_minute_model(overflow_df) == [0.0] * 5
    assert "did not converge" in caplog.text


def load_series_by_service(data_dir, time_expr):
    """Load each service's CPU points with DuckDB, averaged by the SQL expression `time_expr`."""
    sql = f"""
        WITH points AS (
            SELECT contenedor, epoch_us(instante) / 1e6 AS t,
                   arg_max(valor, (file_name, line_id)) AS v
            FROM metric_history
            WHERE metrica = 'cpu_usage' AND isfinite(valor + t) AND contenedor IS NOT NULL
            GROUP BY ALL
        )
        SELECT contenedor, list([moment, mean] ORDER BY moment)
        FROM (SELECT contenedor, {time_expr} AS moment, avg(v) AS mean FROM points GROUP BY ALL)
        GROUP BY contenedor
    """
    return dict(run_duckdb_sql(sql, data_dir)[1])


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.001"], indirect=True)
def test_robust_trend_loss_is_within_tolerance_of_minimum(spark, data_dir):
    series = load_series_by_service(data_dir, "t")
    fits = collect_rows(queries.cpu_robust_trend(spark, str(data_dir)))
    point_counts = [
        (service, len(points)) for service, points in series.items() if len(points) >= 5
    ]
    assert sorted(row[:2] for row in fits) == sorted(point_counts)
    for service, _, *coefficients, loss in fits:
        assert loss == pytest.approx(
            brute_force.huber_loss(series[service], *coefficients), abs=1e-9
        )
        assert loss <= brute_force.min_huber_loss(series[service]) * 1.001 + 1e-9


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.01"], indirect=True)
def test_level_shifts_match_brute_force(spark, data_dir):
    expected = [
        (
            service,
            from_micros(int(first) * MICROS_PER_SECOND),
            from_micros(int(last) * MICROS_PER_SECOND),
            size,
            mean,
        )
        for service, means in load_series_by_service(
            data_dir, "floor(t / 60) * 60"
        ).items()
        for first, last, size, mean in brute_force.segments(means)
    ]
    assert_same_rows(
        collect_rows(queries.cpu_level_shifts(spark, str(data_dir))), expected
    )


def test_next_minute_model_beats_mean_baseline_without_data_leakage(spark, data_root):
    history = load(spark, str(data_root / "sf0.01"), "metric_history")
    minute_rows = collect_rows(
        compute_minute_means(get_metric_points(history, schemas.CPU))
    )
    means = {
        (service, minute.timestamp()): mean for service, minute, mean, _ in minute_rows
    }
    cutoff = to_utc(queries.TRAINING_CUTOFF)
    expected = []
    for service, minute, mean, _ in minute_rows:
        lagged_means = [
            means.get((service, minute.timestamp() - 60 * lag)) for lag in range(1, 6)
        ]
        if minute >= cutoff and None not in lagged_means:
            expected.append((service, minute, mean, statistics.fmean(lagged_means)))

    predictions = collect_rows(models.predict_holdout_next_minute(history, cutoff))
    assert_same_rows([row[:4] for row in predictions], expected)
    baseline_mae, model_mae = (
        statistics.fmean(abs(row[2] - row[i]) for row in predictions) for i in (3, 4)
    )
    assert model_mae <= 0.95 * baseline_mae
    assert min(row[4] for row in predictions) >= 0

    holdout_shift = when(col("instante") >= timestamp_lit(cutoff), 1_000).otherwise(0)
    perturbed_df = models.predict_holdout_next_minute(
        history.withColumn("valor", col("valor") + holdout_shift), cutoff
    )
    assert_same_rows(
        [(row[0], row[4]) for row in collect_rows(perturbed_df) if row[1] == cutoff],
        [(row[0], row[4]) for row in predictions if row[1] == cutoff],
    )


def test_next_minute_model_falls_back_to_last_value_without_training_data(spark):
    history = make_history(
        spark, [("a", minute * 60, minute) for minute in range(56, 63)]
    )
    predictions = models.predict_holdout_next_minute(history, second(0))
    assert sorted(collect_rows(predictions, "cpu_actual", "cpu_predicted")) == [
        (61.0, 60.0),
        (62.0, 61.0),
    ]
