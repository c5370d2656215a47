"""Tests that approximate reports match exact results within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import unix_seconds

from gridgauge.energy.queries import approx_energy_duration_curve
from gridgauge.history.queries import approx_usage_percentiles
from gridgauge.monitoring.health import estimate_active_series
from gridgauge.monitoring.queries import approx_active_series
from tests.helpers import collect_rows, run_duckdb_sql


def assert_within_rank_error(estimate, sorted_values, quantile, error):
    min_rank = max(math.floor((quantile - error) * len(sorted_values)), 1)
    assert (
        estimate
        in sorted_values[
            min_rank - 1 : math.ceil((quantile + error) * len(sorted_values))
        ]
    )


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.001", "sf0.1"], indirect=True)
def test_usage_percentiles(spark, data_dir):
    sql = """SELECT contenedor, metrica, list(valor ORDER BY valor) FROM metric_history
             WHERE contenedor IS NOT NULL AND metrica IS NOT NULL AND isfinite(valor)
             GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in run_duckdb_sql(sql, data_dir)[1]}
    actual = collect_rows(approx_usage_percentiles(spark, str(data_dir)))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(exact[key])) for key in exact
    )
    for row in actual:
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_within_rank_error(estimate, exact[row[:2]], quantile, 0.005)


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.001", "sf0.1"], indirect=True)
def test_duration_curve(spark, data_dir):
    sql = """SELECT year(make_timestamp(epoch_us(fecha))), medida, list(nivel ORDER BY nivel)
             FROM energy_readings UNPIVOT (nivel FOR medida IN (consumo, generacion))
             WHERE fecha IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in run_duckdb_sql(sql, data_dir)[1]}
    actual = sorted(collect_rows(approx_energy_duration_curve(spark, str(data_dir))))
    assert [row[:4] for row in actual] == [
        (*key, pct, len(exact[key])) for key in sorted(exact) for pct in range(1, 100)
    ]
    for year, measure, pct, _, level in actual:
        assert_within_rank_error(level, exact[year, measure], pct / 100, 0.002)


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.01"], indirect=True)
def test_active_series(spark, data_dir):
    sql = """SELECT metric_name, make_timestamp(epoch_us(ts) // 300000000 * 300000000) AS w,
                    count(*), count(DISTINCT list_sort(map_entries(label_map)))
             FROM container_samples GROUP BY metric_name, ROLLUP (w)"""
    exact = {row[:3]: row[3] for row in run_duckdb_sql(sql, data_dir)[1]}
    actual = collect_rows(approx_active_series(spark, str(data_dir)))
    assert len(actual) == len(exact)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(exact, rel=0.05, abs=2)


def test_active_series_at_high_cardinality(spark):
    samples = spark.range(400_000).selectExpr(
        "'m' AS metric_name",
        "timestamp_seconds(id DIV 1000) AS ts",
        "map('id', string(id % 150000)) AS label_map",
    )
    actual_df = estimate_active_series(samples).select(
        unix_seconds("window_start"), "approx_series"
    )
    exact = {0: 150_000, 300: 100_000, None: 150_000}
    assert dict(collect_rows(actual_df)) == pytest.approx(exact, rel=0.05)
