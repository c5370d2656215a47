"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from gridgauge.operators.ordering import sort_with_salt
from gridgauge.registry import discover_queries
from gridgauge.sources.tables import load
from tests.helpers import collect_rows, sample, settings


def get_executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "counter_increase",
        "cpu_busy_episodes",
        "cpu_rolling_anomalies",
        "energy_hourly_series",
        "forecast_backtest",
        "history_gaps",
        "scrape_health",
        "service_network_traffic",
    ],
)
def test_series_jobs_scan_once_and_stay_in_the_jvm(spark, data_root, name):
    plan = get_executed_plan(
        discover_queries()[name](spark, str(data_root / "sf0.001"))
    )
    assert len(re.findall("FileScan(?!.*metric_specs)", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("energy_date_range", r"PushedFilters: \[[^]]*GreaterThanOrEqual\(fecha"),
        ("energy_sample", "TakeOrderedAndProject"),
        (
            "memory_over_time",
            r"EqualTo\(metrica,memory_usage\)\], ReadSchema: struct<instante",
        ),
        (
            "memory_mean",
            "ReadSchema: struct<contenedor:string,metrica:string,valor:double>",
        ),
        ("cpu_trend_fit", r"partial_max\(struct"),
        ("top_cpu_per_window", "WindowGroupLimit .* Partial"),
    ],
)
def test_data_is_reduced_before_shuffle(spark, data_root, name, expected):
    plan = get_executed_plan(
        discover_queries()[name](spark, str(data_root / "sf0.001"))
    )
    assert re.search(expected, plan)


def test_salted_sort_spreads_skewed_keys_across_partitions(spark):
    skewed_df = spark.range(8_000, numPartitions=16).selectExpr(
        "IF(id % 100 = 0, id, 7) AS k"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_rows(
            sort_with_salt(skewed_df, "k").selectExpr(
                "k", "spark_partition_id() AS part"
            )
        )
    assert rows == sorted(rows)
    assert (
        max(
            sum(partition_id == index for _, partition_id in rows) for index in range(4)
        )
        < 3_000
    )
