"""Gauge and counter resampling: worked examples and a brute-force rate for irregular series."""

import random
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest

from gridgauge.monitoring import health, usage
from gridgauge.monitoring.usage import CPU, MEMORY
from gridgauge.operators.resample import counter_rate
from tests.helpers import assert_same_rows, make_samples, collect_rows, sample, second

MIB = 1_048_576
STEADY_COUNTER = {10: 110, 20: 120, 30: 130, 40: 140, 50: 150, 60: 160}
RESET_COUNTER = {10: 100, 20: 110, 30: 5, 40: 15, 50: 25, 60: 35}


def make_series_df(spark, series):
    rows = [
        (key, second(float(t)), float(v))
        for key in series
        for t, v in series[key].items()
    ]
    return spark.createDataFrame(rows, "key string, ts timestamp, value double")


def brute_force_rate(samples, eval_ts):
    points = [(t, v) for t, v in samples.items() if eval_ts - 60 < t <= eval_ts]
    if len(points) < 2:
        return None
    increase = sum(
        curr if curr < prev else curr - prev
        for (_, prev), (_, curr) in pairwise(points)
    )
    (first_ts, first_value), (last_ts, _) = points[0], points[-1]
    span = last_ts - first_ts
    avg_interval = span / (len(points) - 1)
    boundary_gaps = (first_ts - eval_ts + 60, eval_ts - last_ts)
    start_gap, end_gap = (
        avg_interval / 2 if gap >= avg_interval * Fraction(11, 10) else gap
        for gap in boundary_gaps
    )
    if increase > 0 and first_value >= 0:
        start_gap = min(start_gap, span * first_value / increase)
    return float(increase * (span + start_gap + end_gap) / span / 60)


@pytest.fixture(scope="module")
def irregular():
    rng = random.Random(11)
    intervals_ms = (1, 999, 5_000, 10_000, 11_000, 59_999, 60_000, 300_000)
    intervals = [Fraction(ms, 1_000) for ms in intervals_ms]

    def generate_counter():
        value, samples = -20.0, {}
        for t in accumulate(rng.choices(intervals, [1, 4, 6, 6, 4, 1, 1, 1], k=120)):
            is_reset = rng.random() < 0.1
            value = (
                rng.random() if is_reset else value + rng.choice([0, rng.random() * 9])
            )
            samples[t] = value
        return samples

    return {key: generate_counter() for key in "abc"}


def test_gauge_forward_fills_over_invalid_samples_until_lookback_expires(spark):
    values = [(5, MIB), (8, 2 * MIB), (8, 3 * MIB), (9, None), (10, "nan"), (11, "inf")]
    samples = make_samples(spark, [sample(MEMORY.metric_name, t, v) for t, v in values])
    assert_same_rows(
        collect_rows(usage.build_panel(samples, mib=MEMORY)),
        [(second(t), "core", 1.0 if t < 8 else 3.0) for t in range(5, 308)],
    )


def test_label_pattern_requires_full_match(spark):
    names = ["web", "web-2", "Web", "web\n", " web", "db", "", None]
    samples = make_samples(spark, [sample("m", 0, 1, name) for name in names])
    series_df = health.list_series(samples, ["m"], "web|db")
    assert sorted(collect_rows(series_df, "contenedor")) == [("db",), ("web",)]


def test_series_is_identified_by_unordered_label_set(spark):
    samples = make_samples(
        spark,
        [
            sample("m", 0, 1, a="1", b="2"),
            sample("m", 0, 2, b="2", a="1"),
            sample("m", 60, 2, a="1", b="2"),
            sample("m", 90, None, a="1", b="2"),
            sample("m", 119.999, 2, a="1", b="2"),
            sample("m", 0, None, a="1,b=2"),
            sample("other", 0, 1, a="1", b="2"),
        ],
    )
    assert collect_rows(health.scrape_health(samples)) == [
        ("desconocido", 7, 3, 6, 2, 1, 1)
    ]


def test_counter_increase_counts_each_delta_once(spark):
    values = {0: 10, 299: 15, 300: 4, 90_000: 6}
    samples = make_samples(
        spark, [sample("x_total", t, v) for t, v in values.items()] * 2
    )
    assert_same_rows(
        collect_rows(
            usage.counter_increase(samples),
            "window_start",
            "increase",
            "n_pairs",
            "n_resets",
        ),
        [(second(0), 5.0, 1, 0), (second(300), 4.0, 1, 1), (second(90_000), 2.0, 1, 0)],
    )
