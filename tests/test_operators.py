"""Tests comparing the generic operators with brute force on data spanning block boundaries."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from gridgauge.functions.times import bucket_start
from gridgauge.operators import huber
from gridgauge.operators.huber import fit_huber_lines
from gridgauge.operators.joins import (
    MAX_BROADCAST_BYTES,
    attach_by_key,
    is_broadcastable,
    asof_join,
)
from gridgauge.operators.ordering import (
    add_row_numbers,
    add_running_sums,
    running_total,
    top_k_per_key,
)
from gridgauge.operators.regression import (
    compute_block_moments,
    fit_lines,
    fit_expanding_lines,
)
from gridgauge.operators.segmentation import segment_by_level_shift
from gridgauge.operators.smoothing import smooth_level_and_trend
from gridgauge.operators.versions import get_latest_records, upsert_rows
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, second, settings

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_series_df(spark, series):
    rows = [
        (key, second(t), float(v)) for key, points in series.items() for t, v in points
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "key string, t timestamp, v double")


@pytest.fixture(scope="module")
def series():
    """Three series: a long one with gaps from one second to days, a short one and a single point."""
    rng = random.Random(7)
    gap_seconds = [1, 1, 1, 5, 15, 59, 60, 61, 299, 300, 4_000, 200_000]

    def make_points(n):
        times = accumulate(rng.choices(gap_seconds, k=n), initial=-900)
        return [(t, rng.uniform(0, 200)) for t in times]

    return {"long": make_points(600), "short": make_points(8), "single": [(3_600, 5.0)]}


def test_get_latest_records_takes_all_values_from_same_row(spark):
    rows = [
        ("a", "f1", 9, 1.0, "x"),
        ("a", "f2", 1, None, "y"),
        (None, "f1", 2, 3.0, None),
    ]
    df = spark.createDataFrame(
        rows, "key string, file string, line int, v double, unit string"
    )
    latest_by_file_and_line = get_latest_records(
        df, ["key"], ["file", "line"], ["v", "unit"], "n"
    )
    assert_same_rows(
        collect_rows(latest_by_file_and_line), [(*rows[1], 2), (*rows[2], 1)]
    )
    latest_by_file = get_latest_records(df, ["key"], ["file"], ["v"])
    assert_same_rows(
        collect_rows(latest_by_file), [("a", "f2", None), (None, "f1", 3.0)]
    )


def test_upsert_rows_labels_outcomes_and_overwrites_with_nulls(spark):
    existing_df = spark.createDataFrame(
        [(1, 1.0), (2, 2.0), (3, None)], "key int, v double"
    )
    incoming_df = spark.createDataFrame(
        [(2, None), (3, None), (4, None)], "key int, v double"
    )
    assert_same_rows(
        collect_rows(upsert_rows(existing_df, incoming_df, ["key"], ["v"])),
        [
            (1, 1.0, "kept"),
            (2, None, "updated"),
            (3, None, "unchanged"),
            (4, None, "inserted"),
        ],
    )


def test_top_k_returns_all_rows_of_groups_smaller_than_k(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 2), ("b", 0)], "key string, v int"
    )
    ranked_df = top_k_per_key(df, ["key"], [desc("v")], 2)
    assert_same_rows(collect_rows(ranked_df), [("a", 3, 1), ("a", 2, 2), ("b", 0, 1)])


def test_running_sums_continue_across_blocks(spark, series):
    sum_exprs = {"rank": lit(1), "sum": col("v")}
    sums_df = add_running_sums(
        make_series_df(spark, series), ["key"], bucket_start("t", 500), "t", sum_exprs
    )
    expected = [
        (key, rank, len(points), total)
        for key, points in series.items()
        for rank, total in enumerate(accumulate(v for _, v in points), 1)
    ]
    assert_same_rows(
        collect_rows(sums_df, "key", "rank", "rank_total", "sum"), expected
    )


def test_running_total_and_row_numbers_span_partitions(spark):
    df = spark.range(1_000, numPartitions=5).select(
        (col("id") * 7_919 % 1_000).alias("k")
    )
    with settings(spark, NO_COALESCING_CONF):
        totals = collect_rows(running_total(df, ["k"], col("k") - 400, "total"))
        row_numbers = collect_rows(add_row_numbers(df, ["k"], "n", start_after=2**40))
    assert sorted(totals) == list(enumerate(accumulate(k - 400 for k in range(1_000))))
    assert sorted(row_numbers) == [(k, 2**40 + k + 1) for k in range(1_000)]
    assert add_row_numbers(df.where("k < 0"), ["k"], "n").count() == 0


@pytest.mark.parametrize("claimed_size", [2, MAX_BROADCAST_BYTES + 1])
def test_attach_by_key_matches_inner_join_with_or_without_broadcast(
    spark, series, claimed_size
):
    df = make_series_df(spark, series)
    lookup_df = spark.createDataFrame(
        [("long", 1), ("long", 2), ("other", 3)], "key string, n int"
    )
    joined_df = attach_by_key(
        df, lookup_df, ["key"], bucket_start("t", 86_400), claimed_size
    )
    assert_same_rows(collect_rows(joined_df), collect_rows(df.join(lookup_df, "key")))


def test_wide_rows_exceed_broadcast_limit_despite_low_row_count(spark):
    df = spark.range(100).withColumn("nested", expr("map(1, repeat('x', 400000))"))
    assert is_broadcastable(df.select("id")) and not is_broadcastable(df)


def test_asof_join_includes_probe_time_and_excludes_lookback_boundary(spark, series):
    probes = [
        (key, t + lag)
        for key in series
        for t, _ in series[key]
        for lag in (-1, 0, 59, 60)
    ]
    expected = [
        (
            key,
            second(probe_time),
            next(
                (v for t, v in series[key][::-1] if probe_time - 60 < t <= probe_time),
                None,
            ),
        )
        for key, probe_time in probes
    ]
    df = spark.createDataFrame(
        [(key, second(t)) for key, t in probes], "key string, t timestamp"
    )
    joined_df = asof_join(
        df, make_series_df(spark, series), ["key"], "t", "v", 60, chunk_seconds=45
    )
    assert_same_rows(collect_rows(joined_df), expected)


def fit_least_squares(points):
    minutes = [(t - points[0][0]) / 60 for t, _ in points]
    if len(points) < 2:
        return None, None
    return tuple(statistics.linear_regression(minutes, [v for _, v in points]))


def test_fit_lines_is_numerically_stable_for_short_series_with_large_timestamps(
    spark, series
):
    series = {**series, "brief": [(3_598 + t, 100.0 + t * t) for t in range(5)]}
    fits_df = fit_lines(make_series_df(spark, series), ["key"], "t", "v")
    assert_same_rows(
        collect_rows(fits_df, "key", "n_points", "first_at", "slope", "intercept"),
        [
            (key, len(p), second(p[0][0]), *fit_least_squares(p))
            for key, p in series.items()
        ],
        slack={3: 1e-14},
    )


def test_fit_expanding_lines_matches_refitting_before_each_block(spark, series):
    points_df = make_series_df(spark, series).withColumn(
        "block", bucket_start("t", 900)
    )
    fits_df = fit_expanding_lines(
        compute_block_moments(points_df, ["key"], "t", "v"), ["key"]
    )
    expected = []
    for key, points in series.items():
        for block, _ in groupby(t // 900 * 900 for t, _ in points):
            prior_points = [(t, v) for t, v in points if t < block]
            last_value = prior_points[-1][1] if prior_points else None
            expected.append(
                (
                    key,
                    second(block),
                    len(prior_points),
                    *fit_least_squares(prior_points),
                    last_value,
                )
            )
    assert_same_rows(collect_rows(fits_df.drop("first_at")), expected)


def test_huber_fit_minimizes_loss(spark, series):
    rng = random.Random(3)
    series = {
        **series,
        "bursty": [
            (t * 15, 0.1 * t + rng.gauss(0, 2) + 300 * (t > 180)) for t in range(200)
        ],
        "two_levels": [(t * 60, 1_000 * (t % 2) + rng.random()) for t in range(41)],
        "stale_start": [(-2e7, 500), *((t, 40 + rng.gauss(0, 20)) for t in range(100))],
        "exact": [(t * 60, 3 + 2 * t) for t in range(6)],
    }
    fits_df = fit_huber_lines(
        make_series_df(spark, series), ["key"], "t", "v", delta=5.0, min_points=5
    )
    fits = collect_rows(fits_df, "key", "intercept", "slope", "mean_loss")
    assert sorted(key for key, *_ in fits) == sorted(set(series) - {"single"})
    for key, intercept, slope, loss in fits:
        actual_loss = brute_force.huber_loss(series[key], intercept, slope)
        assert loss == pytest.approx(actual_loss, abs=1e-9)
        assert loss <= brute_force.min_huber_loss(series[key]) * 1.001 + 1e-9


def test_later_huber_iterations_scan_only_unconverged_keys(spark, monkeypatch):
    series = {
        "easy": [(t, 3 + 2 * t) for t in range(500)],
        "hard": [(t * 60, t % 7 + 300 * (t > 40)) for t in range(50)],
        "beyond_doubles": [(t, 1e200 * (-1) ** t) for t in range(6)],
    }
    row_counts = []
    original_attach = huber.attach_by_key

    def count_and_attach(df, *args):
        row_counts.append(df.count())
        return original_attach(df, *args)

    monkeypatch.setattr(huber, "attach_by_key", count_and_attach)
    fits_df = fit_huber_lines(
        make_series_df(spark, series), ["key"], "t", "v", delta=5.0
    )
    converged = dict(collect_rows(fits_df, "key", "converged"))
    assert converged.keys() == series.keys() and converged["easy"] and converged["hard"]
    assert row_counts[0] == 556 and row_counts[-1] <= 56


def test_huber_fit_reports_non_convergence(spark):
    points_df = make_series_df(
        spark, {"noisy": [(t, t * t % 17 * 3) for t in range(20)]}
    )
    fits_df = fit_huber_lines(points_df, ["key"], "t", "v", delta=5.0, tolerance=-0.5)
    assert collect_rows(fits_df, "converged") == [(False,)]


@pytest.mark.parametrize(("alpha", "beta"), [(0.3, 0.1), (0.01, 0.001), (1, 1)])
def test_smoothing_matches_holt_recurrence(spark, series, alpha, beta):
    expected = []
    for key, points in series.items():
        level, trend = points[0][1], 0.0
        for _, value in points[1:]:
            level, prev_level = alpha * value + (1 - alpha) * (level + trend), level
            trend = beta * (level - prev_level) + (1 - beta) * trend
        expected.append((key, len(points), second(points[-1][0]), level, trend))
    smoothed_df = smooth_level_and_trend(
        make_series_df(spark, series), ["key"], "t", "v", alpha, beta
    )
    assert_same_rows(collect_rows(smoothed_df), expected)


def test_level_segments_match_recursive_binary_segmentation(spark, series):
    series = {
        **series,
        "tied": list(enumerate([0.1] * 5 + [50.1] + [100.1] * 5)),
        "just_ten": list(enumerate([20] * 6 + [30] * 6)),
        "spike": list(enumerate([1.8e19] + [20] * 29 + [80] * 30)),
        "stairs": [(t * 7_200, t // 6 * 40) for t in range(130)],
    }
    assert_same_rows(
        collect_rows(
            segment_by_level_shift(
                make_series_df(spark, series), ["key"], "t", "v", 4, 5, 10.0
            )
        ),
        [
            (key, second(first), second(last), size, mean)
            for key, points in series.items()
            for first, last, size, mean in brute_force.segments(points)
        ],
    )
