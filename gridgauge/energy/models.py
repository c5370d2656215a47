"""Forecasting and clustering models based on each plant's daily load profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    date_diff,
    explode,
    expr,
    lit,
    map_from_entries,
    median,
    percentile,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
    zip_with,
)

from gridgauge.energy.cleaning import (
    BLOCK_SECONDS,
    get_latest_readings,
    has_reading_key,
    unrounded_mean,
)
from gridgauge.functions.numbers import clip_at_zero
from gridgauge.functions.times import (
    DAY,
    HOUR,
    bucket_start,
    add_seconds,
    utc_date,
    utc_hour,
)
from gridgauge.operators.joins import attach_by_key, broadcast_if_small
from gridgauge.operators.ordering import add_running_sums
from gridgauge.sinks.workspace import materialize

_HOURS_PER_DAY = 24
# Effectively unbounded: every k-means iteration lowers the cost, so the centroids always converge.
_MAX_ITERATIONS = 2**31 - 1


def forecast_day_ahead(readings: DataFrame, recent_days: int = 14) -> DataFrame:
    """Forecast the 24 hours after each plant's last day using its recent hour-of-day means."""
    keyed = readings.where(has_reading_key())
    day = utc_date("fecha")
    last_days = materialize(
        keyed.groupBy("idexcel").agg(F.max(day).alias("last_day")), "days"
    )
    # Filter out old readings before deduplication so that only recent ones are shuffled.
    with_last_day = attach_by_key(keyed, last_days, ["idexcel"], F.hash("id") % 128)

    hourly = (
        get_latest_readings(
            with_last_day.where(date_diff("last_day", day) < recent_days)
        )
        .groupBy("idexcel", utc_hour("fecha").alias("hour"))
        .agg(
            clip_at_zero(unrounded_mean("consumo")).alias("consumo"),
            clip_at_zero(unrounded_mean("generacion")).alias("generacion"),
            F.max("fecha").alias("last_at"),
        )
    )
    plants = hourly.groupBy("idexcel").agg(
        _collect_map(col("hour"), struct("consumo", "generacion")).alias("means"),
        bucket_start(F.max("last_at"), DAY).alias("last_day"),
    )
    means = try_element_at("means", "hour")
    return plants.withColumn(
        "hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1)))
    ).select(
        "idexcel",
        add_seconds("last_day", col("hour") * HOUR + DAY).alias("hour_start"),
        means["consumo"].alias("consumo_previsto"),
        means["generacion"].alias("generacion_prevista"),
    )


def fit_consumption_model(train_df: DataFrame) -> DataFrame:
    """Estimate each plant's typical consumption by hour of day, for weekdays and weekends.

    Medians are robust to meter spikes. They are computed per 30-day block and then across blocks,
    weighted by reading count, which keeps every group small and the result deterministic.
    """
    block_stats = train_df.groupBy(
        "idexcel", _calendar_slot().alias("slot"), bucket_start("fecha", BLOCK_SECONDS)
    ).agg(
        median("consumo").alias("typical"),
        F.sum("consumo").alias("total"),
        count("*").alias("n"),
    )
    slot_stats = block_stats.groupBy("idexcel", "slot").agg(
        percentile("typical", 0.5, col("n")).alias("typical"),
        F.sum("total").alias("total"),
        F.sum("n").alias("n"),
    )
    return slot_stats.groupBy("idexcel").agg(
        _collect_map(col("slot"), col("typical")).alias("typical_by_slot"),
        median("typical").alias("typical"),
        (F.sum("total").cast("double") / F.sum("n")).alias("consumo_baseline"),
    )


def predict_consumption() -> Column:
    """Predict consumption at `fecha` from the output columns of `fit_consumption_model`.

    An unseen slot falls back to the same hour of the other day type (weekday or weekend), then to
    the plant's median across slots.
    """
    slot = _calendar_slot()
    return coalesce(
        try_element_at("typical_by_slot", slot),
        try_element_at(
            "typical_by_slot", (slot + _HOURS_PER_DAY) % (2 * _HOURS_PER_DAY)
        ),
        "typical",
    )


def predict_holdout_consumption(
    readings: DataFrame, holdout_divisor: int = 5
) -> DataFrame:
    """Hold out the latest `1 / holdout_divisor` of each plant's readings and predict them.

    The model is trained on the remaining readings, whose mean is included as a baseline.
    """
    block = bucket_start("fecha", BLOCK_SECONDS)
    valid_readings = (
        get_latest_readings(readings).select("idexcel", "fecha", "consumo").dropna()
    )
    ranked = add_running_sums(
        valid_readings, ["idexcel"], block, "fecha", {"rank": lit(1)}
    )
    is_holdout = expr(
        f"rank > rank_total - rank_total DIV {int(holdout_divisor)}"
    ).alias("held_out")
    split = materialize(ranked.select(*valid_readings.columns, is_holdout), "holdout")

    models = materialize(
        fit_consumption_model(split.where("NOT held_out")), "consumption"
    )
    holdout_with_models = attach_by_key(
        split.where("held_out"), models, ["idexcel"], block
    )
    return holdout_with_models.select(
        *valid_readings.columns,
        "consumo_baseline",
        predict_consumption().alias("consumo_predicted"),
    )


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each plant's mean positive consumption by hour of day, normalized to sum to 1.

    Plants without positive consumption in all 24 hours are excluded.
    """
    hourly = (
        get_latest_readings(readings)
        .where(col("consumo") > 0)
        .groupBy("idexcel", utc_hour("fecha").alias("hour"))
        .agg(unrounded_mean("consumo").alias("mean"), count("*").alias("n_readings"))
    )
    return (
        hourly.groupBy("idexcel")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"),
        )
        .where(F.size("means") == _HOURS_PER_DAY)
        .withColumn("day_total", _array_sum(col("means")))
        .withColumn("profile", expr("transform(means, mean -> mean / day_total)"))
        .select("idexcel", "n_readings", "profile")
    )


def cluster_daily_profiles(
    readings: DataFrame, n_clusters: int = 4, seed: int = 0, restarts: int = 5
) -> DataFrame:
    """Cluster plants by daily load profile using k-means.

    `cluster_id` is the cluster's smallest plant id, and `sq_distance` is the squared distance to
    its centroid. Fewer than `n_clusters` are returned only if there are fewer distinct profiles.
    """
    # Round so that profiles differing only by floating-point error compare equal.
    rounded_profile = transform("profile", lambda share: F.round(share, 12))
    profiles = materialize(
        compute_daily_profiles(readings).withColumn("shape", rounded_profile),
        "profiles",
    )
    if profiles.select("shape").distinct().limit(n_clusters + 1).count() > n_clusters:
        vectors = profiles.withColumn("features", array_to_vector("shape"))
        clustered = _fit_best_kmeans(vectors, n_clusters, seed, restarts).transform(
            vectors
        )
    else:
        clustered = profiles.withColumn("prediction", col("shape"))

    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(_HOURS_PER_DAY))
    centroids = clustered.groupBy("prediction").agg(
        F.min("idexcel").alias("cluster_id"), expr(f"array({centroid_sql}) AS centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    return clustered.join(broadcast_if_small(centroids), "prediction").select(
        "idexcel",
        "n_readings",
        "cluster_id",
        _array_sum(squared_diffs).alias("sq_distance"),
    )


def _fit_best_kmeans(
    vectors: DataFrame, n_clusters: int, seed: int, restarts: int
) -> KMeansModel:
    """Return the best of up to `restarts` k-means fits.

    Stops early once a fit has no empty clusters and explains at least 90% of the variance.
    """

    def score_model(model: KMeansModel) -> tuple[int, float]:
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return n_clusters - n_non_empty, model.summary.trainingCost

    variance_sql = " + ".join(
        f"var_pop(shape[{hour}])" for hour in range(_HOURS_PER_DAY)
    )
    total_sum_of_squares = vectors.selectExpr(f"count(*) * ({variance_sql})").first()[0]
    # With fewer init steps than clusters, extreme outliers can leave too few candidate centroids.
    k_means = KMeans(
        k=n_clusters, initSteps=n_clusters, maxIter=_MAX_ITERATIONS, tol=1e-9
    )
    models = []
    for attempt in range(restarts):
        models.append(k_means.setSeed(seed + attempt).fit(vectors))
        if score_model(models[-1]) <= (0, total_sum_of_squares / 10):
            break
    return min(models, key=score_model)


def _calendar_slot() -> Column:
    """Return the slot index of `fecha`: 0-23 for weekday hours, 24-47 for weekend hours."""
    return utc_hour("fecha") + when(
        weekday(utc_date("fecha")) >= 5, _HOURS_PER_DAY
    ).otherwise(0)


def _collect_map(key: Column, value: Column) -> Column:
    """Aggregate a plant's rows into a map. Expects one row per key (hour or calendar slot)."""
    return map_from_entries(collect_list(struct(key, value)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
