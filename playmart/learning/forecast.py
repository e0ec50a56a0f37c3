"""Forecast service-wide hourly play counts one week ahead."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import HOUR_MS, datetime_to_ms, to_time
from playmart.plans.star import filter_plays
from playmart.sources.scratch import materialize_observing

HOURS_PER_WEEK = 7 * 24
# Exponential decay factor per week; year-old data has negligible weight.
WEEKLY_DECAY = 0.88
# The service is considered fully live once the last week or two reach this share of its peak week.
_RUNNING_SHARE = 0.01
# Shrinks the trend towards zero until several weeks of data support it.
_TREND_PENALTY = 4.0
# Terms summed across weeks for each hour of the week; w is the hour's weight, n its play count.
_WEIGHTED_SUM_TERMS = (
    "w",
    "w*n",
    "w*week",
    "w*week*week",
    "w*n*week",
    "w*w",
    "w*w*n",
    "w*w*n*n",
)


def hourly_plays(events: DataFrame, start_ms: int) -> DataFrame:
    """Return (hour, plays) for each hour with plays, with hours relative to ``start_ms``."""
    ts, (start_hour, offset_ms) = F.col("ts"), divmod(start_ms, HOUR_MS)
    # Subtract whole hours, since the difference in milliseconds could overflow.
    hour = (
        floor_div(ts, HOUR_MS)
        - start_hour
        - (F.pmod(ts, HOUR_MS) < offset_ms).cast("int")
    )
    plays = filter_plays(events, "ts").select("userid", "sessionid", "ts").distinct()
    return plays.groupBy(hour.alias("hour")).agg(F.count("*").alias("plays"))


def forecast_week(events: DataFrame, start: datetime) -> DataFrame:
    """Return forecast and actual play counts for the 168 hours beginning at ``start``.

    The forecast uses all plays before ``start``. Spark aggregates them into a few weighted sums
    per hour of the week, and the model is fitted to those sums.
    """
    start_ms, ts = datetime_to_ms(start), F.col("ts")
    history = hourly_plays(events.filter(ts < start_ms), start_ms)
    forecast = F.lit(forecast_from_history(history, start_ms // HOUR_MS))

    holdout = events.filter(
        ts.between(start_ms, start_ms + HOURS_PER_WEEK * HOUR_MS - 1)
    )
    hours = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF("hour")
    # Safe to broadcast: at most 168 rows.
    actual = F.broadcast(hourly_plays(holdout, start_ms))
    return hours.join(actual, "hour", "left").select(
        to_time(F.col("hour") * HOUR_MS + start_ms).alias("hour_start"),
        F.coalesce("plays", F.lit(0)).alias("actual_plays"),
        F.get(forecast, F.col("hour").cast("int")).alias("forecast_plays"),
    )


def forecast_from_history(history: DataFrame, epoch_hour: int) -> np.ndarray:
    """Forecast the week starting at ``epoch_hour`` from the preceding (hour, plays) history.

    The model is weekly seasonality times a damped linear trend, both weighted towards recent weeks.
    """
    if not (sums := _weighted_sums(history)):
        return np.zeros(HOURS_PER_WEEK)
    seasonal = _weekly_seasonality(sums, epoch_hour)
    expected = sums["w"] @ seasonal
    observed = sums["w*n"].sum()
    mean_week = sums["w*week"] @ seasonal / expected
    sum_squares = sums["w*week*week"] @ seasonal - mean_week**2 * expected
    slope = (sums["w*n*week"].sum() - mean_week * observed) / (
        sum_squares + _TREND_PENALTY * seasonal.sum()
    )
    return seasonal * max(observed / expected - slope * mean_week, 0.0)


def _weighted_sums(history: DataFrame) -> dict[str, np.ndarray]:
    """Sum each of ``_WEIGHTED_SUM_TERMS`` by hour of week, or return {} if there is no history.

    Hours are downweighted by age and by low preceding play volume. This treats pre-launch hours
    as missing data rather than zero demand, even if the log has an outlier from before launch.
    """
    hour = F.col("hour")
    counts = F.map_from_entries(
        F.collect_list(F.struct(F.pmod(hour, HOURS_PER_WEEK), "plays"))
    )
    weeks = history.groupBy(floor_div(hour, HOURS_PER_WEEK).alias("number")).agg(
        counts.alias("counts"), F.sum("plays").alias("total")
    )
    weeks, stats = materialize_observing(
        weeks, latest=F.max("number"), busiest=F.max("total")
    )
    if not stats["busiest"]:
        return {}
    previous_week = weeks.selectExpr("number + 1 AS number", "total AS before")
    week_to_date = F.sum("n").over(Window.partitionBy("number").orderBy("slot"))
    ramp_up = (F.zeroifnull("before") + week_to_date) / (
        _RUNNING_SHARE * stats["busiest"]
    )
    age = stats["latest"] - F.col("number")
    weighted_hours = (
        weeks.join(previous_week, "number", "left")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .withColumn(
            "n", F.zeroifnull(F.try_element_at("counts", F.col("slot").cast("bigint")))
        )
        .withColumn("w", F.pow(WEEKLY_DECAY, age) * F.least(ramp_up, F.lit(1.0)) ** 2)
        .withColumn("week", -1 - age)
    )
    # Decimal sums are order-independent, so results are exactly reproducible.
    totals = [
        F.expr(f"double(sum(CAST({term} AS decimal(38, 16))))")
        for term in _WEIGHTED_SUM_TERMS
    ]
    rows = np.array(sorted(weighted_hours.groupBy("slot").agg(*totals).collect()))
    return dict(zip(_WEIGHTED_SUM_TERMS, rows.T[1:])) if rows[:, 2].any() else {}


def _weekly_seasonality(sums: dict[str, np.ndarray], epoch_hour: int) -> np.ndarray:
    """Estimate the typical play count for each hour of the week.

    Each hourly mean is shrunk towards the pooled weekday or weekend mean for that hour of day,
    in proportion to how much of their difference is explained by week-to-week noise.
    """
    hours = epoch_hour + np.arange(HOURS_PER_WEEK)
    # 1970-01-01 was a Thursday, so days 2 and 3 of each epoch week are the weekend.
    group = hours % 24 + 24 * np.isin(hours // 24 % 7, (2, 3))
    eps = 1e-9
    totals, weights = sums["w*n"], sums["w"]
    global_mean = totals.sum() / weights.sum()
    group_means = (np.bincount(group, totals) + eps * global_mean) / (
        np.bincount(group, weights) + eps
    )
    pooled = group_means[group]
    hourly_means = (totals + eps * pooled) / (weights + eps)

    sum_squares = (
        sums["w*w*n*n"]
        - 2 * hourly_means * sums["w*w*n"]
        + hourly_means**2 * sums["w*w"]
    )
    noise = np.sum(np.maximum(sum_squares, 0) / (weights + eps) ** 2)
    squared_deviation = np.sum((hourly_means - pooled) ** 2)
    return pooled + (hourly_means - pooled) * max(
        0.0, 1 - noise / (squared_deviation + eps)
    )
