"""Churn and upgrade propensity models with a two-week prediction horizon.

Both models train on historical snapshots whose outcome windows end by the cutoff. Outcomes after
the cutoff are returned for evaluation and are never used in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.analytics.engagement import SUBMIT_UPGRADE_PAGE, UPGRADE_PAGE
from playmart.analytics.sessions import ADVERT_PAGE, ERROR_PAGE
from playmart.functions.numbers import floor_div
from playmart.functions.times import DAY_MS, datetime_to_ms
from playmart.plans.star import FREE, PAID, is_play, drop_null_rows
from playmart.sources.scratch import materialize_observing

HISTORY_DAYS = 28
OUTCOME_DAYS = 14
# Training snapshot dates, in days before the cutoff.
TRAINING_DAYS = (28, 21, 14)

_COUNT_FEATURE_PAGES = (
    ADVERT_PAGE,
    UPGRADE_PAGE,
    SUBMIT_UPGRADE_PAGE,
    "Downgrade",
    "SubmitDowngrade",
)
_RATE_FEATURE_PAGES = (ADVERT_PAGE, ERROR_PAGE, "Like", "Dislike", "AddToPlaylist")
# L2 penalty, divided by the row count: stabilizes small training sets, barely affects large ones.
_REG_STRENGTH = 30.0


def churn_probabilities(
    events: DataFrame, cutoff: datetime, training_days: Sequence[int] = TRAINING_DAYS
) -> DataFrame:
    """Predict churn (14 days without a play) for users who played in the 28 days to ``cutoff``."""
    return _fit_predict(
        build_feature_snapshots(events, cutoff, training_days),
        "lapsed",
        "lapse_probability",
    )


def upgrade_probabilities(
    events: DataFrame, cutoff: datetime, training_days: Sequence[int] = TRAINING_DAYS
) -> DataFrame:
    """Predict upgrades within 14 days for recent users whose last play was on the free tier."""
    free_users = build_feature_snapshots(events, cutoff, training_days).filter(
        F.col("level") == FREE
    )
    return _fit_predict(free_users, "upgraded", "upgrade_probability")


def build_feature_snapshots(
    events: DataFrame, cutoff: datetime, training_days: Sequence[int]
) -> DataFrame:
    """Return the latest level, ``features`` and both labels per snapshot and recent listener.

    Takes one snapshot at the cutoff and one at each ``training_days`` offset before it. These
    bound the number of labelled rows. The log is scanned once, starting 28 days before the
    earliest snapshot, and aggregated to daily counts before being exploded across snapshots.
    """
    if min(training_days, default=0) < OUTCOME_DAYS:
        raise ValueError(
            f"training needs snapshots at least {OUTCOME_DAYS} days before the cutoff"
        )
    snapshot_days = sorted({0, *(-days for days in training_days)})
    cutoff_ms = datetime_to_ms(cutoff)
    start_ms = cutoff_ms + (snapshot_days[0] - HISTORY_DAYS) * DAY_MS
    day = floor_div(F.col("ts") - cutoff_ms, DAY_MS).alias("day")
    daily_counts = (
        drop_null_rows(events, "userid")
        .filter(F.col("ts").between(start_ms, cutoff_ms + OUTCOME_DAYS * DAY_MS - 1))
        .groupBy(F.col("userid").alias("user_id"), day, "page", "level")
        .agg(
            F.count("*").alias("requests"),
            F.max("ts").alias("last_ts"),
            F.min("registration").cast("double").alias("signed_up"),
        )
    )
    # 0 for the day before a snapshot, negative for days in its outcome window.
    days_ago = (F.col("snapshot") - F.col("day") - 1).cast("int")
    day_bit = F.call_function("shiftleft", F.lit(1), days_ago)
    is_past = days_ago >= 0
    is_past_play = is_past & is_play()

    def count_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("requests")).otherwise(0))

    latest = F.min(
        F.when(is_past_play, F.struct(-F.col("last_ts"), F.isnull("level"), "level"))
    )
    snapshots = (
        daily_counts.withColumn("snapshot", F.explode(F.lit(snapshot_days)))
        .filter(days_ago.between(-OUTCOME_DAYS, HISTORY_DAYS - 1))
        .groupBy("user_id", "snapshot")
        .agg(
            latest["level"].alias("level"),
            F.max(F.when(is_past_play, F.col("last_ts"))).alias("last_play"),
            F.min(F.when(is_past, F.col("signed_up"))).alias("signed_up"),
            F.bit_or(F.when(is_past_play, day_bit)).alias("days"),
            count_requests_if(is_past_play).alias("plays"),
            *[
                count_requests_if(is_past & (F.col("page") == page)).alias(page)
                for page in dict.fromkeys(_COUNT_FEATURE_PAGES + _RATE_FEATURE_PAGES)
            ],
            (count_requests_if(~is_past & is_play()) == 0).alias("lapsed"),
            (
                count_requests_if(~is_past & (F.col("page") == SUBMIT_UPGRADE_PAGE)) > 0
            ).alias("upgraded"),
        )
        .filter(F.col("plays") > 0)
    )
    features = _build_features(F.col("snapshot").cast("bigint") * DAY_MS + cutoff_ms)
    return snapshots.select(
        "user_id", "snapshot", "level", features, "lapsed", "upgraded"
    )


def _build_features(snapshot_ms: Column) -> Column:
    idle_days = (snapshot_ms - F.col("last_play")) / DAY_MS
    tenure_days = F.greatest((snapshot_ms - F.col("signed_up")) / DAY_MS, idle_days)
    # ``days`` is a bitmask of days with a play; the lowest bit is the most recent day.
    active_days = [
        F.bit_count(F.col("days").bitwiseAND(2**span - 1))
        for span in (7, 14, HISTORY_DAYS)
    ]
    features = [
        idle_days,
        *map(
            F.log1p,
            [idle_days, tenure_days, *active_days, "plays", *_COUNT_FEATURE_PAGES],
        ),
        *[F.col(page) / (F.col("plays") + 10) for page in _RATE_FEATURE_PAGES],
        F.col("level").eqNullSafe(PAID),
    ]
    return F.array(*[feature.cast("double") for feature in features]).alias("features")


def _fit_predict(
    snapshots: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Fit a logistic regression on the historical snapshots and score the cutoff snapshot."""
    is_train = F.col("snapshot") < 0
    snapshots, stats = materialize_observing(
        snapshots,
        rows=F.count_if(is_train),
        positives=F.count_if(is_train & F.col(label_col)),
    )
    if 0 < stats["positives"] < stats["rows"]:
        train_df = snapshots.filter(is_train).select(
            array_to_vector("features").alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_REG_STRENGTH / stats["rows"]).fit(train_df)
        # Round for reproducibility, since the trailing digits depend on row order.
        intercept, *weights = np.around(
            [model.intercept, *model.coefficients], 6
        ).tolist()
        terms = [
            F.col("features")[index] * weight for index, weight in enumerate(weights)
        ]
        estimate = 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        estimate = F.lit((stats["positives"] + 1) / (stats["rows"] + 2))
    return snapshots.filter(~is_train).select(
        "user_id", label_col, estimate.alias(probability_col)
    )
