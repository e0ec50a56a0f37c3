"""User engagement, retention and paid conversion metrics."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import ratio
from playmart.functions.times import HOUR_MS, datetime_to_ms, to_day, week_start
from playmart.operators.joins import lookup_join
from playmart.plans.star import FREE, PAID, is_play, filter_plays, drop_null_rows

UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "SubmitUpgrade"


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct (user_id, day) pairs with at least one play.

    Each user has at most one row per day, so a window partitioned by user is safe even for
    heavy users.
    """
    user_days = filter_plays(events, "userid", "ts").select(
        F.col("userid").alias("user_id"), to_day("ts").alias("day")
    )
    return drop_null_rows(user_days, "day").distinct()


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active user counts for each day with a play.

    Each active day starts an interval that lasts until the user's next active day, capped at 28
    days, so no user is counted twice on a date. Intervals are aggregated across users before
    being exploded into dates.
    """
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    covered_days = F.least(F.datediff(next_day, "day"), F.lit(28)).alias("covered")
    intervals = (
        active_days(events)
        .select("day", covered_days)
        .groupBy("day", "covered")
        .count()
    )
    exploded = intervals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("covered") - 1))
    )
    counts = exploded.groupBy(F.date_add("day", "age").alias("activity_date")).agg(
        *[
            F.sum(F.when(F.col("age") < days, F.col("count"))).alias(f"users_{days}d")
            for days in (1, 7, 28)
        ]
    )
    return drop_null_rows(counts, "users_1d").withColumn(
        "stickiness", ratio("users_1d", "users_28d")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly listener retention per sign-up cohort, starting from the sign-up week."""
    signup_date = to_day(F.min("registration").cast("bigint"))
    user_cohorts = (
        drop_null_rows(events, "userid", "registration")
        .groupBy("userid")
        .agg(week_start(signup_date).alias("cohort_week"))
    )
    week = week_start(to_day("ts")).alias("week")
    user_weeks = filter_plays(events, "userid", "ts").select("userid", week)
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        user_weeks.distinct()
        .join(user_cohorts, "userid")
        .filter(week_no >= 0)
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_users")
    )
    retention = ratio("active_users", "cohort_users").alias("retention")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_no", "cohort_users", "active_users", retention
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users at each funnel step: free play, upgrade page, upgrade submit and paid play.

    A user reaches a step at their first matching event strictly after reaching the previous step.
    """
    steps = {
        "free_play": is_play() & (F.col("level") == FREE),
        "upgrade_page": F.col("page") == UPGRADE_PAGE,
        "upgrade_submit": F.col("page") == SUBMIT_UPGRADE_PAGE,
        "paid_play": is_play() & (F.col("level") == PAID),
    }
    summaries, step_users = [], None
    for step_no, (step_name, condition) in enumerate(steps.items(), start=1):
        step_events = (
            drop_null_rows(events, "userid", "ts")
            .filter(condition)
            .select("userid", "ts")
        )
        if step_users is None:
            step_events = step_events.withColumn("since", F.lit(None).cast("bigint"))
        else:
            previous_step = step_users.select("userid", F.col("at").alias("since"))
            step_events = lookup_join(
                step_events, previous_step, "userid", "inner"
            ).filter("ts > since")
        step_users = step_events.groupBy("userid", "since").agg(F.min("ts").alias("at"))
        elapsed_hours = (F.col("at").cast("double") - F.col("since")) / HOUR_MS
        summary = step_users.agg(
            F.lit(step_no).alias("step_no"),
            F.lit(step_name).alias("step_name"),
            F.count("at").alias("users"),
            F.avg(elapsed_hours).alias("mean_hours"),
        )
        summaries.append(summary)
    conversion = ratio("users", F.lag("users").over(Window.orderBy("step_no")))
    return reduce(DataFrame.union, summaries).select(
        "step_no", "step_name", "users", conversion.alias("conversion"), "mean_hours"
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Summarize each user's consecutive-day streaks, including the longest streak and gap."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    streaks = (
        active_days(events)
        .withColumn("absence", F.datediff("day", F.lag("day").over(user_window)) - 1)
        .withColumn("streak", F.unix_date("day") - F.row_number().over(user_window))
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("absence").alias("absence"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        F.count("*").cast("int").alias("streaks"),
        F.max("days").cast("int").alias("longest_days"),
        F.min(F.struct(-F.col("days"), "start"))["start"].alias("longest_start"),
        F.coalesce(F.max("absence"), F.lit(0)).alias("longest_break_days"),
    )


def paid_base(events: DataFrame) -> DataFrame:
    """Return opening and closing paid user counts and status changes for each date with a play.

    A user counts as paid while their latest play, however old, is on the paid level. Only each
    user's last play of the day matters, and only status changes affect the balance. Plays
    outside the years 1 to 9999 are ignored, which also bounds both windows to one row per date.
    """
    is_valid_ts = F.col("ts").between(
        datetime_to_ms(datetime.min), datetime_to_ms(datetime.max)
    )
    plays = filter_plays(events, "userid", "level").filter(is_valid_ts)
    latest_per_level = plays.groupBy(
        "userid", to_day("ts").alias("play_date"), "level"
    ).max("ts")
    last_level = F.min(F.struct(-F.col("max(ts)"), "level"))["level"]
    daily_status = latest_per_level.groupBy("userid", "play_date").agg(
        (last_level == PAID).alias("pays")
    )
    was_paid = F.lag("pays").over(Window.partitionBy("userid").orderBy("play_date"))
    daily_changes = (
        daily_status.withColumn("paid", was_paid)
        .groupBy("play_date")
        .agg(
            F.expr("count_if(pays AND paid IS NULL) AS new_paid"),
            F.expr("count_if(pays AND NOT paid) AS upgraded"),
            F.expr("count_if(paid AND NOT pays) AS downgraded"),
        )
    )
    net_change = F.col("new_paid") + F.col("upgraded") - F.col("downgraded")
    balances = daily_changes.withColumn(
        "closing", F.sum(net_change).over(Window.orderBy("play_date"))
    )
    opening = (F.col("closing") - net_change).alias("opening")
    return balances.select(
        "play_date", opening, "new_paid", "upgraded", "downgraded", "closing"
    )
