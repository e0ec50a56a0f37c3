"""Interval analysis of sessions and plays: duration, concurrency and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import fold
from playmart.functions.times import (
    HOUR_MS,
    SECOND_MS,
    floor_to,
    valid_ms_or_null,
    to_time,
)
from playmart.operators.ordered import with_window_columns
from playmart.plans.star import is_play, filter_plays, drop_null_rows

ADVERT_PAGE = "Advert"
ERROR_PAGE = "Error"
MAX_SONG_SECONDS = 86_400


def session_summaries(events: DataFrame) -> DataFrame:
    """Return the time range, event counts and exit page for each (user_id, sessionid)."""
    session_events = drop_null_rows(events, "userid", "sessionid", "ts").select(
        F.col("userid").alias("user_id"), "sessionid", "ts", "iteminsession", "page"
    )
    # Order by ts descending, then iteminsession descending, then page ascending; nulls last.
    exit_sort_key = F.struct(
        F.bitwise_not("ts"),
        F.isnull("iteminsession"),
        F.bitwise_not("iteminsession"),
        F.isnull("page"),
        "page",
    )
    return (
        session_events.distinct()
        .groupBy("user_id", "sessionid")
        .agg(
            to_time(F.min("ts")).alias("start_time"),
            to_time(F.max("ts")).alias("end_time"),
            F.try_subtract(F.max("ts"), F.min("ts")).alias("duration_ms"),
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(F.col("page") == ADVERT_PAGE).alias("adverts"),
            F.count_if(F.col("page") == ERROR_PAGE).alias("errors"),
            F.min(exit_sort_key)["page"].alias("exit_page"),
        )
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return plays started, peak concurrent plays and the earliest peak time for each hour.

    Plays are split at hour boundaries so the sweep-line algorithm runs independently per hour.
    Start and end deltas are pre-aggregated per millisecond, which limits each window partition
    to 3.6 million rows.
    """
    plays = (
        filter_plays(events, "ts")
        .filter(F.col("length").between(1, MAX_SONG_SECONDS))
        .select(
            "userid",
            "sessionid",
            valid_ms_or_null("ts").alias("ts"),
            "song",
            "artist",
            "length",
        )
        .distinct()
    )
    start = F.col("ts")
    end = F.col("end")
    hour = F.col("hour")
    intervals = plays.select("ts", (start + F.floor("length") * SECOND_MS).alias("end"))
    hours = F.sequence(
        floor_to(start, HOUR_MS), floor_to(end - 1, HOUR_MS), F.lit(HOUR_MS)
    )
    boundaries = intervals.withColumn("hour", F.explode(hours)).select(
        "hour",
        F.stack(
            F.lit(2),
            F.greatest(start, hour),
            F.lit(1),
            start >= hour,
            end,
            F.lit(-1),
            F.lit(False),
        ).alias("instant", "change", "is_start"),
    )
    deltas = (
        boundaries.filter(F.col("instant") < hour + HOUR_MS)
        .groupBy("hour", "instant")
        .agg(F.sum("change").alias("change"), F.count_if("is_start").alias("started"))
    )
    concurrency = F.sum("change").over(Window.partitionBy("hour").orderBy("instant"))
    first_peak = F.min(F.struct(-F.col("running"), "instant"))
    return (
        deltas.withColumn("running", concurrency)
        .groupBy("hour")
        .agg(
            F.sum("started").alias("started"),
            F.max("running").alias("peak"),
            to_time(first_peak["instant"]).alias("peak_time"),
        )
        .select(to_time("hour").alias("hour_start"), "started", "peak", "peak_time")
    )


def shared_accounts(events: DataFrame) -> DataFrame:
    """Find users with overlapping sessions in different cities.

    A sweep line avoids a self-join. A session's overlap count is the number of sessions opened
    by its end minus the number closed before its start. It is flagged if that count is higher
    across all of the user's sessions than across those in the same city.
    """
    sessions = (
        filter_plays(events, "userid", "sessionid", "ts", "location")
        .groupBy(F.col("userid").alias("user_id"), "sessionid", "location")
        .agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
        .withColumn("city", fold("location"))
        .filter(F.trim("location") != "")
        .groupBy("user_id", "sessionid")
        .agg(
            F.min("city").alias("city"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    # Running totals are read at start and end. The end is inclusive, so sessions close at end + 1.
    boundary_expr = F.expr(
        "stack(3, start, 1, 0, `end`, 0, 0, try_add(`end`, 1), 0, 1)"
    )
    boundaries = sessions.select(
        "user_id",
        "sessionid",
        "city",
        boundary_expr.alias("position", "opens", "closes"),
    ).filter("position IS NOT NULL")
    # Emit each boundary twice: once for its city and once for the user overall (empty scope).
    scoped_boundaries = boundaries.withColumn(
        "scope", F.explode(F.array("city", F.lit("")))
    )
    running_totals = with_window_columns(
        scoped_boundaries,
        ["user_id", "scope"],
        "position",
        HOUR_MS,
        running={"opened": "opens", "closed": "closes"},
    )
    overlap = F.when(F.col("opens") == 1, -F.col("closed")).otherwise(F.col("opened"))
    cross_city_overlaps = F.sum(
        F.when(F.col("scope") == "", overlap).otherwise(-overlap)
    )
    return (
        running_totals.filter("closes = 0")
        .groupBy("user_id", "sessionid", "city")
        .agg((cross_city_overlaps > 0).alias("clashes"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("clashes").alias("clashing_sessions"),
            F.count_distinct(F.when(F.col("clashes"), F.col("city"))).alias(
                "clashing_cities"
            ),
        )
        .filter(F.col("clashing_sessions") > 0)
    )
