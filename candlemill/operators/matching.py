"""Forward as-of join of file landings to object store notifications."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import (
    floor_timestamp,
    parse_timestamp_ntz,
    seconds_interval,
    seconds_between,
)

MATCH_WINDOW_SECONDS = 3600

LANDING_KEY = ("ticker", "data_particao", "data_extracao")
FILE_KEY = ("ticker", "data_particao")


def match_notifications(
    landings: DataFrame,
    notifications: DataFrame,
    max_lag_seconds: int = MATCH_WINDOW_SECONDS,
) -> DataFrame:
    """Match each distinct landing to its file's next notification within the limit, and add the lag.

    Ties are broken by the lowest ``event_id``. Landings with an unparseable timestamp are dropped.

    A range join would pair all landings and notifications of a frequently written file. Instead,
    both sides are unioned into time buckets of ``max_lag_seconds``, and a running minimum finds the
    next notification. Landings have one-second precision, so one notification per second is enough,
    which bounds the bucket size.
    """
    per_second = notifications.groupBy(
        *FILE_KEY, floor_timestamp(F.col("event_time"), 1).alias("time")
    )
    first_per_second = per_second.agg(
        F.min(F.struct("event_time", "event_id")).alias("notice")
    )
    time_bucket = floor_timestamp(F.col("time"), max_lag_seconds)
    # A notification can also match landings in the previous time bucket.
    bucketed_notifications = first_per_second.withColumn(
        "block",
        F.explode(
            F.array(time_bucket, time_bucket - seconds_interval(max_lag_seconds))
        ),
    )
    bucketed_landings = (
        landings.select(
            *LANDING_KEY, parse_timestamp_ntz(F.col("data_extracao")).alias("time")
        )
        .where(F.col("time").isNotNull())
        .withColumn("block", time_bucket)
    )
    lookahead_window = Window.partitionBy(*FILE_KEY, "block").orderBy(F.desc("time"))
    lag = seconds_between(F.col("time"), F.col("next.event_time"))
    return (
        bucketed_landings.unionByName(bucketed_notifications, allowMissingColumns=True)
        .withColumn("next", F.min("notice").over(lookahead_window))
        .where(F.col("data_extracao").isNotNull())
        .select(
            *LANDING_KEY,
            F.when(lag <= max_lag_seconds, F.col("next.event_id")).alias("event_id"),
            F.when(lag <= max_lag_seconds, lag.cast("double")).alias("lag_seconds"),
        )
    )
