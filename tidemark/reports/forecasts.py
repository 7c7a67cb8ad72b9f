"""Volume forecasts and download risk scores based on historical source data.

Both models are fitted using only aggregations, so they need a single pass and their results do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import is_true
from tidemark.scratch import materialize
from tidemark.specs import FeedSpec

_HISTORY_WEEKS = 8

# Smoothing strength: the weight, in rows, of the parent group's rate when estimating a group's rate.
_PRIOR_ROWS = 20

# File content storage locations: inside the CRM, or in one of two external locations.
_CONTENT_LOCATIONS = ("S", "E", "L")


def forecast_daily_volume(
    changes: DataFrame, feed: FeedSpec, horizon_days: int = 28
) -> DataFrame:
    """Return actual and predicted daily deliveries for the last `horizon_days`, trained on the preceding days.

    Each prediction is the mean for that weekday over the last eight training weeks. Spikes and outages
    are first clipped to a band around the weekday's median, so that outliers do not skew the baseline.
    """
    epoch_day = F.unix_date(F.col(feed.received).cast("date")).alias("day")
    daily_counts = materialize(
        changes.groupBy(epoch_day).agg(
            F.count_distinct(feed.arrival).alias("actual_rows")
        )
    )
    first_day, last_day = daily_counts.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), -1)"
    ).first()
    holdout_start = last_day + 1 - horizon_days
    date_spine = changes.sparkSession.range(
        max(first_day, holdout_start - 7 * _HISTORY_WEEKS), last_day + 1, 1, 1
    ).toDF("day")
    daily_series = date_spine.join(daily_counts, "day", "left").fillna(0)

    weekday_window = Window.partitionBy(F.pmod("day", F.lit(7)))
    training_count = F.when(F.col("day") < holdout_start, F.col("actual_rows"))
    # Allow a deviation of half the median volume, plus three standard deviations of Poisson noise.
    tolerance = "(typical / 2 + 3 * sqrt(typical + 1))"
    clipped_count = F.expr(
        f"IF(day < {holdout_start}, least(greatest(actual_rows, typical - {tolerance}), typical + {tolerance}), NULL)"
    )
    return (
        daily_series.withColumn(
            "typical", F.median(training_count).over(weekday_window)
        )
        .withColumn(
            "predicted_rows",
            F.zeroifnull(F.avg(F.floor(clipped_count)).over(weekday_window)),
        )
        .filter(F.col("day") >= holdout_start)
        .selectExpr(
            "date_from_unix_date(int(day)) AS received_date",
            "actual_rows",
            "predicted_rows",
        )
    )


def score_download_risk(history_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Add a `failure_score` to the versions in `pending_df`, trained on the `failed` label in `history_df`.

    The score is the failure rate of versions with the same location, deletion flag and size class.
    Rare combinations are smoothed towards the rate for their location and flag, which is in turn
    smoothed towards the overall rate.
    """
    location = F.col("content_location")
    features = {
        "_location": F.when(location.isin(*_CONTENT_LOCATIONS), location).otherwise(
            "other"
        ),
        "_deleted": is_true("is_deleted"),
        "_size_class": F.expr("int(log(4, greatest(coalesce(content_size, 1), 1)))"),
    }
    labeled_df = history_df.withColumns(features).select(*features, "failed")
    # Pending rows do not affect the counts. They are included so that their feature combinations get a score.
    unlabeled_df = pending_df.withColumns(features).select(*features, F.lit(None))
    count_exprs = F.count_if("failed").alias("failures"), F.count("failed").alias(
        "rows"
    )
    feature_counts = materialize(
        labeled_df.union(unlabeled_df).groupBy(*features).agg(*count_exprs)
    )

    overall_rate = feature_counts.selectExpr(
        "(coalesce(sum(failures), 0) + 1) / (coalesce(sum(rows), 0) + 2)"
    ).first()[0]
    parent_window = Window.partitionBy("_location", "_deleted")
    parent_rate = (
        F.sum("failures").over(parent_window) + _PRIOR_ROWS * overall_rate
    ) / (F.sum("rows").over(parent_window) + _PRIOR_ROWS)
    score = (F.col("failures") + _PRIOR_ROWS * parent_rate) / (
        F.col("rows") + _PRIOR_ROWS
    )
    # Safe to broadcast: 4 locations x 2 flags x 16 size classes gives at most 128 rows.
    model = F.broadcast(feature_counts.select(*features, score.alias("failure_score")))
    return pending_df.withColumns(features).join(model, list(features)).drop(*features)
