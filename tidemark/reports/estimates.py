"""Single-pass estimates for sizing merges. Only fixed-size sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import quote_identifier, quote_literal
from tidemark.functions.stamps import epoch_micros, floor_div, month_start
from tidemark.functions.text import blank_as_null
from tidemark.operators.validation import is_valid
from tidemark.specs import FeedSpec

# A theta sketch with 2^14 entries is exact up to that many distinct values, with about 0.8% relative error above that.
_SKETCH_BITS = 14

# The relative rank error of approximate percentiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def estimate_monthly_cardinality(
    changes: DataFrame, feed: FeedSpec, count_columns: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct non-empty values per month received and overall ('all').

    `count_columns` maps output column names to the input columns to count.
    """
    sketches = [
        F.theta_sketch_agg(blank_as_null(column), _SKETCH_BITS).alias(name)
        for name, column in count_columns.items()
    ]
    monthly = (
        changes.groupBy(month_start(F.col(feed.received)).alias("month"))
        .agg(F.count("*").alias("feed_rows"), *sketches)
        .selectExpr(
            "format_string('%04d-%02d', year(month), month(month)) AS period_name",
            "* EXCEPT (month)",
        )
    )
    overall = monthly.agg(
        F.lit("all"),
        F.zeroifnull(F.sum("feed_rows")),
        *[F.theta_union_agg(name, _SKETCH_BITS) for name in count_columns],
    )
    return monthly.union(overall).withColumns(
        {name: F.theta_sketch_estimate(name) for name in count_columns}
    )


def estimate_arrival_lag(changes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Estimate percentiles of the lag in milliseconds between a valid change and its arrival, per month received."""
    received_at = F.col(feed.received)
    lag_ms = floor_div(epoch_micros(received_at), 1000) - F.col(feed.stamp)
    return (
        changes.filter(is_valid(feed))
        .select(month_start(received_at).alias("month_start"), lag_ms.alias("lag"))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("valid_rows"),
            F.max("lag").alias("max_lag_ms"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], _RANK_ACCURACY).alias("lags"),
        )
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS p50_ms",
            "lags[1] AS p95_ms",
            "lags[2] AS p99_ms",
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Return the non-empty values that occur in at least a `min_support` fraction of rows, with estimated counts.

    The sketch error is below `min_support / 4`, so values with a frequency as low as `min_support / 2` may also appear.
    """
    cutoff = 0.75 * min_support
    top_k = math.ceil(1 / cutoff) + 2
    sketches = ", ".join(
        f"struct({quote_literal(name)} AS column_name, "
        f"approx_top_k(coalesce({quote_identifier(name)}, ''), {top_k}, {math.ceil(16 / min_support)}) AS top)"
        for name in columns
    )
    return (
        df.selectExpr("count(*) AS total", f"array({sketches}) AS sketches")
        .selectExpr("total", "inline(sketches)")
        .selectExpr(
            "total", "column_name", "inline(top) AS (key_value, estimated_rows)"
        )
        .filter(f"key_value != '' AND estimated_rows >= {cutoff}D * total")
        .drop("total")
    )
