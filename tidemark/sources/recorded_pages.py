"""Extract changes from recorded responses of the CRM's paginated query API.

A recording has `response_no`, `query_no`, `object_name`, `page_no`, `http_status` and `body`. Requests can
fail, bodies can be truncated, and pages can be duplicated or missing. Syncing a partial query would advance
the cursor past the missing records, so a query is accepted only if all of its pages are present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import inline_struct, quote_identifier
from tidemark.functions.stamps import epoch_ms_to_timestamp
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize
from tidemark.sources.downloads import MIN_ERROR_STATUS
from tidemark.sources.json_lines import whole_object
from tidemark.sources.tables import Journal
from tidemark.specs import FeedSpec, to_source_field_name


def select_valid_responses(recording_df: DataFrame, quarantine: Journal) -> DataFrame:
    """Return the `response_no` of the first valid response for each page of each complete query.

    A query's `last_page` is the first page marked done. The query is complete if every page up to and including
    it has a valid response. Incomplete queries go to `quarantine` for retry. Response bodies are never shuffled.
    """
    page_expr = whole_object(
        "body", "done: BOOLEAN, records: ARRAY<STRUCT<Id: STRING>>"
    )
    has_records = (
        "page.done IS NOT NULL AND forall(page.records, record -> record IS NOT NULL)"
    )
    response_expr = f"IF(http_status < {MIN_ERROR_STATUS} AND {has_records}, struct(response_no, page.done), NULL)"
    pages_df = materialize(
        recording_df.selectExpr("*", inline_struct(f"struct({page_expr} AS page)"))
        .groupBy("query_no", "page_no")
        .agg(F.expr(f"min({response_expr}) AS answer"))
        .select("query_no", "page_no", "answer.*")
    )
    last_pages_df = materialize(
        pages_df.groupBy("query_no").agg(
            F.expr("min(IF(done, page_no, NULL)) AS last_page")
        )
    )
    required_df = lookup_join(pages_df, last_pages_df, ["query_no"], "page_no").filter(
        "(page_no > last_page) IS NOT TRUE"
    )
    queries_df = materialize(
        required_df.groupBy("query_no", "last_page").agg(
            F.count("response_no").alias("whole_pages")
        )
    )
    is_complete = F.col("whole_pages").eqNullSafe(F.col("last_page"))
    quarantine.append(queries_df.filter(~is_complete))
    return lookup_join(
        required_df,
        queries_df.filter(is_complete),
        ["query_no"],
        "page_no",
        "left_semi",
    ).select("response_no")


def parse_recorded_changes(
    recording_df: DataFrame, responses_df: DataFrame, feed: FeedSpec
) -> DataFrame:
    """Parse the feed's records in `responses_df` into `query_no`, `page_no`, a 1-based `record_no` and its fields."""
    timestamp_cols = [
        column.name for column in feed.source.columns if column.data_type == "DateTime"
    ]
    types = {
        column.name: column.spark_type.simpleString() for column in feed.source.columns
    }
    fields = (
        f"{quote_identifier(to_source_field_name(name))}: {'BIGINT' if name in timestamp_cols else types[name]}"
        for name in feed.fields
    )
    records = F.from_json("body", f"records ARRAY<STRUCT<{', '.join(fields)}>>")[
        "records"
    ]
    return (
        recording_df.filter(F.col("object_name") == feed.source.name)
        .join(responses_df, "response_no", "left_semi")
        .select("query_no", "page_no", F.posexplode(records).alias("index", "record"))
        .select("query_no", "page_no", F.col("index") + 1, "record.*")
        .toDF("query_no", "page_no", "record_no", *feed.fields)
        .withColumns(
            {
                name: epoch_ms_to_timestamp(F.col(name))
                for name in timestamp_cols
                if name != feed.stamp
            }
        )
    )
