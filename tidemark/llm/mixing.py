"""Mixing sources to target weights by Sainte-Laguë apportionment, with built-in functions only.

Each source is a stream of words: its documents in a seeded order. Streams are cut into equal blocks,
and the blocks of the mix are handed out like seats, by the highest of the quotients due/1, due/3,
due/5 and so on. Consecutive seats form a shard, so every shard has whole-number quotas close to the
weights. A source bids until its target is met, and its last block is cut short to meet it. A seeded
draw then says which of a source's blocks fill its seats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import (
    KEY,
    WORD_PATTERN,
    document_key,
    bind_once,
    valid_utf8_text,
)
from tidemark.operators.ordering import number_rows, require_positive
from tidemark.operators.running import (
    SLICE_COLUMN,
    RunningAggregate,
    hot_key_slices,
    with_running_aggregates,
)
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize
from tidemark.session import get_parallelism

# The source inside a struct, so that the null source joins like any other.
_SOURCE = "_source"

_SEATS_PER_ROW = 256


@dataclass(frozen=True)
class MixOptions:
    """The mix holds `scale` times the corpus's words, and no word more than `max_epochs` times."""

    scale: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    blocks_per_shard: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive("number of epochs", self.max_epochs)
        require_positive("block size", self.block_words)
        require_positive("shard size", self.blocks_per_shard)
        if not self.scale > 0:
            raise ValueError(f"The scale must be positive, not {self.scale!r}.")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. Positions count words from 0, and ends are exclusive.

    `blocks` has `shard`, `slot`, `source`, `epoch`, and `start` and `end` in the source's stream.
    `documents` has `doc_id`, `source`, `size`, `source_size`, `target`, the document's `start` in the
    stream, the `spans` of its words that each epoch takes, and their total, `taken`.
    """

    blocks: DataFrame
    documents: DataFrame

    def quotas(self) -> DataFrame:
        """How many `blocks` of each `shard` go to each `source`."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """The planned rows of `docs`: one for each `epoch` that draws on a document, cut to the words it takes."""
        plan = self.documents.filter("taken > 0").select(
            KEY, _SOURCE, F.struct("size", "spans").alias("_plan")
        )
        keyed = docs.drop("_plan", "epoch").withColumns(
            {KEY: document_key(), _SOURCE: _source_key()}
        )
        drawn = keyed.dropDuplicates([KEY, _SOURCE]).join(plan, [KEY, _SOURCE])
        drawn = drawn.withColumn(
            "epoch", F.explode(F.array_distinct("_plan.spans.epoch"))
        )
        spans = F.filter("_plan.spans", lambda span: span.epoch == F.col("epoch"))
        text = F.when(
            _total_length(spans) == F.col("_plan.size"), F.col("text")
        ).otherwise(_extract_span_text(spans))
        return drawn.withColumn("text", text).drop(KEY, _SOURCE, "_plan")


def mix_sources(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> MixPlan:
    """Plan a mix of `docs`, which also have a `source`, by the `source` and `weight` rows of `weights`.

    Targets follow the weights but stop at `max_epochs` times a source's size; the excess is shared
    again by weight. A source gives its target to the nearest word, and repeats no word before it
    has given them all. Null is a source like any other. A source without a positive weight gives
    nothing, and of several weights the greatest counts. Equal quotients go to the least source.
    Repeated rows each count as a document. A document without words is never taken.
    """
    size = F.zeroifnull(F.regexp_count(valid_utf8_text(), F.lit(WORD_PATTERN))).cast(
        "long"
    )
    sized = materialize(docs.select(document_key(), _source_key(), size.alias("size")))
    weighed = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(_source_key())
    sources = materialize(
        sized.groupBy(_SOURCE)
        .agg(F.sum("size").alias("source_size"))
        .join(
            weighed.agg(F.max("weight").cast("double").alias("weight")), _SOURCE, "left"
        )
        .fillna(0.0, ["weight"])
    )
    targets = sources.select(
        _SOURCE, "source_size", _target_word_count(sources, options).alias("target")
    )
    blocks = _select_blocks(_apportion(targets, options), options)
    documents = _select_document_spans(
        _assign_stream_offsets(sized, options.seed), targets, blocks
    )
    return MixPlan(
        blocks.select("shard", "slot", f"{_SOURCE}.source", "epoch", "start", "end"),
        documents,
    )


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias(_SOURCE)


def _target_word_count(sources: DataFrame, options: MixOptions) -> Column:
    """Raise the words per unit of weight until the sources that still have room take up the whole mix."""
    limit = F.col("source_size") * options.max_epochs
    level, were_open = 0.0, None
    while True:
        has_room = F.col("weight") * level < limit
        total, at_limit, open_weight, are_open = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(has_room, 0).otherwise(limit)),
            F.sum(F.when(has_room, F.col("weight"))),
            F.count_if(has_room),
        ).first()
        if are_open in (0, were_open):
            return F.least(F.col("weight") * level, limit.cast("double"))
        level = max(level, (options.scale * total - at_limit) / open_weight)
        were_open = are_open


def _apportion(targets: DataFrame, options: MixOptions) -> DataFrame:
    """The seats won: each has its `seat` among its source's, from 0, and its `place` in the mix, from 1."""
    standing = targets.filter("round(target) > 0").selectExpr(
        _SOURCE,
        "source_size",
        "BIGINT(round(target)) AS quota",
        f"{options.block_words} AS block_words",
        "(source_size + block_words - 1) DIV block_words AS per_epoch",
        "(quota - 1) DIV source_size * per_epoch + (quota - 1) % source_size DIV block_words AS last",
        "floor(target / source_size) * per_epoch + target % source_size / block_words AS due",
    )
    # A source's bids are dealt out in two steps, so that no one task lists them all.
    bids = (
        standing.withColumn(
            "first", F.expr(f"explode(sequence(0L, last, {_SEATS_PER_ROW}))")
        )
        .repartition(get_parallelism(targets.sparkSession), _SOURCE, "first")
        .withColumn(
            "seat",
            F.expr(
                f"explode(sequence(first, least(first + {_SEATS_PER_ROW - 1}, last)))"
            ),
        )
        .selectExpr(
            "* EXCEPT (first, last, due)", "-due / (2 * seat + 1) AS minus_quotient"
        )
    )
    return number_rows(bids, ["minus_quotient", _SOURCE, "seat"], "place").rows


def _select_blocks(seats: DataFrame, options: MixOptions) -> DataFrame:
    """Each epoch starts at a drawn block and goes round the stream; a short last block comes last.

    The stream is shuffled already, and neighbouring blocks keep all but a few documents whole.
    """
    return seats.selectExpr(
        _SOURCE,
        f"(place - 1) DIV {options.blocks_per_shard} AS shard",
        f"(place - 1) % {options.blocks_per_shard} AS slot",
        "CAST(seat DIV per_epoch AS INT) AS epoch",
        "seat % per_epoch AS turn",
        "source_size DIV block_words AS full_blocks",
        f"shiftrightunsigned(xxhash64({_SOURCE}, epoch, {options.seed}L), 2) AS draw",
        "IF(turn < full_blocks, (draw + turn) % full_blocks, turn) AS block",
        "block * block_words AS start",
        "quota - epoch * source_size - turn * block_words AS still_due",
        "least(start + least(block_words, still_due), source_size) AS end",
    )


def _assign_stream_offsets(sized: DataFrame, seed: int) -> DataFrame:
    """Add the `start` of each document in its source's stream. A large source is summed up in slices."""
    drawn = sized.withColumn("draw", F.xxhash64(KEY, F.lit(seed)))
    sliced = drawn.withColumn(SLICE_COLUMN, hot_key_slices(drawn, [_SOURCE], ["draw"]))
    return with_running_aggregates(
        sliced, [_SOURCE], ["draw", KEY], start=RunningAggregate("sum", F.col("size"))
    )


def _select_document_spans(
    placed: DataFrame, targets: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Hold each document against the runs of chosen blocks, of which a source has at most three per epoch."""
    runs = (
        blocks.groupBy(_SOURCE, "epoch", F.col("block") - F.col("turn"))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(_SOURCE)
        .agg(
            F.sort_array(F.collect_list(F.struct("epoch", "start", "end"))).alias(
                "runs"
            )
        )
    )
    by_source = materialize(targets.join(runs, _SOURCE, "left"))

    def overlap(run: Column) -> Column:
        start = F.greatest(run.start - F.col("start"), F.lit(0))
        end = F.least(run.end - F.col("start"), "size")
        return F.struct(
            run.epoch.alias("epoch"), start.alias("start"), end.alias("end")
        )

    spans = F.filter(
        F.transform(F.coalesce("runs", F.array()), overlap),
        lambda span: span.start < span.end,
    )
    return (
        lookup_join(placed, by_source, [_SOURCE], KEY)
        .withColumn("spans", spans)
        .withColumn("taken", _total_length(F.col("spans")))
        .selectExpr(f"{KEY}.doc_id", f"{_SOURCE}.source", "* EXCEPT (draw, runs)")
    )


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def _extract_span_text(spans: Column) -> Column:
    """The words in `spans`, each with the white space that follows it."""

    def pick(words: Column) -> Column:
        return F.transform(
            spans, lambda span: F.slice(words, span.start + 1, span.end - span.start)
        )

    spaced_words = F.regexp_extract_all(
        valid_utf8_text(), F.lit(WORD_PATTERN + r"\s*"), 0
    )
    return F.array_join(F.flatten(bind_once(spaced_words, pick)), "")
