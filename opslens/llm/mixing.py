"""Mix sources to target weights using weighted fair queueing, with no Python on the executors.

This follows Demers, Keshav and Shenker, "Analysis and simulation of a fair queueing algorithm"
(1989). Each source is a queue of documents, reshuffled every epoch. A document's *virtual finish
time* is its source's cumulative word count up to and including that document, divided by the
source's target. Sorting all queues by finish time and truncating at the budget gives the mix. The
sources stay in proportion over any contiguous range, so the mix can be trained on in that order.

A queue's only state is the number of words consumed. A later mix can therefore resume from any
position of an earlier one with different weights, e.g. for the next phase of a training run.

Texts are read once, to count their words; only keys and counts are sorted. Both running totals
span range partitions, so a source of any size is distributed over many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from opslens.llm.documents import (
    ROW_KEY,
    ASCII_WHITESPACE,
    id_key,
    text_hash,
    text_or_empty,
)
from opslens.operators.joins import lookup_join
from opslens.operators.ordering import number_rows, running_total, sort_into_partitions
from opslens.workspace import materialize, materialize_measuring

# Weights are summed as fixed-point integers, since floating-point sums are order-dependent.
_WEIGHT_SCALE = 10**9
_MAX_WEIGHT = 1e18

# A word and its surrounding whitespace. Possessive quantifiers avoid stack growth on repetition.
_WORD_PATTERN = r"(?:\s*+\S++\s*+)"


@dataclass(frozen=True)
class MixConfig:
    """Word budget and sampling options for a mix.

    The budget is ``words`` if set, and otherwise ``share`` times the total word count. No document
    is sampled more than ``max_epochs`` times. With ``whole_documents``, documents are never split,
    so a source can miss its target by about one document. Otherwise, the document that crosses a
    source's target is queued as two segments, so that the target is met exactly.
    """

    share: float = 1.0
    words: int | None = None
    max_epochs: int = 1
    whole_documents: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.share >= 0 and (self.words or 0) >= 0 and self.max_epochs >= 1):
            raise ValueError(
                "a mix needs a budget of 0 or more, and at least one epoch"
            )


@dataclass(frozen=True)
class MixResult:
    """The per-source summary, per-document summary and schedule of a mix.

    ``sources``: ``source, source_size, target``.
    ``documents``: ``doc_id, size, source_size, target, taken, source``, for every input row.
    ``schedule``: ``position, finish_time, source, doc_id, text_hash, epoch, start, words, size``.
    Each row places ``words`` words from document offset ``start`` at word offset ``position``.
    ``outset``: the :meth:`progress` that the mix started from.
    """

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame
    outset: DataFrame

    def progress(self, position: int | None = None) -> DataFrame:
        """Return ``source, used``: words consumed in earlier phases and this one up to ``position``."""
        words = col("words")
        if position is not None:
            words = greatest(least(words, position - col("position")), lit(0))
        consumed = self.outset.union(self.schedule.select("source", words))
        return consumed.groupBy("source").agg(F.sum("used").alias("used"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig | None = None,
    progress: DataFrame | None = None,
) -> MixResult:
    """Mix ``doc_id, text, source`` rows according to a ``source, weight`` table of any size.

    A document's size is its word count, with words delimited by ASCII whitespace. The budget is
    allocated to sources by weight. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed; if all sources are capped, the mix stays below the budget.

    Given the ``progress`` of a mix of the same documents with the same seed, every queue resumes at
    its exact word offset. No word is then repeated before its source's epoch ends, and
    ``max_epochs`` applies across all phases. Budget, targets and positions refer to this phase.

    A null source is treated like any other. Sources with a missing or null weight are not sampled,
    and duplicate weights are summed; negative or infinite weights raise ``ValueError``. Null or
    blank texts have size 0 and are never scheduled. Ids may be null, and duplicate rows count each
    time. Ties in finish time are broken by ascending source. The result is deterministic for given
    rows and seed. A very long text is copied a few times, but never split into an array of words.
    Empty input gives an empty mix, and other columns are ignored.
    """
    config = config or MixConfig()
    scaled_weights = _scale_weights(weights)
    doc_sizes, (total_words,) = materialize_measuring(
        docs.select(
            "doc_id", text_hash(), _source_join_key(), _size().alias("size")
        ).withColumn("row", monotonically_increasing_id()),
        zeroifnull(F.sum("size")),
    )
    budget = config.share * total_words if config.words is None else float(config.words)
    queues = materialize(
        _allocate_targets(
            _summarise_sources(doc_sizes, progress),
            scaled_weights,
            budget,
            config.max_epochs,
        )
    )

    segments = _compute_finish_times(doc_sizes, queues, config)
    merged = running_total(
        sort_into_partitions(segments, "finish_time", "queue", "sent"), "words"
    )
    scheduled = materialize(merged.where(col("earlier") + col("words") <= budget))

    sampled_words = scheduled.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = (
        lookup_join(doc_sizes, queues, "queue")
        .join(sampled_words, "row", "left")
        .fillna({"taken": 0})
    )
    return MixResult(
        queues.select("queue.source", "source_size", "target"),
        documents.select(
            "doc_id", "size", "source_size", "target", "taken", "queue.source"
        ),
        scheduled.withColumnRenamed("earlier", "position").select(
            *"position finish_time queue.source doc_id text_hash epoch start words size".split()
        ),
        queues.select("queue.source", "used"),
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point, nulls last."""
    sources = sort_into_partitions(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    cycle_index = ((col("row_no") - 1) % len(cycle)).cast("int")
    weight = lit([float(value) for value in cycle])[cycle_index]
    return number_rows(sources).select("source", weight.alias("weight"))


def temperature_weights(docs: DataFrame, temperature: float) -> DataFrame:
    """Weight each source by its word count raised to the power ``1 / temperature``.

    A temperature of 1 keeps the natural proportions, and higher values flatten the distribution.
    Sources with no words get weight 0.
    """
    if not temperature >= 1:
        raise ValueError("the temperature must be at least 1")
    word_count = F.sum(_size())
    weight = when(word_count > 0, F.pow(word_count, 1 / temperature)).otherwise(0.0)
    return materialize(docs.groupBy("source").agg(weight.alias("weight")))


def build_mixed_texts(docs: DataFrame, mix: MixResult) -> DataFrame:
    """Return ``position, source, doc_id, epoch, text`` for a mix of ``docs``, in schedule order.

    Only split documents (at most one per source) are rescanned for word boundaries.
    """
    texts = docs.select(id_key(), text_hash(), "text").dropDuplicates(ROW_KEY)
    segment_pattern = format_string(
        rf"\A{_WORD_PATTERN}{{%d}}+({_WORD_PATTERN}{{%d}}+)", "start", "words"
    )
    extracted = call_function("regexp_extract", "text", segment_pattern, lit(1))
    segment_text = when(col("words") < col("size"), extracted).otherwise(col("text"))
    return (
        lookup_join(mix.schedule.select("*", id_key()), texts, ROW_KEY)
        .select("position", "source", "doc_id", "epoch", segment_text.alias("text"))
        .orderBy("position")
    )


def _size() -> Column:
    """Count the words in a text by replacing each with a single character."""
    word_markers = regexp_replace(text_or_empty(), r"\S++\s*+", "w")
    return octet_length(ltrim(word_markers, lit(ASCII_WHITESPACE))).cast("bigint")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("queue")


def _scale_weights(weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    if not weights.where(~weight.between(0, _MAX_WEIGHT)).isEmpty():
        raise ValueError(f"weights must lie between 0 and {_MAX_WEIGHT}")
    scaled_weight = F.sum((weight * _WEIGHT_SCALE).cast("decimal(28)")).alias("units")
    return (
        weights.groupBy(_source_join_key()).agg(scaled_weight).where(col("units") > 0)
    )


def _summarise_sources(doc_sizes: DataFrame, progress: DataFrame | None) -> DataFrame:
    """Return ``queue, source_size, used`` for every source that has documents."""
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    if progress is None:
        return source_sizes.withColumn("used", lit(0).cast("bigint"))
    if not progress.where(col("used") < 0).isEmpty():
        raise ValueError("a source cannot have used fewer than 0 words")
    used = progress.groupBy(_source_join_key()).agg(
        F.sum(col("used").cast("bigint")).alias("used")
    )
    return source_sizes.join(used, "queue", "left").fillna({"used": 0})


def _allocate_targets(
    source_stats: DataFrame, scaled_weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by non-iterative water-filling; return ``queue, source_size, used, target``.

    Sources saturate in order of their cap-to-weight ratio. For each source, assume that all earlier
    ones are capped and the rest share the remaining budget. The correct allocation is the one with
    the largest budget per unit of weight.
    """
    cap = greatest(col("source_size") * max_epochs - col("used"), lit(0))
    queues = materialize(
        source_stats.join(scaled_weights, "queue", "left").withColumn("cap", cap)
    )
    weight = col("units").cast("double")
    sorted_queues = sort_into_partitions(
        queues.dropna(subset="units"), col("cap") / weight, "queue"
    )
    budgets = running_total(sorted_queues, "cap").select(
        "queue", (budget - col("earlier")).alias("left")
    )
    weight_sums = running_total(sorted_queues, "units").select(
        "queue", (col("overall") - col("earlier")).cast("double").alias("among")
    )
    best = F.max(struct(col("left") / col("among"), "left", "among"))
    _, remaining_budget, remaining_weight = budgets.join(weight_sums, "queue").agg(
        best
    ).first()[0] or (0.0, 0.0, 1.0)
    share = (
        remaining_budget
        * zeroifnull(weight / _WEIGHT_SCALE)
        / (remaining_weight / _WEIGHT_SCALE)
    )
    return queues.select(
        "queue", "source_size", "used", least("cap", share).alias("target")
    )


def _compute_finish_times(
    doc_sizes: DataFrame, queues: DataFrame, config: MixConfig
) -> DataFrame:
    """Return document segments with their ``finish_time``, for all epochs needed to meet the targets."""
    size, target, used, epoch_size = map(col, ("size", "target", "used", "source_size"))
    first_epoch = floor(used / epoch_size).cast("int")
    last_epoch = greatest(
        ceil((used + target) / epoch_size).cast("int") - 1, first_epoch
    )
    queued_docs = (
        lookup_join(doc_sizes.where(size > 0), queues.where(target > 0), "queue")
        .withColumn("epoch", explode(sequence(first_epoch, last_epoch)))
        .withColumn("passed", used % epoch_size)
        .drop("source_size", "used")
    )
    shuffle_key = xxhash64("doc_id", "text_hash", "epoch", lit(config.seed))
    shuffled = sort_into_partitions(
        queued_docs, "queue.source", "epoch", shuffle_key, "row"
    )

    def make_segment(start: Column, stop: Column) -> Column:
        return struct(
            start.cast("bigint").alias("start"), (stop - start).alias("words")
        )

    start_offset = greatest(-col("earlier"), lit(0))
    segments = array(make_segment(start_offset, size))
    if not config.whole_documents:
        split_offset = floor(target) - col("earlier")
        split_segments = array(
            make_segment(start_offset, split_offset), make_segment(split_offset, size)
        )
        segments = when(
            (split_offset > start_offset) & (split_offset < size), split_segments
        ).otherwise(segments)
    return (
        running_total(shuffled, "size", ["queue"])
        .withColumn("earlier", col("earlier") - col("passed"))
        .where(start_offset < size)
        .select("*", inline(segments))
        .withColumn("sent", col("earlier") + col("start") + col("words"))
        .withColumn("finish_time", col("sent") / target)
        .drop("earlier", "overall", "target", "passed")
    )
