"""Mix data sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents in pseudorandom order, repeated until the source reaches its target. An entry's
virtual finish time is the source's cumulative word count, including that entry, divided by the source's target.
Sorting by finish time interleaves the sources so that every prefix has the target proportions. The output is the
prefix that fits within the word budget.

Both cumulative sums use range partitioning: rows are bucketed by sort key, window functions run within each range,
and per-range totals provide the offsets. Hashes and finish times are uniformly distributed by construction, so range
boundaries need no sampling, and even a very large source is spread across all tasks. Only the per-source and
per-range aggregates are processed in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tapewise.llm.expressions import WORD_PATTERN, count_matches, sanitize_text
from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join

_RANGES_PER_SHUFFLE_PARTITION = 16


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    Attributes:
        rows: The input documents, each as a ``key`` and a ``row`` struct.
        queues: One entry per input row, with its key, duplicate index (``copy``), ``size``, ``source_size`` and
            ``target``.
        schedule: The key and copy of each sampled occurrence, with its word offset in the mix as ``position``.
    """

    rows: DataFrame
    queues: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return the full rows in mix order, one per sampled occurrence. This shuffles the document text."""
        samples = self.schedule.select("key", "position")
        duplicate_keys = materialize(self.queues.filter(col("copy") == 1).select("key"))
        if duplicate_keys.isEmpty():
            mixed = self.rows.join(samples, "key")
        else:
            duplicates = lookup_join(
                self.rows, duplicate_keys, ["key"], "left_semi"
            ).groupBy("key")
            deduplicated = duplicates.agg(
                min_by("row", xxhash64(col("row").cast("string"))).alias("row")
            )
            unique_rows = lookup_join(self.rows, duplicate_keys, ["key"], "left_anti")
            samples = materialize(samples)
            mixed = unique_rows.join(samples, "key").unionByName(
                lookup_join(samples, deduplicated, ["key"])
            )
        return mixed.orderBy("position").select("row.*")

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled).
        """
        epoch_counts = self.schedule.groupBy("key", "copy").agg(
            count("*").alias("epochs")
        )
        sampled_words = (col("size") * coalesce("epochs", lit(0))).alias("taken")
        joined = self.queues.join(epoch_counts, ["key", "copy"], "left")
        return joined.select(
            "key.doc_id", "key.source", "size", "source_size", "target", sampled_words
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Plan a mix of whole documents containing at most ``budget_share`` of the total word count.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source's size, and
    any shortfall is redistributed. Each source deviates from its target by less than one of its own documents.
    The plan is deterministic for a given set of rows and seed.

    A null source is treated as a separate source. Documents with no words, including null texts, are never sampled.
    Ties in finish time go to the smaller id. Null ids are allowed, and other columns are passed through. Rows with the
    same id, source and text are duplicates: each is queued separately, and if they differ in other columns, one
    representative row is used for all of them.

    Args:
        weight: A source's weight, as an expression over ``source`` and ``source_size``, such as ``weights_by_source``,
            ``round_robin_weights`` or ``F.pow("source_size", 0.7)``. Only sources with a positive weight are sampled.
    """
    n_ranges = _RANGES_PER_SHUFFLE_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # A struct join key is null-safe: null fields compare as equal.
    key = struct(
        col(doc_id).alias("doc_id"),
        col(source).alias("source"),
        xxhash64(text).alias("text_hash"),
    )
    doc_sizes = docs.select(
        key.alias("key"),
        count_matches(WORD_PATTERN, sanitize_text(text)).cast("long").alias("size"),
    )
    sort_hash = xxhash64(lit(seed), "key", "copy")
    entries = _number_copies(doc_sizes).withColumns(
        {"queue": struct("key.source"), "lot": sort_hash}
    )
    entries = materialize(
        entries.withColumn("range", floor(col("lot") / 2.0**64 * n_ranges))
    )

    sources = entries.groupBy("queue").agg(F.sum("size").alias("source_size"))
    targets = materialize(
        _compute_source_targets(sources, weight, budget_share, max_epochs)
    )
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    offsets = _range_offsets(entries, ["queue"]).join(targets, "queue")
    queues = materialize(
        _with_position(entries, offsets, ["queue"], ["lot", "key", "copy"])
    )
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    return MixPlan(
        keyed_docs, queues, _build_schedule(queues, budget, max_epochs, n_ranges)
    )


def _number_copies(doc_sizes: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index within each key. Only per-partition counts are shuffled, not individual rows."""
    counts = (
        doc_sizes.withColumn("task", spark_partition_id())
        .groupBy("key", "size", "task")
        .count()
    )
    running_count = F.sum("count").over(Window.partitionBy("key").orderBy("task"))
    repartitioned = counts.withColumn("so_far", running_count).repartition(
        "key", "task"
    )
    copy_indices = sequence(col("so_far") - col("count"), col("so_far") - 1)
    return repartitioned.select("key", "size", explode(copy_indices).alias("copy"))


def _compute_source_targets(
    sources: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count using single-pass water-filling.

    Sources saturate in order of capacity per unit weight. For each source, assuming that all earlier sources are
    saturated gives a candidate level (words per unit weight) for the rest. The final level is the highest candidate.
    """
    weighted = sources.withColumn("source", col("queue.source")).withColumn(
        "weight", greatest(weight, lit(0.0))
    )
    capacity = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide(capacity, "weight"), "queue")
    saturated_words = coalesce(
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    desc_window = Window.orderBy(desc(try_divide(capacity, "weight")), desc("queue"))
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level = try_divide(
        budget_share * F.sum("source_size").over(global_window) - saturated_words,
        remaining_weight,
    )
    target = least(
        capacity.cast("double"), col("weight") * F.max("level").over(global_window)
    )
    return weighted.withColumn("level", level).select(
        "queue", "source_size", target.alias("target")
    )


def _build_schedule(
    queues: DataFrame, budget: int, max_epochs: int, n_ranges: int
) -> DataFrame:
    """Schedule samples by virtual finish time and truncate at the budget. Each source reaches its target at time 1."""
    nonempty_entries = queues.filter(col("size") > 0)
    samples = nonempty_entries.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    start = col("epoch") * col("source_size") + col("position")
    finish_time = ((start + col("size")) / col("target")).alias("finish")
    samples = samples.filter(start < col("target")).select(
        "key", "copy", "size", finish_time
    )
    samples = samples.withColumn("range", floor(least("finish", lit(1.0)) * n_ranges))
    schedule = _with_position(
        samples, _range_offsets(samples, []), [], ["finish", "key", "copy"]
    )
    return schedule.filter(col("position") + col("size") <= budget).select(
        "key", "copy", "position"
    )


def _range_offsets(df: DataFrame, queue_cols: Sequence[str]) -> DataFrame:
    """Compute the ``offset`` of each ``range``: the total word count of the preceding ranges in its queue."""
    totals = df.groupBy(*queue_cols, "range").agg(F.sum("size").alias("size"))
    return totals.select(
        *queue_cols,
        "range",
        _sum_preceding_words(queue_cols, ["range"]).alias("offset")
    )


def _with_position(
    df: DataFrame,
    offsets: DataFrame,
    queue_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add each row's word offset within its queue as ``position``. Rows whose range has no offset are dropped."""
    range_keys = [*queue_cols, "range"]
    return df.join(offsets, range_keys).withColumn(
        "position", col("offset") + _sum_preceding_words(range_keys, order_cols)
    )


def _sum_preceding_words(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("size").over(window), lit(0))
