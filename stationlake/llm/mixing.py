"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents spanning several epochs. A document's virtual finish
time is its queue's cumulative word count divided by the source's target. Sorting by finish time
preserves the source proportions in every prefix of the mix, so it can be truncated at the budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from stationlake.llm.columns import (
    KEY,
    WORD_PATTERN,
    document_key,
    alias_columns,
    unused_column_prefix,
    text_or_empty,
    join_results,
)
from stationlake.llm.ordering import (
    compute_range_bounds,
    get_range_count,
    range_index,
    with_exclusive_running_total,
)
from stationlake.operators.layout import spread
from stationlake.storage.scratch import stored, temporary_tables

Weights = Mapping[str | None, float] | Sequence[float]

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


@dataclass(frozen=True)
class Mix:
    """The selection, repetition and order of ``docs`` in a mix. See :func:`plan_mix`."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    served: DataFrame

    def summary(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken``."""
        copies_df = self.served.groupBy(*KEY).agg(count("*").alias("copies"))
        counts_df = self.sizes.join(copies_df, list(KEY), "left").fillna(0, "copies")
        selected_words = (col("copies") * col("size")).alias("taken")
        return _join_on_source(counts_df, self.targets).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            selected_words,
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, once for each time they are selected."""
        position_col = unused_column_prefix(self.docs, "position")
        positions_df = self.served.groupBy(*KEY).agg(
            collect_list("position").alias(position_col)
        )
        selected_df = join_results(
            self.docs, positions_df, _mix_document_key(), "inner"
        )
        return (
            selected_df.withColumn(position_col, explode(position_col))
            .orderBy(position_col)
            .drop(position_col)
        )


def plan_mix(
    docs_df: DataFrame,
    weights: Weights = WEIGHTS,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Mix:
    """Mix documents by ``source`` within a budget of ``share`` times their total word count.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned round-robin
    to the sources in code point order, nulls last. Each source contributes at most ``max_epochs``
    times its word count, and any shortfall is redistributed to the other sources by weight.

    Documents are never split, so a source can miss its target by about one document. Documents
    without words are excluded, and rows with the same id, source and text are selected together.
    The shuffled order depends only on the rows and the ``seed``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "weights and share must not be negative, and max_epochs at least 1"
        )
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    texts_df = spread(docs_df.select("doc_id", "source", "text"))
    sizes_df = stored(
        texts_df.select(
            "doc_id", "source", *alias_columns(_mix_document_key()), word_count
        ),
        "sizes",
    )

    with temporary_tables(docs_df.sparkSession) as materialize:
        sources_df = materialize(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        budget = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
        targets_df = _with_targets(
            stored(_assign_source_weights(sources_df, weights), "sources"),
            budget,
            max_epochs,
        )
        queued_df = materialize(
            _compute_finish_times(sizes_df, targets_df, max_epochs, seed)
        )
        return Mix(
            docs_df,
            sizes_df,
            targets_df,
            stored(_take_within_budget(queued_df, int(budget)), "mix"),
        )


def _mix_document_key() -> dict[str, Column]:
    return document_key(col("source").isNull(), col("source"))


def _join_on_source(df: DataFrame, targets_df: DataFrame) -> DataFrame:
    renamed_df = targets_df.withColumnRenamed("source", "of_source")
    return df.join(renamed_df, col("source").eqNullSafe(col("of_source"))).drop(
        "of_source"
    )


def _assign_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's index in sort order (``queue``) and its ``weight``."""
    source = col("source")
    bounds = compute_range_bounds(sources_df, source)
    range_id = when(source.isNull(), len(bounds) + 1).otherwise(
        range_index(source, bounds)
    )
    indexed_df = with_exclusive_running_total(
        sources_df.withColumn("range", range_id), "queue", lit(1), ["source"]
    )
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        joined_df = indexed_df.join(weights_df, source.eqNullSafe(col("name")), "left")
        return joined_df.drop("name").fillna(0.0, "weight")
    weight_index = (col("queue") % len(weights)).cast("int")
    return indexed_df.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weighted water-filling, capping each source at ``max_epochs``."""
    max_words = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_words <= weight * words_per_weight
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_words, uncapped_weight = sources_df.agg(*agg_exprs).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _compute_finish_times(
    sizes_df: DataFrame, targets_df: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute a virtual finish time per document and epoch, reshuffling for each epoch.

    Every source reaches its target at time 1.
    """
    grouped_docs = sizes_df.filter(col("size") > 0).groupBy(*KEY, "source")
    shuffled_df = (
        _join_on_source(
            grouped_docs.agg(F.sum("size").alias("words")),
            targets_df.filter(col("target") > 0),
        )
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumn("draw", shiftrightunsigned(xxhash64(*KEY, "epoch", lit(seed)), 1))
        .withColumn(
            "range",
            floor(col("draw") / 2.0**63 * get_range_count(sizes_df.sparkSession)),
        )
    )
    word_count = col("words")
    queued_df = with_exclusive_running_total(
        shuffled_df, "ahead", word_count, ["draw", *KEY], ["queue", "epoch"]
    )
    cumulative_words = col("epoch") * col("source_size") + col("ahead") + word_count
    return queued_df.select(
        *KEY, "words", (cumulative_words / col("target")).alias("finish")
    )


def _take_within_budget(queued_df: DataFrame, budget: int) -> DataFrame:
    """Select documents in finish-time order up to the budget. ``position`` is a word offset.

    Single-document sources tend to have identical finish times, so the range bounds include the
    document key as a tie-breaker.
    """
    order_cols = ["finish", *KEY]
    sort_key = struct(*order_cols)
    bucketed_df = queued_df.withColumn(
        "range", range_index(sort_key, compute_range_bounds(queued_df, sort_key))
    )
    selected_df = with_exclusive_running_total(
        bucketed_df, "position", col("words"), order_cols, up_to=budget
    )
    return selected_df.select(*KEY, "position")
