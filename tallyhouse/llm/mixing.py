"""Mix sources to target weights with word-level precision, using only DataFrame functions.

Each source gets a word budget, which is filled with as many full epochs as fit. The remainder is
sampled from its documents in hash order, truncating the document that exhausts the budget. This
cutoff is found with distributed prefix sums. There is one cutoff row per source, so applying it
does not require sorting the texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    row_as_struct,
    word_count,
)
from tallyhouse.operators.hot_keys import SkewJoinTable, with_exclusive_prefix_sum
from tallyhouse.operators.ranking import with_preceding_count
from tallyhouse.sources.scratch import checkpoint, spill


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and size limits for a data mixture.

    Attributes:
        weights: Mapping of source to weight, where unlisted sources get weight 0. A sequence is
            instead assigned round-robin to the sources in code point order, nulls last.
        volume: Target word count, as a multiple of the corpus word count.
        max_epochs: Maximum number of passes over a source. Any shortfall is redistributed among
            the other sources by weight.
        seed: Seed for the hash that orders the documents.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures may be negative"
            )


class Mixture:
    """A weighted mixture of documents with `doc_id`, `source` and `text` columns.

    Null is treated as its own source. Null or blank texts have size 0 and are never sampled. Rows
    are not deduplicated. Rows with the same doc_id, or a null one, share a sort key within their
    source; if the cutoff falls on that key, the remaining budget is prorated among them by size,
    rounding each share down.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig):
        self._docs = docs.select(
            row_as_struct(docs),
            F.struct("source").alias("origin"),
            F.xxhash64(F.lit(config.seed), "doc_id").alias("place"),
        )
        size = word_count("row.text").alias("size")
        self._sizes = spill(self._docs.select("row.doc_id", "origin", "place", size))
        budgets = checkpoint(_compute_source_budgets(self._sizes, config))
        cutoffs = budgets.join(
            _find_partial_epoch_cutoffs(self._sizes, budgets), "origin", "left"
        )
        self._sources = SkewJoinTable(cutoffs, "origin", load="documents")

    def plan(self) -> DataFrame:
        """Return each row's doc_id, size and words `taken`, with its source, source_size and target."""
        rows = self._sources.join_to(self._sizes, "place")
        size = F.col("size")
        partial_epoch_words = F.when(F.col("place") < F.col("cut"), size)
        partial_epoch_words = partial_epoch_words.when(
            F.col("place") == F.col("cut"), _prorate_at_cutoff(size)
        ).otherwise(0)
        sampled_words = (F.col("epochs") * size + partial_epoch_words).alias("taken")
        return rows.select(
            "doc_id", "size", "source_size", "target", sampled_words, "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with the input columns, once per epoch that includes them.

        A truncated text ends at its last sampled word, and its `n_chars` is updated if present.
        """
        rows = self._sources.join_to(
            self._docs.filter(F.col("row.text").rlike(WORD_PATTERN)), "place"
        )
        full_copies = F.col("epochs") + F.when(
            F.col("place") < F.col("cut"), 1
        ).otherwise(0)
        spaced_words = F.regexp_extract_all(
            "row.text", F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
        )
        word_limit = F.when(
            F.col("place") == F.col("cut"), _prorate_at_cutoff(word_count("row.text"))
        )
        truncated_text = F.array_join(F.slice(spaced_words, 1, word_limit), "")
        truncated_row = F.col("row").withField("text", truncated_text)
        if "n_chars" in rows.schema["row"].dataType.names:
            truncated_row = truncated_row.withField(
                "n_chars", F.length(truncated_text).cast("long")
            )

        total_copies = full_copies + F.when(word_limit > 0, 1).otherwise(0)
        epochs = F.when(total_copies > 0, F.sequence(F.lit(1), total_copies))
        output_row = F.when(F.col("epoch") <= full_copies, F.col("row")).otherwise(
            truncated_row
        )
        return (
            rows.withColumn("epoch", F.explode(epochs))
            .select(output_row.alias("row"))
            .select("row.*")
        )


def _prorate_at_cutoff(size: Column) -> Column:
    return F.call_function(
        "div", size.cast("decimal(19)") * F.col("cut_words"), F.col("cut_size")
    )


def _compute_source_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's target word count, split into full `epochs` and a remainder (`rest`)."""
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    max_words = F.col("source_size") * float(config.max_epochs)
    sources = checkpoint(
        _with_source_weights(sources, config.weights).withColumn("ceiling", max_words)
    )
    target = F.least(
        "ceiling", F.col("weight") * _solve_words_per_weight(sources, config.volume)
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    return sources.withColumn("target", target).withColumns(
        {
            "epochs": F.call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
    )


def _with_source_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source_name = F.col("origin.source")
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(value)
            for source, value in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())).cast("array<double>"),
        )
        weight = F.when(source_name.isNull(), float(weights.get(None, 0))).otherwise(
            weight_map[source_name]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_preceding_count(sources, [source_name.asc_nulls_last()], "rank")
    weight_array = F.lit([float(value) for value in weights])
    return ranked.withColumn("weight", weight_array[F.col("rank") % len(weights)]).drop(
        "rank"
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for words per unit of weight by water-filling until no more sources reach their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * words_per_weight
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(
                F.when(is_capped, F.col("ceiling")).otherwise(0).cast("decimal(28,6)")
            ),
            F.sum(F.when(~is_capped, F.col("weight")).cast("decimal(28,15)")),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (corpus_words * volume - float(capped_words)) / float(
            uncapped_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _find_partial_epoch_cutoffs(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the cutoff's sort key, size and sampled words for each source with a partial epoch."""
    sizes_by_key = doc_sizes.groupBy("origin", "place").agg(F.sum("size").alias("size"))
    prefix_sums = with_exclusive_prefix_sum(
        sizes_by_key, ["origin"], "place", F.col("size"), "before"
    )
    remainders = SkewJoinTable(
        budgets.select("origin", "documents", "rest"), "origin", load="documents"
    )
    remaining_words = F.col("rest") - F.col("before")
    return (
        remainders.join_to(prefix_sums, "place")
        .filter(remaining_words.between(1, F.col("size")))
        .select("origin", "place", "size", remaining_words)
        .toDF("origin", "cut", "cut_size", "cut_words")
    )
