"""Mix sources to target weights with hash-based sampling, using only built-in DataFrame functions.

Every document has a deterministic sampling hash (the ``ticket`` column). A source's target is met with full epochs
over the source, plus the documents whose hash is below a threshold. The threshold comes from a histogram of word
counts by hash. Only the bucket in which the target is reached is refined further, so documents are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.execution import (
    create_local_df,
    materialize,
    materialize_with_metrics,
    union_all,
)
from patronlens.functions.sql import unique_column_name
from patronlens.llm.columns import (
    SAMPLING_HASH_BITS,
    sampling_hash,
    normalize_text,
    words,
)
from patronlens.llm.frames import join_lookup
from patronlens.operators.joins import lookup_join
from patronlens.operators.ranking import add_row_number

Weights = Mapping[str | None, float] | Sequence[float]

_BUCKET_BITS = 10


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan that determines the number of copies of each document, for one or more budgets.

    The mixes are nested: a smaller budget never samples a document more often than a larger one. A source's sampled
    word count is within half a document of its target. Rows with the same ``doc_id`` and ``text`` count as one document
    here, because they share a hash. Null is treated as a regular source. Texts without words, including null texts,
    are still sampled by hash but add nothing to the word count; a source without any words is not sampled at all.
    """

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        seed: int = 0,
    ) -> Self:
        """Plan the mix for a DataFrame with ``doc_id``, ``source`` and ``text`` columns, scanning the texts once.

        ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence that is cycled
        over the sources in code point order, nulls last. A budget is a multiple of the total word count of ``docs``.
        Targets are capped at ``max_epochs`` times the source's word count; any shortfall is redistributed among the
        other sources by weight.
        """
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or not budgets
            or min([*weight_values, *budgets, max_epochs]) < 0
        ):
            raise ValueError(
                "Give at least one weight and one budget, and no negative number."
            )
        budgets = tuple(sorted(set(map(float, budgets))))
        word_count = F.size(words(normalize_text())).cast("long").alias("size")
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                _source_join_key(),
                word_count,
                _document_hash(seed).alias("ticket"),
            )
        )
        source_sizes = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        sources, metrics = materialize_with_metrics(
            _assign_weights(source_sizes, weights),
            words="coalesce(sum(source_size), 0)",
        )
        targets = union_all(
            _targets(sources, budget, metrics["words"], max_epochs)
            for budget in budgets
        )
        quotas = targets.join(
            _compute_sampling_thresholds(doc_sizes, targets),
            ["origin", "budget"],
            "left",
        ).fillna({"threshold": 0})
        return cls(doc_sizes, materialize(quotas.drop("wanted")), budgets, seed)

    def accounts(self, budget: float = 1.0) -> DataFrame:
        """Return each planned document's ``doc_id``, word counts (``size, source_size, target, taken``) and ``copies``."""

        def build_stats_columns(quota: Column) -> dict[str, Column]:
            copies = _copies(F.col("ticket"), quota)
            sampled_words = copies * F.col("size")
            return {
                "source_size": quota.source_size,
                "target": quota.target,
                "taken": sampled_words,
                "copies": copies,
            }

        return join_lookup(
            self.sizes, F.col("origin"), self._quotas_of(budget), build_stats_columns
        ).drop("origin", "ticket")

    def draw(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Resample ``docs`` to the planned number of copies per row. Sources that are not in the plan are dropped."""
        copies_col = unique_column_name("copies", docs.columns)
        with_copies = join_lookup(
            docs,
            _source_join_key(),
            self._quotas_of(budget),
            lambda quota: {copies_col: _copies(_document_hash(self.seed), quota)},
        )
        return with_copies.withColumn(
            copies_col,
            F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int"))),
        ).drop(copies_col)

    def _quotas_of(self, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not for {budget}."
            )
        return self.quotas.filter(F.col("budget") == budget).drop("budget")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Downsample and upsample documents so that word counts per source follow ``weights``. See :class:`SourceMix`."""
    return SourceMix.plan(docs, weights, [budget], max_epochs, seed).draw(docs, budget)


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _document_hash(seed: int) -> Column:
    return sampling_hash(seed, "doc_id", "text")


def _copies(doc_hash: Column, quota: Column) -> Column:
    return quota.epochs + (doc_hash < quota.threshold).cast("long")


def _assign_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = create_local_df(
            source_sizes.sparkSession, weights.items(), "source string, weight double"
        )
        return source_sizes.join(
            source_weights.select(_source_join_key(), "weight"), "origin", "left"
        ).fillna({"weight": 0.0})
    ranked = add_row_number(
        materialize(source_sizes), [F.asc_nulls_last("origin.source")]
    )
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(F.col("position") - 1) % len(weights)]
    ).drop("position")


def _targets(
    sources: DataFrame, budget: float, total_words: int, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and the remaining words (``wanted``)."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(weight * words_per_weight, capacity)
    targets = sources.select(
        "origin", F.lit(budget).alias("budget"), "source_size", target.alias("target")
    )
    return targets.selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS wanted",
    )


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold that brings the sampled word count closest to ``wanted``."""
    pending = targets.filter("wanted > 0").selectExpr(
        "origin", "budget", "0L AS bucket", "wanted"
    )
    thresholds = []
    for shift_bits in range(SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
        histogram = _build_word_histogram(
            doc_sizes, pending.select("origin", "bucket").distinct(), shift_bits
        )
        target_bins = histogram.join(pending, ["origin", "bucket"]).filter(
            "before < wanted AND wanted <= before + size"
        )
        boundaries, metrics = materialize_with_metrics(
            target_bins.selectExpr(
                "origin",
                "budget",
                "part AS bucket",
                "wanted - before AS wanted",
                "size",
                "low",
                "high",
            ),
            divisible="count_if(low < high)",
        )
        threshold_expr = "if(2 * wanted >= size, low + 1, low) AS threshold"
        thresholds.append(
            boundaries.filter("low = high").selectExpr(
                "origin", "budget", threshold_expr
            )
        )
        pending = boundaries.filter("low < high").select(*pending.columns)
        if not metrics["divisible"]:
            break
    return union_all(thresholds)


def _build_word_histogram(
    doc_sizes: DataFrame, buckets: DataFrame, shift_bits: int
) -> DataFrame:
    """Split each bucket (a hash prefix) into bins, and count the words in and ``before`` each bin."""
    bucketed = doc_sizes.filter("size > 0").withColumn(
        "bucket", F.shiftright("ticket", shift_bits)
    )
    bin_id = F.shiftright("ticket", shift_bits - _BUCKET_BITS).alias("part")
    by_bin = lookup_join(bucketed, buckets, ["origin", "bucket"], "left_semi").groupBy(
        "origin", "bucket", bin_id
    )
    histogram = by_bin.agg(
        F.sum("size").alias("size"),
        F.min("ticket").alias("low"),
        F.max("ticket").alias("high"),
    )
    running_total = F.sum("size").over(
        Window.partitionBy("origin", "bucket").orderBy("part")
    )
    return histogram.withColumn("before", running_total - F.col("size"))
