"""Temperature sampling: rebalance the sources of a corpus and sample a training set of a given size.

A source's weight is its share of the tokens raised to an exponent and normalised. Exponent 1 keeps the
original distribution, and 0 weights all sources equally. The exponent is lowered by bisection until
the weights reach a target entropy or a source would exceed the epoch limit.

Each source's documents are then hashed into blocks, and every epoch visits the blocks in a new
permutation until the source's token budget is used up. The cutoff takes only one row per source, so
documents are filtered and repeated without a shuffle. They need a single salted shuffle only when there
are too many sources to broadcast, such as all hosts of a crawl.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import pack_row_struct, text_or_empty
from tillhouse.llm.tokens import word_count
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import (
    materialize,
    create_output_folder,
    temporary_folder,
)

# Must be prime so that every multiplier yields a permutation of a source's blocks.
NUM_BLOCKS = 65_521
_BLOCKS_PER_RUN = 256

# The default target entropy interpolates between the corpus's own entropy (0) and that of uniform weights (1).
DEFAULT_SMOOTHING = 0.75


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling a mixture of sources.

    Attributes:
        target_entropy: Entropy of the source weights in bits; see `DEFAULT_SMOOTHING`.
        max_epochs: Maximum number of passes over any source. Takes precedence over the target entropy.
        budget: Number of tokens to sample. Defaults to the size of the corpus.
    """

    target_entropy: float | None = None
    max_epochs: float = 2.0
    budget: int | None = None
    seed: int = 0


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count_col: Column | None = None,
) -> DataFrame:
    """Return one row per sampled copy of a document, adding `epoch` (0-based), `position` and `source_weight`.

    Sorting by `position`, which ranges from about 0 to 1, gives a training order with evenly
    interleaved sources. Each source meets its budget to within half a document. The three added
    columns replace any existing columns of the same name.

    A null `source` is treated as a separate source, and there may be any number of sources. Documents
    with no tokens are sampled with their block, but a source with no tokens is dropped. Rows with the
    same ID, source and text are sampled together.

    Args:
        token_count_col: Size of each document, such as a `token_count`. Defaults to its word count.
            Null and negative values count as 0.
    """
    token_count_col = word_count() if token_count_col is None else token_count_col
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()).alias(
        "draw"
    )
    with temporary_folder(docs.sparkSession, "mixing") as scratch_dir:
        doc_sizes = docs.select(
            source_key,
            sample_hash,
            F.greatest(token_count_col.cast("long"), F.lit(0)).alias("tokens"),
        )
        doc_sizes = materialize(doc_sizes, scratch_dir)
        budgets = _source_budgets(doc_sizes, config, scratch_dir)
        plan = budgets.join(
            _find_epoch_cutoffs(budgets, doc_sizes, config.seed, scratch_dir),
            "source",
            "left",
        )
        plan = materialize(plan, create_output_folder(docs.sparkSession, "mixing-plan"))

    block_position = _block_position(F.col("epoch"), config.seed)
    within_cutoff = F.struct(block_position.alias("place"), "draw") <= F.col("cut")
    return (
        lookup(pack_row_struct(docs, source_key, sample_hash), plan, ["source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "full_epochs")))
        .where((F.col("epoch") < F.col("full_epochs")) | within_cutoff)
        .select(
            *[
                F.col("row")[name].alias(name)
                for name in docs.drop("epoch", "position", "source_weight").columns
            ],
            "epoch",
            ((F.col("epoch") + block_position / NUM_BLOCKS) / F.col("epochs")).alias(
                "position"
            ),
            F.col("weight").alias("source_weight"),
        )
    )


def source_weights(token_counts: np.ndarray, config: MixtureConfig) -> np.ndarray:
    """Return the weights for sources with the given positive token counts. Useful for previewing a config."""
    tempered = token_counts ** mixing_exponent(
        token_counts, np.ones_like(token_counts), config
    )
    return tempered / tempered.sum()


def mixing_exponent(
    token_counts: np.ndarray, source_counts: np.ndarray, config: MixtureConfig
) -> float:
    """Return the exponent that satisfies `config`, where `source_counts[i]` sources each have `token_counts[i]` tokens."""
    shares = token_counts / (source_counts @ token_counts)
    corpus_epochs = (
        1.0 if config.budget is None else config.budget / (source_counts @ token_counts)
    )
    if not 0 <= corpus_epochs <= config.max_epochs:
        raise ValueError(
            f"the budget takes {corpus_epochs:.2f} passes over the corpus; 0 to {config.max_epochs} are allowed"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        tempered = shares**exponent
        return tempered / (source_counts @ tempered)

    def compute_entropy(exponent: float) -> float:
        weights = compute_weights(exponent)
        return float(-(source_counts * weights) @ np.log2(weights))

    target_entropy = config.target_entropy
    if target_entropy is None:
        target_entropy = compute_entropy(1) + DEFAULT_SMOOTHING * (
            compute_entropy(0) - compute_entropy(1)
        )
    entropy_bound = _bisect_exponent(
        lambda exponent: compute_entropy(exponent) <= target_entropy
    )
    epoch_bound = _bisect_exponent(
        lambda exponent: corpus_epochs * np.max(compute_weights(exponent) / shares)
        <= config.max_epochs
    )
    return max(entropy_bound, epoch_bound)


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent between 0 and 1 that satisfies `predicate`, or 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-15:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _source_budgets(
    doc_sizes: DataFrame, config: MixtureConfig, scratch_dir: str
) -> DataFrame:
    """Return each source's `weight` and budget, both as `epochs` and as `full_epochs` plus `rest` remaining tokens.

    The bisection needs only a histogram of source sizes, and n tokens give fewer than sqrt(2n) distinct sizes.
    """
    source_sizes = materialize(
        doc_sizes.groupBy("source")
        .agg(F.sum("tokens").alias("size"))
        .where("size > 0"),
        scratch_dir,
    )
    histogram = source_sizes.groupBy("size").count().toArrow().sort_by("size")
    token_counts, source_counts = (column.to_numpy() for column in histogram.columns)
    exponent = (
        mixing_exponent(token_counts, source_counts, config)
        if len(token_counts)
        else 1.0
    )
    budget = (
        int(source_counts @ token_counts) if config.budget is None else config.budget
    )
    weight = F.try_divide(
        F.pow("size", exponent), F.lit(float(source_counts @ token_counts**exponent))
    )
    return source_sizes.withColumns(
        {"weight": weight, "share": F.rint(weight * budget).cast("long")}
    ).selectExpr(
        "source",
        "weight",
        "share / size AS epochs",
        "share div size AS full_epochs",
        "share % size AS rest",
    )


def _find_epoch_cutoffs(
    budgets: DataFrame, doc_sizes: DataFrame, seed: int, scratch_dir: str
) -> DataFrame:
    """Return each `source` with `cut`, the inclusive sort key at which its partial epoch ends.

    The search narrows from a run of blocks to a block to a document, so no task aggregates much of any source.
    """
    block_position = _block_position(F.col("full_epochs"), seed)
    candidates = lookup(doc_sizes, budgets.where("rest > 0"), ["source"]).select(
        "source",
        "draw",
        "tokens",
        "rest",
        F.floor(block_position / _BLOCKS_PER_RUN).alias("run"),
        block_position.alias("place"),
    )
    for level in ("run", "place"):
        boundary = materialize(
            _find_budget_boundary(candidates, level).select("source", level, "rest"),
            scratch_dir,
        )
        candidates = lookup(candidates.drop("rest"), boundary, ["source", level])
    cutoff_hash = F.when(2 * F.col("rest") >= F.col("tokens"), F.col("draw")).otherwise(
        F.try_subtract("draw", F.lit(1))
    )
    cutoff = F.struct("place", cutoff_hash.alias("draw")).alias("cut")
    return _find_budget_boundary(candidates, "place", "draw").select("source", cutoff)


def _find_budget_boundary(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return, per source, the group in which the running token total reaches `rest`.

    In the result, `rest` is the budget remaining at the start of that group.
    """
    groups = df.groupBy("source", "rest", *order_cols).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy(*order_cols)
    ) - F.col("tokens")
    return groups.withColumn("rest", F.col("rest") - preceding_tokens).where(
        "rest > 0 AND rest <= tokens"
    )


def _block_position(epoch: Column, seed: int) -> Column:
    """Return the position of a document's block in an epoch, using an affine permutation seeded by source and epoch."""
    key = F.xxhash64(F.lit(seed), "source", epoch.cast("long"))
    multiplier = 1 + F.pmod(key, NUM_BLOCKS - 1)
    shift = F.pmod(F.xxhash64(key), NUM_BLOCKS)
    return (F.pmod("draw", NUM_BLOCKS) * multiplier + shift) % NUM_BLOCKS
