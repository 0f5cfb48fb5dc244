"""Temperature sampling across sources, each weighted by its token share raised to an exponent."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import arrays
from barwright.llm.common.columns import PassthroughColumns, stored
from barwright.llm.common.groups import exclusive_running_sum, with_shuffled_offsets
from barwright.operators.joins import materialize_lookup
from barwright.runtime.scratch import checkpointed

_RESULT_COLUMNS = (
    "n_tokens",
    "epoch",
    "token_offset",
    "source_budget",
    "source_weight",
    "exponent",
)
_N_BISECTIONS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for the source mixture.

    `target_entropy` is the entropy of the weights, normalized by that of a uniform distribution.
    The weights are flattened just enough to reach it, provided that no source is repeated for more
    than `max_epochs`. `token_budget` defaults to the corpus size and is capped at `max_epochs`
    times that size.
    """

    target_entropy: float = 0.98
    max_epochs: float = 2.0
    token_budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be from 0 to 1")
        if (
            self.max_epochs <= 0
            or self.block_tokens < 1
            or (self.token_budget or 0) < 0
        ):
            raise ValueError(
                "max_epochs, block_tokens and token_budget must be positive"
            )

    def budget(self, corpus_tokens: int) -> int:
        """Return the number of tokens to sample from a corpus of the given size."""
        requested = corpus_tokens if self.token_budget is None else self.token_budget
        return min(requested, int(self.max_epochs * corpus_tokens))

    def exponent(self, sizes: np.ndarray, n_sources: np.ndarray) -> float:
        """Solve for the exponent in [0, 1], given `n_sources[i]` sources of `sizes[i]` tokens each."""
        if len(sizes) < 2:
            return 1.0
        budget = self.budget(int(sizes @ n_sources))

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ n_sources)

        def is_below_target_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ n_sources
            )
            return entropy < self.target_entropy * np.log(n_sources.sum())

        def is_within_max_epochs(exponent: float) -> bool:
            return np.max(compute_weights(exponent) * budget / sizes) <= self.max_epochs

        return max(
            _bisect_exponent(is_below_target_entropy),
            _bisect_exponent(is_within_max_epochs),
        )


def mix_sources(
    docs: DataFrame, n_tokens: Column, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Sample documents so that each `source` contributes its weighted share of the token budget.

    Each source's documents are hashed into blocks. Every epoch reads the blocks in a new random
    order, stopping before the first document that would exceed the source's budget. Sample counts
    of documents in the same source therefore differ by at most one. The sample depends only on ids,
    token counts and the seed. A null source is treated as a separate source, null or negative token
    counts are treated as zero, and sources with no tokens are skipped.

    Returns one row per sampled document and `epoch`, with `n_tokens`, `token_offset` (its offset in
    the source's token stream), `source_budget`, `source_weight` and `exponent`. Sorting by
    `token_offset / source_budget` interleaves the sources proportionally.
    """
    passthrough = PassthroughColumns(docs, without=_RESULT_COLUMNS)
    # Build a null-safe join key; the prefix keeps a null source distinct from an empty string.
    join_key = F.coalesce(
        F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
    )
    input_cols = {
        "key": join_key,
        "id": F.col("doc_id"),
        "n_tokens": n_tokens.cast("long"),
    }
    rows = stored(
        passthrough.beside(**input_cols).withColumn(
            "n_tokens", F.greatest("n_tokens", F.lit(0))
        )
    )
    source_budgets = materialize_lookup(_compute_source_budgets(rows, mixture))

    seed = F.lit(mixture.seed)
    n_blocks = F.ceil(F.col("source_tokens") / mixture.block_tokens)
    doc_hash = F.xxhash64("id", "n_tokens", seed)
    bucketed = rows.join(source_budgets, "key").withColumn(
        "block", F.pmod(doc_hash, n_blocks)
    )
    n_epochs = F.ceil(F.col("source_budget") / F.col("source_tokens")).cast("int")
    block_epochs = (
        bucketed.groupBy("key", "block", "source_tokens", "source_budget")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
    )
    sort_key = F.xxhash64("key", "epoch", "block", seed)
    block_epochs = (
        with_shuffled_offsets(
            block_epochs, "start", ["key", "epoch"], sort_key, F.col("n_tokens")
        )
        .withColumn("start", F.expr("epoch * source_tokens + start"))
        .filter("start <= source_budget")
        .select("key", "block", "epoch", "start")
    )
    sampled = (
        bucketed.withColumn(
            "within_block",
            exclusive_running_sum("n_tokens", ["key", "block"], doc_hash),
        )
        .join(block_epochs, ["key", "block"])
        .withColumn("token_offset", F.expr("start + within_block"))
        .filter("token_offset + n_tokens <= source_budget")
    )
    return passthrough.restored(sampled, *_RESULT_COLUMNS)


def sample_mixture(
    docs: DataFrame, n_tokens: Column, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows sampled by `mix_sources`, including repeats, with only the input columns."""
    passthrough = PassthroughColumns(docs)
    rows = passthrough.beside(
        doc_id=F.col("doc_id"), source=F.col("source"), n_tokens=n_tokens
    )
    return passthrough.restored(mix_sources(rows, F.col("n_tokens"), mixture))


def _compute_source_budgets(rows: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each source's token count, weight and budget, dropping sources with a zero budget."""
    sources = rows.groupBy("key").agg(F.sum("n_tokens").alias("source_tokens"))
    sources = checkpointed(sources.filter("source_tokens > 0"))
    # Safe to collect: sources totaling n tokens have fewer than sqrt(2n) distinct sizes.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, n_sources = arrays.columns_of(histogram, "source_tokens", "count")
    exponent = mixture.exponent(sizes, n_sources)
    weight = F.try_divide(
        F.pow("source_tokens", exponent), F.lit(sizes**exponent @ n_sources)
    )
    budget = F.round(weight * mixture.budget(int(sizes @ n_sources))).cast("long")
    max_budget = F.floor(F.col("source_tokens") * mixture.max_epochs)
    budget_cols = {
        "source_budget": F.least(budget, max_budget),
        "source_weight": weight,
    }
    return sources.withColumns({**budget_cols, "exponent": F.lit(exponent)}).filter(
        "source_budget > 0"
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent that satisfies `predicate`, returning 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_N_BISECTIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
