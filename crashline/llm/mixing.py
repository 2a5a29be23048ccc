"""Temperature-based source mixing, using only built-in Spark functions.

A source with token share p gets a weight proportional to p ** exponent: 1 keeps the natural distribution and 0
makes it uniform. The exponent is found by bisection, and the weights split a token budget into quotas. Each
source's documents are hashed into blocks, and every epoch reads the blocks in a new order until the quota is
reached. This avoids sorting an entire source: only its blocks, and the documents within each block, are sorted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from crashline.llm.rows import unique_column_name
from crashline.llm.text import word_count
from crashline.sinks.scratch import materialize

_HALVINGS_PER_JOB = 8
_BISECTION_JOBS = 4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Limits on source rebalancing. The most uniform mix within both limits is chosen.

    `entropy` is a fraction of the entropy of uniform weights; a corpus already above it keeps its natural mix.
    `max_epochs` caps the number of passes over a source. `budget_tokens` defaults to the corpus size and is
    capped at what `max_epochs` allows.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(
                "entropy must be from 0 to 1, max_epochs above 0 and budget_tokens not below 0"
            )


def compute_source_weights(
    sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Return the sources with positive `source_tokens`, adding `exponent`, `weight` and token `quota` columns."""
    sizes = materialize(sizes.filter("source_tokens > 0"), "source-sizes")
    total_tokens, num_sources = sizes.agg(
        coalesce(F.sum("source_tokens"), lit(1)), count("*")
    ).first()
    budget = min(
        total_tokens if target.budget_tokens is None else target.budget_tokens,
        target.max_epochs * total_tokens,
    )
    share = col("source_tokens") / total_tokens
    max_entropy = target.entropy * math.log(max(num_sources, 1))
    exceeds_limits = (col("entropy") > max_entropy + _ROUNDING_TOLERANCE) | (
        col("boost") * (budget / total_tokens) > target.max_epochs
    )
    exponent, norm = (
        _bisect_exponent(sizes.select(share.alias("share")), exceeds_limits)
        if num_sources
        else (1.0, 1.0)
    )
    weight = F.pow(share, exponent) / norm
    return sizes.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "quota": F.round(weight * budget).cast("bigint"),
        }
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build the training mix, with one row for each time a document is sampled.

    Adds `n_tokens` (the word count of `text` by default), `source_weight`, `epoch` (the 0-based pass over the
    source), `token_offset` within the source's stream, and `mix_position` from 0 to 1. When sorted by `mix_position`,
    every contiguous range follows the target weights. Documents are never truncated, so a source falls short of its
    quota by less than one document. Within a source, per-document sample counts differ by at most one.

    A null `source` is treated as its own source. Rows without tokens, such as null and empty texts, are dropped. A
    null `doc_id` is allowed, and duplicate rows count as separate, consecutive documents. Sources of equal size get
    equal weights. Other columns pass through unless they share a name with an output column. Empty input yields
    empty output.
    """
    tokens = (
        word_count(col("text"))
        if tokens is None
        else greatest(tokens.cast("bigint"), lit(0))
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    # Blocks per source and documents per block are both roughly the square root of the corpus size.
    block_id = pmod(doc_hash, lit(math.isqrt(docs.count()) + 1))
    block_col, size_col, end_col, schedule_col = (
        unique_column_name(docs, name) for name in ("_block", "_size", "_end", "_visit")
    )
    # Use a plain string key so the running sum and the join below share one shuffle of the documents.
    keyed_docs = docs.withColumns(
        {block_col: concat_ws(":", block_id, "source"), size_col: tokens}
    )

    # Wrap the source in a struct to make the join key null-safe.
    keys = struct("source").alias("origin"), col(block_col).alias("block")
    blocks = keyed_docs.groupBy(*keys).agg(F.sum(size_col).alias("block_tokens"))
    schedule = _expand_block_epochs(materialize(blocks, "mix-blocks"), target, seed)
    docs_with_offsets = keyed_docs.withColumn(
        end_col, _running_sum(size_col, [col(block_col)], [doc_hash])
    )
    scheduled_docs = docs_with_offsets.join(
        schedule.select(
            col("block").alias(block_col), struct("*").alias(schedule_col)
        ).hint("merge"),
        block_col,
    )

    quota = col(schedule_col)["quota"]
    end_offset = col(schedule_col)["offset"] + col(end_col)
    output_columns = {
        "n_tokens": col(size_col),
        "source_weight": col(schedule_col)["weight"],
        "epoch": col(schedule_col)["epoch"],
        "token_offset": end_offset - col(size_col),
        "mix_position": (end_offset - col(size_col) / 2) / quota,
    }
    return (
        scheduled_docs.filter((col(size_col) > 0) & (end_offset <= quota))
        .withColumns(output_columns)
        .drop(block_col, size_col, end_col, schedule_col)
    )


def _bisect_exponent(shares: DataFrame, exceeds_limits: Column) -> tuple[float, float]:
    """Return the smallest exponent within the limits (1 if there is none) and the sum of the shares raised to it.

    `entropy` and the maximum upsampling factor (`boost`) both decrease as the exponent grows. Each job evaluates all
    midpoints the next bisection steps could reach, so the sources are never collected to the driver.
    """
    start = 0.0
    width = 1.0
    steps = 1 << _HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        width /= steps
        raw_weight = F.pow("share", start + width * col("step"))
        mixes = (
            shares.withColumn("step", explode(sequence(lit(1), lit(steps))))
            .groupBy("step")
            .agg(
                F.sum(raw_weight).alias("norm"),
                (
                    log(F.sum(raw_weight))
                    - F.sum(raw_weight * log(raw_weight)) / F.sum(raw_weight)
                ).alias("entropy"),
                (F.max(raw_weight / col("share")) / F.sum(raw_weight)).alias("boost"),
            )
        )
        mix_by_step = {
            mix.step: mix
            for mix in mixes.select(
                "step", "norm", exceeds_limits.alias("too_flat")
            ).collect()
        }
        low, high = 0, steps
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high) if mix_by_step[middle].too_flat else (low, middle)
            )
        start += low * width
    return start + width, mix_by_step[high].norm


def _expand_block_epochs(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return one row per (block, epoch) that starts within the source's quota, with its starting token offset."""
    weights = compute_source_weights(
        blocks.groupBy("origin").agg(F.sum("block_tokens").alias("source_tokens")),
        target,
    )
    epochs = weights.withColumn(
        "epoch", explode(expr("sequence(0, int(quota div source_tokens))"))
    )
    random_order = [xxhash64(lit(seed), "block", "epoch"), col("block")]
    preceding_tokens = _running_sum(
        "block_tokens", [col("origin"), col("epoch")], random_order
    ) - col("block_tokens")
    schedule = blocks.join(epochs, "origin").withColumn(
        "offset", col("epoch") * col("source_tokens") + preceding_tokens
    )
    return schedule.filter("offset < quota").select(
        "block", "epoch", "offset", "weight", "quota"
    )


def _running_sum(
    column: str, partition_by: list[Column], order_by: list[Column]
) -> Column:
    return F.sum(column).over(
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
