"""Mix sources by temperature sampling, using only built-in SQL functions.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1 keeps the natural distribution
and 0 weights all sources equally. The exponent is found by bisection. A source's token quota is weight times budget.

Each source's documents are hash-partitioned into blocks, and every epoch reads the blocks in a new permutation until
the quota is reached. The cutoff in the last epoch is computed from token counts alone, narrowing from runs of blocks
to a single block and then to a document. Selection is then a simple filter, so no task holds an entire source.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    log2,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
)

from wearwatch.errors import InvalidInputError
from wearwatch.llm.corpus import fits_broadcast
from wearwatch.operators.keyed import join_salted
from wearwatch.runtime import materialize

_HALVINGS_PER_PASS, _PASSES = 6, 5
_BLOCKS_PER_RUN = 4096
_NUM_SALTS = 1024


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `entropy` is the target entropy of the weights, as a fraction of the entropy of uniform weights. The highest
    exponent that meets this target is used, but never one so low that a source is read more than `max_epochs` times.
    With `entropy` set to 1, only `max_epochs` determines the exponent. The budget is `budget_tokens` if set, otherwise
    `budget_share` of all tokens, and is capped to respect `max_epochs`.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget_share: float = 1.0
    budget_tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or self.block_tokens < 1:
            raise InvalidInputError(
                "A mix needs an entropy from 0 to 1, and positive max_epochs and block_tokens."
            )
        if self.budget_share < 0 or (self.budget_tokens or 0) < 0:
            raise InvalidInputError("A budget cannot be negative.")


def word_count() -> Column:
    """Count the whitespace-separated words in `text`. This is the default token count for a row."""
    return regexp_count("text", lit(r"\S+"))


def compute_source_weights(source_sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Add `exponent`, `weight` and `quota` to a materialized table of positive `tokens` counts per source."""
    num_sources, total_tokens = source_sizes.agg(
        count("*"), coalesce(F.sum("tokens"), lit(0))
    ).first()
    requested_tokens = (
        mix.budget_share * total_tokens
        if mix.budget_tokens is None
        else mix.budget_tokens
    )
    budget = float(min(requested_tokens, mix.max_epochs * total_tokens))
    exponent, norm = (
        _bisect_exponent(source_sizes, mix, budget, num_sources)
        if num_sources
        else (1.0, 1.0)
    )
    weight = F.pow("tokens", lit(exponent)) / norm
    return source_sizes.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "quota": floor(weight * budget + 1e-3),
        }
    )


def _bisect_exponent(
    source_sizes: DataFrame, mix: MixConfig, budget: float, num_sources: int
) -> tuple[float, float]:
    """Return the exponent and its normalising constant, the sum of the source sizes raised to that exponent.

    Each pass evaluates all possible midpoints of several bisection steps at once.
    """
    low, high, num_steps, tolerance = 0.0, 1.0, 2**_HALVINGS_PER_PASS, 1e-12
    raw_weight = F.pow("tokens", "exponent")
    entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
        raw_weight
    )
    metrics = (
        F.sum(raw_weight).alias("norm"),
        (entropy >= mix.entropy * math.log(num_sources) - tolerance).alias(
            "even_enough"
        ),
        (
            budget * F.max(raw_weight / col("tokens")) / F.sum(raw_weight)
            > mix.max_epochs + tolerance
        ).alias("too_repetitive"),
    )
    for _ in range(_PASSES):
        exponents = transform(
            sequence(lit(0), lit(num_steps)),
            lambda step: low + step * ((high - low) / num_steps),
        )
        trials = sorted(
            source_sizes.withColumn("exponent", explode(exponents))
            .groupBy("exponent")
            .agg(*metrics)
            .collect()
        )
        lower_bounds = [
            trial for trial in trials if trial.even_enough or trial.too_repetitive
        ]
        lower = lower_bounds[-1] if lower_bounds else trials[0]
        upper = trials[min(trials.index(lower) + 1, num_steps)]
        low, high = lower.exponent, upper.exponent
        if low == high:
            break
    best = upper if lower.too_repetitive else lower
    return best.exponent, best.norm


def mix_sources(
    docs: DataFrame,
    mix: MixConfig = MixConfig(),
    tokens: Column | None = None,
    into: str = "mix",
) -> DataFrame:
    """Resample rows by `source`, emitting each row once per epoch that reads it.

    Adds or overwrites the struct column `into`, which holds the `exponent`, the source's `weight`, the zero-based
    `epoch`, the `block`'s read position in that epoch, and `progress` from 0 to 1. Sorting by `progress` interleaves
    the sources evenly. `tokens` defaults to `word_count`.

    A source never exceeds its quota and falls short by less than one document. Null is treated as its own source. Rows
    without tokens, such as null or empty text, are dropped. Rows with the same id and text are kept or dropped
    together. The result depends on `mix.seed`, but not on the order or partitioning of the input.
    """
    rows = docs.select(
        struct("*").alias("row"),
        xxhash64("source").alias("source_key"),
        xxhash64("doc_id", "text", lit(mix.seed)).alias("draw"),
        (word_count() if tokens is None else tokens).cast("long").alias("tokens"),
    )
    token_counts = materialize(rows.drop("row")).filter(col("tokens") > 0)
    source_sizes = materialize(
        token_counts.groupBy("source_key").agg(F.sum("tokens").alias("tokens"))
    )
    plan = compute_source_weights(source_sizes, mix).select(
        "source_key",
        "exponent",
        "weight",
        F.pow(2, greatest(ceil(log2(col("tokens") / mix.block_tokens)), lit(0)))
        .cast("long")
        .alias("blocks"),
        expr("quota div tokens").alias("last_epoch"),
        (col("quota") % col("tokens")).alias("rest"),
    )
    plan = materialize(
        plan.drop("rest").join(
            _find_epoch_cutoffs(token_counts, plan, mix.seed), "source_key"
        )
    )

    has_tokens = col("row.text").rlike(r"\S") if tokens is None else col("tokens") > 0
    epoch_rows = _join_source_table(rows.filter(has_tokens), plan, ["source_key"])
    epoch_rows = epoch_rows.withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
    read_order = _block_read_order(col("epoch"), mix.seed)
    before_cutoff = array("epoch", read_order, "draw") < array(
        "last_epoch", "end_turn", "end_draw"
    )
    blocks_read = col("last_epoch") * col("blocks") + col("end_turn") + 1
    progress = (col("epoch") * col("blocks") + read_order + 0.5) / blocks_read
    metadata = struct(
        "exponent",
        "weight",
        "epoch",
        read_order.alias("block"),
        progress.alias("progress"),
    )
    return (
        epoch_rows.filter(before_cutoff)
        .select(col("row").withField(into, metadata).alias("row"))
        .select("row.*")
    )


def _block_read_order(epoch: Column, seed: int) -> Column:
    """Return the read position of a row's block within an epoch.

    The block count is a power of two, so any odd stride gives a permutation.
    """
    num_blocks = col("blocks")
    stride, shift = (
        pmod(xxhash64("source_key", epoch, lit(seed), lit(salt)), num_blocks)
        for salt in (0, 1)
    )
    return (pmod("draw", num_blocks) * stride.bitwiseOR(1) + shift) % num_blocks


def _find_epoch_cutoffs(
    token_counts: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Return, per source, the `end_turn` and `end_draw` of the first document in the last epoch to exceed the quota."""
    rows = _join_source_table(token_counts, plan, ["source_key"]).withColumn(
        "turn", _block_read_order(col("last_epoch"), seed)
    )
    rows = rows.withColumn("run", floor(col("turn") / _BLOCKS_PER_RUN))
    for group_keys in (["source_key", "run"], ["source_key", "turn"]):
        rows = _join_source_table(
            rows.drop("rest"),
            materialize(_find_cutoff_group(rows, group_keys)),
            group_keys,
        )
    return (
        _find_cutoff_group(rows, ["source_key", "turn", "draw"])
        .drop("rest")
        .toDF("source_key", "end_turn", "end_draw")
    )


def _find_cutoff_group(rows: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return, per source, the group that exceeds the remaining quota `rest`, with the quota left at its start."""
    totals = rows.groupBy(*group_keys, "rest").agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source_key").orderBy(group_keys[-1])
    ) - col("tokens")
    totals = totals.withColumn("rest", col("rest") - preceding_tokens)
    return totals.filter((col("rest") >= 0) & (col("rest") < col("tokens"))).drop(
        "tokens"
    )


def _join_source_table(
    rows: DataFrame, source_table: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join a table with one row per source, using a broadcast join if it is small enough and a salted join otherwise."""
    if fits_broadcast(source_table):
        return rows.join(broadcast(source_table), join_keys)
    return join_salted(
        rows, source_table, join_keys, pmod(F.hash("draw"), lit(_NUM_SALTS))
    )
