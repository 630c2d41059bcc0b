"""Class rebalancing, sampling and holdout splitting for flows.

Every random draw is a deterministic function of the flow key and a seed, so results do not depend
on input order, partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, lit, posexplode, when

from flowlake.functions.hashing import sample_poisson, sample_uniform
from flowlake.functions.labels import is_attack
from flowlake.operators.duplicates import FLOW_KEY

ATTACK_FRACTION = 1.5
SEED = 42
HELD_OUT = "held_out"


def with_oversample_counts(
    flows: DataFrame,
    fraction: float = ATTACK_FRACTION,
    seed: int = SEED,
    name: str = "copies",
) -> DataFrame:
    """Add the number of times each flow appears when attacks are sampled with replacement.

    The count is 1 for a normal flow and a Poisson(``fraction``) draw, possibly 0, for an attack.
    """
    n_copies = when(is_attack(), sample_poisson(fraction, col("_uniform"))).otherwise(1)
    return (
        flows.withColumn("_uniform", sample_uniform(seed, FLOW_KEY))
        .withColumn(name, n_copies)
        .drop("_uniform")
    )


def rebalance(
    flows: DataFrame, fraction: float = ATTACK_FRACTION, seed: int = SEED
) -> DataFrame:
    """Replicate each flow per ``with_oversample_counts``, with a zero-based ``copy_no``."""
    repeats = posexplode(array_repeat(lit(True), col("copies")))
    return (
        with_oversample_counts(flows, fraction, seed)
        .select("*", repeats.alias("copy_no", "_repeat"))
        .drop("copies", "_repeat")
    )


def sample_rebalanced(
    rebalanced: DataFrame, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of ``n_rows`` rebalanced rows, or all rows if there are fewer.

    The rows with the lowest draws are selected. ``rebalanced`` is counted first to filter out draws
    that are clearly too high; otherwise every task would emit ``n_rows`` candidates.
    """
    draw = sample_uniform(seed, FLOW_KEY, "copy_no")
    n_candidates = 2 * n_rows + 100
    return (
        rebalanced.filter(draw * rebalanced.count() < n_candidates)
        .orderBy(draw)
        .limit(n_rows)
    )


def with_hold_out(df: DataFrame) -> DataFrame:
    """Add ``HELD_OUT``, which is true where ``_ingest_ts`` is divisible by 5."""
    return df.withColumn(HELD_OUT, (col("_ingest_ts") % 5).eqNullSafe(0))


def is_held_out() -> Column:
    """Return whether a flow is in the 20% holdout set, used for testing and never for training."""
    return col(HELD_OUT)
