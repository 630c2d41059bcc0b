"""Global offsets for a token stream stored across multiple partitions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from flowlake.operators.frames import create_small_df

LOCAL_OFFSETS_SCHEMA = "n_tokens long, part int, tokens_before long"


def with_global_offsets(df: DataFrame) -> DataFrame:
    """Convert partition-local offsets (``LOCAL_OFFSETS_SCHEMA``) to a global ``first_token``.

    This is the second pass of a prefix sum. In the first pass, each task stored its partition ID
    as ``part`` and the number of tokens it had written before each row as ``tokens_before``. Only
    one total per partition is collected and broadcast; the input rows are not shuffled.
    """
    totals = sorted(df.groupBy("part").agg(F.sum("n_tokens")).collect())
    offsets = zip(
        (part for part, _ in totals), accumulate((n for _, n in totals), initial=0)
    )
    partition_offsets = create_small_df(
        df.sparkSession, offsets, "part int, part_start long"
    )
    return (
        df.join(broadcast(partition_offsets), "part")
        .withColumn("first_token", col("part_start") + col("tokens_before"))
        .drop("part", "part_start", "tokens_before")
    )
