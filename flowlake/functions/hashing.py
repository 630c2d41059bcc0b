"""Row fingerprints and deterministic sampling based on row content rather than row order."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

from flowlake.functions.names import quoted

_MANTISSA_BITS = 53


def fingerprint(columns: Iterable[str], **overrides: str) -> Column:
    """Return a 16-byte row hash of the given string and integer columns.

    Shuffling the hash instead of roughly 80 columns makes full-row comparisons cheap. It is
    SHA-256 truncated to 128 bits, so the collision probability for 10**12 rows is below 10**-14.
    Nulls match each other but not empty strings, and the order of ``columns`` doesn't matter.
    ``overrides`` maps column names to SQL expressions to hash in their place.
    """
    exprs = (overrides.get(name) or quoted(name) for name in sorted(columns))
    # Bytes FF and FE never occur in UTF-8, so no value collides with the separator or null marker.
    values = [f"coalesce(string({expr}), string(X'FE'))" for expr in exprs]
    concat_args = ", ".join(["string(X'FF')", *values])
    return F.expr(f"unhex(left(sha2(concat_ws({concat_args}), 256), 32))")


def sample_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Hash ``seed`` and ``key_columns`` to a uniform value in [0, 1), stable on task retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_columns), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def sample_poisson(mean: float, uniform: Column) -> Column:
    """Convert ``uniform`` to a Poisson count using inverse transform sampling."""
    if mean < 0:
        raise ValueError(f"a Poisson mean cannot be negative: {mean}")
    if mean == 0:
        return lit(0)
    cdf = math.exp(-mean)
    sample = when(uniform < cdf, 0)
    # The probability of larger counts is below the resolution of the uniform sample.
    max_count = math.ceil(mean + 9 * math.sqrt(mean) + 9)
    for count in range(1, max_count):
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        sample = sample.when(uniform < cdf, count)
    return sample.otherwise(max_count)
