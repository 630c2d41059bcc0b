"""Cast the raw tables to their documented column types, so consumers need not infer a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from flowlake.datasets import Dataset
from flowlake.operators.frames import add_missing_string_columns
from flowlake.session import run_concurrently
from flowlake.sources.lake import Lake, overwrite

# The space in the name prevents collisions with lake columns.
BAD_COLUMNS = "bad columns"


def write_typed_table(raw: DataFrame, dataset: Dataset, lake: Lake) -> list[DataFrame]:
    """Overwrite the dataset's typed and quarantine tables, and return a DataFrame reading each.

    Null and blank values are valid for any type and become null. Rows with a failed cast are
    quarantined unchanged rather than zero-filled, with the failing columns listed in
    ``BAD_COLUMNS``. No shuffle is required.
    """
    casts = {
        name: cast(col(name)) for name, cast in sorted(dataset.documented_types.items())
    }
    cast_failures = (
        when(value.isNull() & col(name).rlike(r"\S"), name)
        for name, value in casts.items()
    )
    validated = add_missing_string_columns(raw, casts).withColumn(
        BAD_COLUMNS, array_compact(array(*cast_failures))
    )
    is_valid = size(BAD_COLUMNS) == 0
    valid_rows = validated.filter(is_valid).drop(BAD_COLUMNS).withColumns(casts)
    return run_concurrently(
        lake.spark,
        [
            lambda: overwrite(lake / "processed" / dataset.name, valid_rows),
            lambda: overwrite(
                lake / "quarantine" / "types" / dataset.name,
                validated.filter(~is_valid),
            ),
        ],
    )
