"""Tests for the compression-based classifier: accuracy, calibration and data leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from flowlake.llm import queries
from flowlake.llm.examples import Calibration, sample_at_most
from flowlake.operators.frames import create_small_df
from tests.llm.texts import collect_sorted_by_id


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scores_df = queries.quality_scores(spark, input_dir)
    rows = scores_df.join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out]
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )
    assert abs(np.mean([row.score - row.quality for row in held_out])) < 0.02


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, sample, sample_labels, tmp_path, query
):
    flipped_labels = [
        row
        | {name: 1 - row[name] for name in ("quality", "toxic") if is_held_out(doc_id)}
        for doc_id, row in sample_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    text_only_docs = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_docs[::-1], tmp_path / "documents.parquet")
    original, modified = (
        collect_sorted_by_id(query(spark, path)) for path in (sample, str(tmp_path))
    )
    assert [row.score for row in modified] == pytest.approx(
        [row.score for row in original]
    )


def test_calibration_recovers_known_logistic_coefficients(spark):
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=20_000) / 100
    labels = rng.random(len(raw_scores)) < 1 / (1 + np.exp(1 - 300 * raw_scores))
    examples = create_small_df(
        spark, zip(labels.astype(int), raw_scores), "label int, raw double"
    )
    fitted = Calibration(0.0, (0.0,)).refitted(examples, [col("raw")])
    assert (fitted.intercept, *fitted.weights) == pytest.approx((-1, 300), rel=0.1)


def test_sampling_respects_limit_and_is_independent_of_partitioning(spark):
    first, second = (
        sample_at_most(spark.range(0, 9000, 1, n), 500, "id") for n in (1, 7)
    )
    assert first.count() == 500 and sorted(first.collect()) == sorted(second.collect())
