"""Score text quality by comparing compression with dictionaries trained on good and bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from flowlake.llm.examples import Calibration, sample_labelled_examples, sample_at_most
from flowlake.llm.expressions import let
from flowlake.llm.workers import make_text_udf

# Compress texts in blocks, since a dictionary only helps at the start of a long input.
_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 3
# Smoothing term: at this size, a text's content and the short-text prior have equal weight.
_SHORT_BYTES = 256
_NEUTRAL_CALIBRATION = Calibration(0.0, (0.0, 0.0))


@dataclass(frozen=True)
class CompressionClassifier:
    """A calibrated quality classifier using zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes
    calibration: Calibration = _NEUTRAL_CALIBRATION

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_blocks: int = 2_000,
        dictionary_bytes: int = 2**16,
    ) -> CompressionClassifier:
        """Train on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``label``: 1 is good).

        Each dictionary is trained on up to ``max_blocks`` blocks from one half of the examples. The
        other half is held out for calibration, since a dictionary overfits its training texts.
        If the holdout set does not contain both classes, every score is 0.5.
        """
        examples = sample_labelled_examples(docs, labels, max_examples)
        is_train = xxhash64("doc_id") % 2 == 0
        class_dfs = (
            examples.filter(is_train & (col("label") == label)) for label in (1, 0)
        )
        model = cls(
            *(_train_dictionary(df, max_blocks, dictionary_bytes) for df in class_dfs)
        )
        holdout_features = model._measure(examples.filter(~is_train), "label")
        return replace(
            model,
            calibration=_NEUTRAL_CALIBRATION.refitted(holdout_features, _raw_scores()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the quality ``score`` and the raw ``margin`` for each row.

        The score is the probability that the text is good. The margin is the bytes saved by the
        good dictionary over the bad one, as a fraction of the smoothed text size. Null and empty
        texts have margin 0 and score like very short texts. Long texts are not truncated.
        Duplicate rows and null IDs are scored normally; other columns are ignored.
        """
        score = self.calibration.probability(_raw_scores())
        return self._measure(docs, "doc_id").select(
            "doc_id", score.alias("score"), "margin"
        )

    def _measure(self, docs: DataFrame, passthrough_col: str) -> DataFrame:
        bytes_saved_udf = make_text_udf(
            docs.sparkSession, "long", _CompressionScorer, self.good, self.bad
        )
        smoothed_size = zeroifnull(octet_length("text")) + _SHORT_BYTES
        margin = bytes_saved_udf("text") / smoothed_size
        shortness = _SHORT_BYTES / smoothed_size
        return docs.select(
            passthrough_col, margin.alias("margin"), shortness.alias("shortness")
        )


def _raw_scores() -> list[Column]:
    return [col("margin"), col("shortness")]


def _train_dictionary(
    examples: DataFrame, max_blocks: int, dictionary_bytes: int
) -> bytes:
    def split_blocks(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(_BLOCK_BYTES))
        return transform(starts, lambda start: substring(content, start, _BLOCK_BYTES))

    blocks = examples.select(
        explode(let(col("text").cast("binary"), split_blocks)).alias("block")
    )
    sampled_blocks = sample_at_most(blocks, max_blocks, "block").select(
        xxhash64("block"), "block"
    )
    samples = [bytes(block) for _, block in sorted(sampled_blocks.collect())]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the samples as a raw dictionary.
        return b"".join(samples)[:dictionary_bytes]


class _CompressionScorer:
    def __init__(self, good_dictionary: bytes, bad_dictionary: bytes) -> None:
        self._good, self._bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (good_dictionary, bad_dictionary)
        )

    def __call__(self, texts: pa.StringArray) -> list[int]:
        return [
            sum(
                len(self._bad(block)) - len(self._good(block))
                for block in _split_equal_blocks(content)
            )
            for content in texts.cast(pa.binary()).to_pylist()
        ]


def _split_equal_blocks(content: bytes) -> Iterator[bytes]:
    n_blocks = -(-len(content) // _BLOCK_BYTES)
    for i in range(n_blocks):
        yield content[i * len(content) // n_blocks : (i + 1) * len(content) // n_blocks]
