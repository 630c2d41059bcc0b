"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last returns the retained documents with their input schema. See the operators in
``flowlake.llm`` for the handling of nulls, empty and very long texts, ties and duplicate rows.
Empty input produces empty output, and extra columns are not modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.llm import queries
from flowlake.llm.decontamination import drop_contaminated
from flowlake.llm.packing import pack_documents
from flowlake.llm.personal_data import redact_personal_data
from flowlake.llm.quality_rules import clean_documents
from flowlake.llm.simhash import drop_near_duplicates
from flowlake.sources.scratch import ScratchTable
from flowlake.sources.tables import Tables


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop null, short, repetitive or heavily filtered documents."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token stream into sequences, returning one row per segment with its ``ids``."""
    segments = pack_documents(
        docs, queries.load_packing_vocabulary(spark), queries.SEQUENCE_TOKENS
    )
    return queries.describe_pieces(segments, "ids")


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor only reruns that executor's tasks. Each intermediate table is dropped once
    the next one is written.
    """
    docs = queries.read_documents(spark, sf_dir)
    checkpoint = None
    for _, stage in STAGES:
        previous = checkpoint
        checkpoint = ScratchTable(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous:
            previous.drop()
    return docs
