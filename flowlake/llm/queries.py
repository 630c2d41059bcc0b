"""Named queries that run the corpus operators on ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    inline,
    sha2,
    size,
    transform,
)

from flowlake.llm.decontamination import find_leaks
from flowlake.llm.examples import is_held_out
from flowlake.llm.identifiers import PII_KINDS
from flowlake.llm.licenses import scan_licenses
from flowlake.llm.packing import assemble_sequences, pack_documents
from flowlake.llm.personal_data import find_personal_data
from flowlake.llm.quality_classifier import CompressionClassifier
from flowlake.llm.quality_rules import evaluate_documents
from flowlake.llm.secret_scan import SecretFilter, scan_secrets
from flowlake.llm.simhash import simhash_groups
from flowlake.llm.token_store import TokenStore
from flowlake.llm.tokenizing import Vocabulary, load_vocabulary
from flowlake.llm.toxicity import ToxicityModel
from flowlake.operators.frames import repartition_small_scan
from flowlake.sources.scratch import work_folder
from flowlake.sources.tables import Tables

SEQUENCE_TOKENS = 1024
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it has few input splits."""
    return repartition_small_scan(Tables(spark, folder).read("documents"))


def load_packing_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return _vocabulary(spark, tokenizer_dir, "byte_bpe_50k.json", end_id=0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses and return them with the matching passages."""
    return scan_licenses(read_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn toxic terms from an 80% training split of the labels, and score every document."""
    docs = read_documents(spark, folder)
    scored = ToxicityModel.fit(
        docs, _read_training_labels(spark, folder, "toxic")
    ).score(docs)
    return scored.select(
        *_prediction_columns(0.5),
        size("hits").alias("n_hits"),
        size(F.filter("hits", lambda hit: hit["edits"] > 0)).alias("n_misspelled"),
        size(F.filter("hits", lambda hit: hit["quoted"])).alias("n_quoted"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into full sequences, and return each piece with a token id checksum."""
    docs = read_documents(spark, folder)
    vocabulary = load_packing_vocabulary(spark, tokenizer_dir)
    return describe_pieces(pack_documents(docs, vocabulary, SEQUENCE_TOKENS))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents, and return each sequence's padded token ids and document boundaries."""
    vocabulary = load_packing_vocabulary(spark, tokenizer_dir)
    pieces = pack_documents(read_documents(spark, folder), vocabulary, SEQUENCE_TOKENS)
    return assemble_sequences(pieces, SEQUENCE_TOKENS, pad_id=vocabulary.end_id)


def describe_pieces(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's boundaries, token id checksum and any ``extra_columns``."""
    position_columns = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", _checksum(), *position_columns, *extra_columns
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    groups = simhash_groups(
        read_documents(spark, folder), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document passes the quality rules, with the underlying metrics."""
    return evaluate_documents(Tables(spark, folder).read("documents")).drop(
        "clean_text"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, and count those matching known formats."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(format_matches, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    format_matches = F.filter("spans", lambda span: span["by_format"])
    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(serialize_spans(format_matches), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size(format_matches)).cast("long").alias("n_discovered"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the exact and fuzzy benchmark matches in each document, with their positions."""
    leaks = find_leaks(
        read_documents(spark, folder), Tables(spark, folder).read("benchmark")
    )
    return leaks.select("doc_id", inline("leaks"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Train on ``reviewed_findings`` and classify candidate secrets, with ``source`` as the path."""
    tables = Tables(spark, folder)
    secret_filter = SecretFilter.fit(tables.read("reviewed_findings"))
    return scan_secrets(tables.read("documents"), secret_filter, col("source"))


def stored_tokens(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as directly addressable codes, then read back and summarize each document."""
    store = TokenStore(spark, out or work_folder(spark, "tokens"))
    vocabulary = _vocabulary(spark, tokenizer_dir, "word_bpe_49k.json", end_id=2)
    store.write(Tables(spark, folder).read("documents"), vocabulary)
    return store.documents().select("doc_id", "start", "n_tokens", _checksum())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train high/low-quality compression dictionaries on 80% of labels, and score all documents."""
    docs = read_documents(spark, folder)
    classifier = CompressionClassifier.fit(
        docs, _read_training_labels(spark, folder, "quality")
    )
    return classifier.score(docs).select(*_prediction_columns(0.3), "margin")


def _vocabulary(
    spark: SparkSession, folder: str | None, file_name: str, end_id: int
) -> Vocabulary:
    return load_vocabulary(
        spark, f"{folder or os.environ['TOKENIZER_DIR']}/{file_name}", end_id
    )


def _checksum() -> Column:
    return crc32("ids").alias("ids_crc32")


def _read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    labels = (
        Tables(spark, folder)
        .read("labels")
        .select("doc_id", col(column).alias("label"))
    )
    return labels.filter(~is_held_out(col("doc_id")))


def _prediction_columns(threshold: float) -> list[Column]:
    doc_id, score = col("doc_id"), col("score")
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [doc_id, is_held_out(doc_id).alias("held_out"), score, predicted]
