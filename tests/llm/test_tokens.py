"""Test tokenization, packing and the token store against tokenizer output for full texts."""

import json
import zlib
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowlake.llm import queries
from flowlake.llm.addressable_codes import TokenFile, write_file
from flowlake.llm.packing import assemble_sequences, pack_documents
from flowlake.llm.token_store import TokenStore
from flowlake.llm.tokenizing import Encoder
from tests.llm.texts import collect_sorted_by_id, make_corpus, make_prose

TEXT_FRAGMENTS = [
    *" \n\t\xa0　 \x85\x1c",
    " ",
    "a",
    "'s",
    "Σ",
    "é",
    "1",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [".", ",", "b.", ".\n", "\u0301", " ~", "~"]


def reference_token_ids(vocabulary, texts):
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("kind", ["bytes", "words"])
def test_per_word_encoding_matches_full_text_encoding(vocabularies, kind):
    vocabulary = vocabularies[kind]
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text()).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder(pa.array(["cut off", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, vocabulary.end_id]
            for text in texts
        ]

    assert_ids_match()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(vocabularies):
    definition = json.loads(vocabularies["bytes"].definition)
    definition["normalizer"] = {"type": "Prepend", "prepend": "#"}
    vocabulary = replace(vocabularies["bytes"], definition=json.dumps(definition))
    ids, _ = Encoder(vocabulary)(pa.array(["a b c"]))
    assert [ids.tolist()] == reference_token_ids(vocabulary, ["a b c"])


def test_sample_is_packed_without_gaps(spark, sample, sample_texts, vocabularies):
    ids_by_doc = dict(
        zip(
            sample_texts,
            reference_token_ids(vocabularies["bytes"], sample_texts.values()),
        )
    )
    pieces = sorted(
        queries.packed_pieces(spark, sample).collect(), key=lambda piece: piece[5:]
    )
    position = 0
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert 0 < piece.length <= 1024 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == checksum(token_ids[piece.start :][: piece.length])
        position, packed_counts[piece.doc_id] = (
            position + piece.length,
            piece.start + piece.length,
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_sequences_match_document_boundaries_and_only_last_is_padded(
    spark, vocabularies
):
    texts = [None, make_prose(0, 30), "", "a b"]
    vocabulary = vocabularies["bytes"]
    ids = reference_token_ids(vocabulary, texts)
    pieces_df = pack_documents(make_corpus(spark, texts), vocabulary, 8)
    sequences = sorted(assemble_sequences(pieces_df, 8, pad_id=70_000).collect())
    assert sum(row.n_tokens for row in sequences) == sum(map(len, ids))
    assert {row.n_tokens for row in sequences[:-1]} == {8}
    for row in sequences:
        expected_ids = [
            token
            for b in row.boundaries
            for token in ids[b.doc_id][b.start :][: b.length]
        ]
        assert unpack_ids(row.ids) == expected_ids + [70_000] * (8 - row.n_tokens)


@pytest.fixture(scope="module")
def token_file():
    """Return the bytes of a token file with four encoding levels, and the ids it encodes."""
    rng = np.random.default_rng(0)
    ids = rng.permutation(np.r_[np.arange(70_000), rng.zipf(1.3, 300_000) % 70_000])
    sink = pa.BufferOutputStream()
    write_file(
        sink, pa.array([None, 7]), np.array([1, len(ids) - 1]), np.array_split(ids, 3)
    )
    return sink.getvalue(), ids


def test_token_file_supports_arbitrary_range_reads(token_file):
    content, ids = token_file
    file = TokenFile(pa.BufferReader(content))
    assert file.documents()[0].to_pylist() == [None, 7]
    for start, stop in [
        (0, len(ids)),
        (511, 513),
        (512, 1025),
        (3, 3),
        (len(ids) - 1, len(ids)),
    ]:
        assert np.array_equal(file.tokens(start, stop), ids[start:stop])


def test_single_token_lookup_reads_few_bytes_at_any_position(token_file):
    content, ids = token_file
    read_sizes = []

    class CountingReader(pa.BufferReader):
        def read_at(self, n_bytes, offset):
            read_sizes.append(n_bytes)
            return super().read_at(n_bytes, offset)

    file = TokenFile(CountingReader(content))
    for position in range(0, len(ids), 997):
        read_sizes.clear()
        assert (
            file.tokens(position, position + 1) == ids[position]
            and sum(read_sizes) <= 300
        )


def test_truncated_file_is_rejected(token_file):
    with pytest.raises(ValueError, match="bytes"):
        TokenFile(pa.BufferReader(token_file[0][:-1]))


def test_sample_round_trips_through_token_store(
    spark, sample, sample_texts, vocabularies, tmp_path
):
    ids = reference_token_ids(vocabularies["words"], sample_texts.values())
    offsets = accumulate(map(len, ids), initial=0)
    store_dir = tmp_path / "my [tokens]"
    assert collect_sorted_by_id(
        queries.stored_tokens(spark, sample, str(store_dir))
    ) == list(zip(sample_texts, offsets, map(len, ids), map(checksum, ids)))
    flat_ids = [token for token_ids in ids for token in token_ids]
    assert sum(
        file.stat().st_size for file in store_dir.glob("files/*.dac")
    ) < 1.6 * len(flat_ids)

    # Simulate a partial file left behind by a failed task.
    Path(store_dir, "files", "tokens-0000000-00000-lost.dac").write_bytes(b"TOK")
    positions_df = spark.range(-4999, len(flat_ids) + 9999, 4999).toDF("position")
    actual = dict(TokenStore(spark, str(store_dir)).tokens_at(positions_df).collect())
    assert actual == {
        position: flat_ids[position] for position in range(0, len(flat_ids), 4999)
    }
