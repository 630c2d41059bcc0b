"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flowlake.llm.workers import binary_array, bytes_and_offsets
from flowlake.sources.location import Location

TOKEN_ID_DTYPE = np.dtype("<u4")

# About 100 MB per worker.
_WORD_CACHE_SIZE = 690_000
_MAX_WORD_LENGTH = 40
_WORDS_PER_CALL = 64
_SEPARATOR = " ~"
_IS_PERIOD_OR_COMMA = np.isin(np.arange(256), list(b".,"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = (
    "It's a  probe ,\n of 12 'small' Wörter\t <and>   spaces...\nTwo,lines.\n\nEnd. "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id."""

    definition: str
    end_id: int


def load_vocabulary(spark: SparkSession, path: str, end_id: int) -> Vocabulary:
    """Load a vocabulary from a local path or URI. Only the driver needs access to the file."""
    uri = path if "://" in path else f"file:{os.path.abspath(path)}"
    return Vocabulary(Location(spark, uri).read_text(), end_id)


class Encoder:
    """A caching encoder that matches full-text tokenization without added special tokens.

    Most tokenizers never merge across the space before a word, the period or comma after it, or a
    single newline. For these, each distinct word is encoded once and cached, which is several times
    faster. Tokenizers that fail this check on a probe text fall back to full-text encoding.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._known: dict[bytes, bytes] = {}
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Do not split before a byte that may start UTF-8 whitespace or a special token.
        unsafe_bytes = [
            *range(0x21),
            0xC2,
            0xE1,
            0xE2,
            0xE3,
            *(token.encode()[0] for token in special_tokens),
        ]
        self._starts_word = ~np.isin(np.arange(256), unsafe_bytes)
        (self._separator,) = self._encode([_SEPARATOR])
        probe = pa.array([" ".join([*special_tokens, _PROBE_TEXT])])
        self._takes_words = np.array_equal(
            self._by_words(probe)[0], self._whole(probe)[0]
        )

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and text offsets, with ``end_id`` after each text."""
        ids, offsets = (
            self._by_words(texts) if self._takes_words else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        return _ids_and_offsets(pa.array(self._encode(texts.to_pylist()), pa.binary()))

    def _by_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = bytes_and_offsets(texts)
        split_offsets = self._cuts(data, text_offsets)
        words = binary_array(data, split_offsets).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = _ids_and_offsets(
            pa.array(encoded, pa.binary()).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
        before = data[candidates - 1]
        current = data[candidates]
        after = data[candidates + 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        word_follows = self._starts_word[after]
        is_boundary[candidates] = (
            current == ord(" ")
        ) & word_follows | _IS_PERIOD_OR_COMMA[current] & _IS_LETTER[before]
        is_boundary[
            candidates[
                (current == ord("\n")) & _IS_PERIOD_OR_COMMA[before] & word_follows
            ]
            + 1
        ] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(cache_misses) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since common words tend to be cached first.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE * 2 // 3))
        space_prefixed = [i for i in cache_misses if words[i].startswith(b" ")]
        unprefixed = [i for i in cache_misses if not words[i].startswith(b" ")]
        for indices, encode in (
            (space_prefixed, self._encode_together),
            (unprefixed, self._encode),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch = indices[start : start + _WORDS_PER_CALL]
                for i, ids in zip(batch, encode([words[i].decode() for i in batch])):
                    encoded[i] = ids
        self._known.update(
            (words[i], encoded[i])
            for i in cache_misses
            if len(words[i]) <= _MAX_WORD_LENGTH
        )
        return encoded

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode space-prefixed words as one text, which is cheaper than encoding each separately."""
        (joined,) = self._encode([_SEPARATOR.join(words)])
        encoded = joined.split(self._separator) if self._separator else []
        is_unambiguous = len(encoded) == len(words) and not any(
            len(ids) % 4 for ids in encoded
        )
        return encoded if is_unambiguous else self._encode(words)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


def _ids_and_offsets(encoded: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = bytes_and_offsets(encoded)
    return (
        data.view(TOKEN_ID_DTYPE),
        byte_offsets.astype(np.int64) // TOKEN_ID_DTYPE.itemsize,
    )
