"""Vectorised word tokenisation that ignores case and punctuation, and approximate matching."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowlake.llm.workers import binary_array, bytes_and_offsets

_ENCODING = "utf-32-le"
# No letter or digit lies beyond the first four planes of Unicode.
_CODE_POINTS = 0x40000
# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_IDEOGRAPHS = range(0x2E80, 0xA000)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays.

    Text i spans words ``borders[i]`` to ``borders[i + 1]`` (exclusive). Identical words have equal
    ``keys``. ``starts`` and ``ends`` are code point offsets within each word's source text.
    """

    keys: pa.BinaryArray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def distinct(self) -> tuple[list[str], np.ndarray]:
        """Return the vocabulary of distinct words and each word's index into it."""
        encoded = self.keys.dictionary_encode()
        data, offsets = bytes_and_offsets(encoded.dictionary)
        joined = data.tobytes().decode(_ENCODING)
        vocabulary = [
            joined[start:end] for start, end in pairwise((offsets // 4).tolist())
        ]
        return vocabulary, encoded.indices.to_numpy()

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the source text index for each of the words at ``positions``."""
        return np.searchsorted(self.borders, positions, side="right") - 1


class WordSplitter:
    """Tokenises texts into lowercase runs of letters, marks and digits."""

    def __init__(self) -> None:
        lowercase_points = (
            (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in "LMN"
                else 0
            )
            for character in map(chr, range(_CODE_POINTS))
        )
        self._lowered = np.fromiter(lowercase_points, "<u4")

    def __call__(self, texts: Sequence[str]) -> Words:
        joined = np.frombuffer(" ".join(["", *texts, ""]).encode(_ENCODING), "<u4")
        code_points = self._lowered.take(joined, mode="clip")
        in_word = code_points != 0
        is_joinable = in_word & (
            (code_points < _IDEOGRAPHS.start) | (code_points >= _IDEOGRAPHS.stop)
        )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        word_offsets = np.searchsorted(starts, text_starts)
        keys = binary_array(
            code_points[in_word], np.cumulative_sum(ends - starts, include_initial=True)
        )
        base_offsets = np.repeat(text_starts[:-1], np.diff(word_offsets))
        return Words(keys, word_offsets, starts - base_offsets, ends - base_offsets)


class Passage(NamedTuple):
    """A span ``[start, end)`` of symbols and its edit distance (``edits``) from a pattern."""

    edits: int
    start: int
    end: int


def closest_passage(pattern: np.ndarray, symbols: np.ndarray) -> Passage:
    """Return the first span of ``symbols`` with the minimum edit distance to ``pattern``."""
    # Each DP cell packs edits * edit_cost + start, so the minimum also tracks the span's start.
    edit_cost = len(symbols) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for pattern_symbol in pattern:
        substitution_costs = row[:-1] + (symbols != pattern_symbol) * edit_cost
        row += edit_cost
        np.minimum(row[1:], substitution_costs, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    # Break ties by the last end position, so that a substituted final word stays in the span.
    end = int(np.flatnonzero(row == row.min())[-1])
    return Passage(*divmod(int(row[end]), edit_cost), end)
