"""Detect benchmark contamination in documents, including matches with word-level edits.

Item-sized windows of each text are embedded and hashed by ``cgk``. A window that shares a key with
an item is a candidate match, which is then verified by exact edit distance. The benchmark is
broadcast in blocks of bounded size, so windows are never shuffled and duplicates cause no skew.
Items that word windows cannot reliably find are matched at the character level.
"""

from __future__ import annotations

import logging
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from flowlake.functions.hashing import fingerprint
from flowlake.llm.cgk import CgkHasher
from flowlake.llm.expressions import DOC, unwrap, wrap
from flowlake.llm.words import Passage, Words, WordSplitter, closest_passage
from flowlake.llm.workers import bytes_and_offsets, runs, make_text_udf
from flowlake.operators.frames import broadcast_or_salted_join, union_by_name
from flowlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, edits: int, item_words: int, start: int, end: int>>"
)
# Each item is hashed at the largest window size it fills. Long items are split into equal parts.
_WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 30, 38, 48, 60)
_MAX_PART_LENGTH = 74
_BLOCK_SHARES = 2**16
# Candidate positions are bucketed into cells of this many words, so nearby windows share an entry.
_CELL_WORDS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Thai, Lao, Myanmar, Khmer, the Tai scripts, Balinese, Yi and Javanese put no spaces between words.
_UNSPACED_SCRIPT = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f"
    r"\ua000-\ua48f\ua980-\ua9ff\uaa60-\uaadf]"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for benchmark leak detection.

    An item has leaked if a passage differs from it in at most ``max_edit_share`` of its words,
    ignoring case and punctuation. Exact matches are always found, and matches at the edit limit
    are found with probability ``recall``. Items shorter than ``min_words`` words must match
    exactly. If they also have fewer than ``min_letters`` letters and digits, they are too short to
    indicate a leak and are skipped; a warning reports how many. About ``block_bytes`` of the
    benchmark are collected and broadcast per scan.
    """

    max_edit_share: float = 0.2
    recall: float = 0.95
    min_words: int = 4
    block_bytes: int = 4 * 2**20
    min_letters: int = 12

    def __post_init__(self) -> None:
        min_length = min(self.min_words, self.min_letters)
        if not (
            0 <= self.max_edit_share < 0.5 and 0 < self.recall < 1 and min_length > 0
        ):
            raise ValueError(f"no search is possible with {self}")

    def max_edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``n_words`` words."""
        return math.floor(self.max_edit_share * n_words + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``leaks`` from ``benchmark`` (``item_id``, ``text``).

    A leak holds the item's id, its word count, the minimum ``edits`` over all passages, and the
    start and end offsets of the first such passage, in code points. Null and empty texts have no
    leaks, and null and empty items never match. Duplicate documents and null ids are searched as
    usual, duplicate items count once, and other columns are ignored.
    """
    scanned = _with_leaks(docs.select("doc_id", "text"), benchmark, config)
    return scanned.select(
        f"{DOC}.doc_id", sort_array(array_distinct("leaks")).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    return unwrap(_with_leaks(docs, benchmark, config).filter(F.size("leaks") == 0))


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Wrap the documents and add a ``leaks`` column, scanning once per benchmark block.

    Earlier scans materialize only their matches, keyed by text fingerprint, and the final scan
    joins them back. This keeps one block in memory at a time and avoids copying the corpus.
    """
    skipped_counts: list[int] = []

    def build_leaks_column(block: DataFrame) -> Column:
        items = sorted(map(tuple, block.collect()), key=lambda item: item[1])
        index = _BenchmarkIndex(items, config)
        skipped_counts.append(index.n_left_out)
        if len(skipped_counts) == len(blocks) and any(skipped_counts):
            logger.warning(
                "benchmark items too short to be searched: %d", sum(skipped_counts)
            )
        scan_udf = make_text_udf(docs.sparkSession, _LEAKS_SCHEMA, _LeakScanner, index)
        return scan_udf(f"{DOC}.text")

    blocks = _blocks(benchmark, config.block_bytes)
    if not blocks:
        return wrap(docs, array().cast(_LEAKS_SCHEMA).alias("leaks"))
    *earlier_blocks, last_block = blocks
    if not earlier_blocks:
        return wrap(docs).withColumn("leaks", build_leaks_column(last_block))
    keyed = wrap(docs, fingerprint(["text"]).alias("text_key"))
    matches = union_by_name(
        materialize(
            keyed.select(
                "text_key", explode(build_leaks_column(block)).alias("leak")
            ).distinct()
        )
        for block in earlier_blocks
    )
    leaks_by_text = materialize(
        matches.groupBy("text_key").agg(collect_list("leak").alias("leaks"))
    )
    joined = broadcast_or_salted_join(keyed, leaks_by_text, "text_key", f"{DOC}.doc_id")
    leaks = concat(coalesce("leaks", array()), build_leaks_column(last_block))
    return joined.select(DOC, leaks.alias("leaks"))


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash the distinct items into buckets and group those into blocks of about ``block_bytes``."""
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter("text IS NOT NULL")
        .distinct()
        .withColumn("share", pmod(xxhash64("item_id", "text"), lit(_BLOCK_SHARES)))
    )
    buckets = sorted(items.groupBy("share").agg(F.sum(octet_length("text"))).collect())
    return [
        items.filter(
            col("share").between(buckets[start][0], buckets[stop - 1][0])
        ).drop("share")
        for start, stop in runs(
            np.array([size for _, size in buckets], np.int64), block_bytes
        )
    ]


class _KeyFilter:
    """Fast membership filter for well-mixed 64-bit keys. May return false positives."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = min(len(keys).bit_length() + 6, 26)
        self._shift = np.uint64(64 - bits)
        self._taken = np.zeros(2**bits, bool)
        self._taken[keys >> self._shift] = True

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return self._taken[(keys >> self._shift).view(np.int64)]


class _WindowHashTable:
    """LSH table for the items, or item parts, hashed at one window size."""

    def __init__(
        self, size: int, parts: list[tuple[int, np.ndarray]], config: LeakSearchConfig
    ) -> None:
        self.edits = config.max_edits(max(len(symbols) for _, symbols in parts))
        self.hasher = CgkHasher.for_recall(size, self.edits, config.recall)
        keys = self.hasher.keys(np.stack([symbols[:size] for _, symbols in parts]))
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._items = np.array([item_idx for item_idx, _ in parts], np.int32)[
            order // keys.shape[1]
        ]
        self._filter = _KeyFilter(self._keys)

    def candidates(
        self, windows: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start and item index for each key shared by a window and an item."""
        keys = self.hasher.keys(windows)
        rows, columns = np.nonzero(self._filter.passes(keys))
        high = self._keys.searchsorted(keys[rows, columns], "right")
        counts = high - self._keys.searchsorted(keys[rows, columns], "left")
        entries = np.repeat(high - np.cumsum(counts), counts) + np.arange(counts.sum())
        return np.repeat(starts[rows], counts), self._items[entries]


class _ExactMatchTable:
    """Character-level exact-match index, keyed by the first ``size`` characters of each item."""

    def __init__(self, size: int, items: dict[int, np.ndarray]) -> None:
        self._size = size
        self._numbers = defaultdict(list)
        self._lengths = defaultdict(set)
        prefixes = np.array([chars[:size] for chars in items.values()], np.uint32)
        keys = _char_ngram_keys(prefixes.ravel(), size)[::size]
        for key, (item_idx, chars) in zip(keys.tolist(), items.items()):
            self._numbers[chars.tobytes()].append(item_idx)
            self._lengths[key].add(len(chars))
        self._filter = _KeyFilter(keys)

    def copies(self, words: Words) -> dict[tuple[int, int], tuple[int, int]]:
        """Return the span of the first exact match for each (text, item) pair, in code points.

        A match may start or end mid-word only in a script written without spaces.
        """
        if not self._numbers:
            return {}
        chars, offsets = _flatten_code_points(words)
        keys = _char_ngram_keys(chars, self._size)
        matches = {}
        candidate_starts = np.flatnonzero(self._filter.passes(keys))
        for start, key in zip(
            candidate_starts.tolist(), keys[candidate_starts].tolist()
        ):
            for length in self._lengths.get(key, ()):
                end = start + length
                item_indices = self._numbers.get(chars[start:end].tobytes())
                if not item_indices or end > len(chars):
                    continue
                first, last = offsets.searchsorted([start, end - 1], "right") - 1
                text_idx, last_text_idx = words.text_of(
                    np.array([first, last])
                ).tolist()
                n_before, n_after = start - offsets[first], offsets[last + 1] - end
                mid_word_chars = (
                    chars[i] for i, n in ((start, n_before), (end - 1, n_after)) if n
                )
                if text_idx == last_text_idx and all(map(_is_unspaced, mid_word_chars)):
                    span = words.starts[first] + n_before, words.ends[last] - n_after
                    for item_idx in item_indices:
                        matches.setdefault((text_idx, item_idx), span)
        return matches


class _BenchmarkIndex:
    """One block of benchmark items encoded as symbols, with an LSH table per window size."""

    def __init__(
        self, items: Sequence[tuple[int, str]], config: LeakSearchConfig
    ) -> None:
        self.split, self.search = WordSplitter(), config
        self.item_ids = [item_id for item_id, _ in items]
        words = self.split([text for _, text in items])
        self._vocabulary = words.keys.unique()
        # CGK walks need pseudorandom symbols. The last one represents out-of-vocabulary words.
        symbols = np.random.default_rng(0).choice(
            2**32, len(self._vocabulary) + 1, replace=False
        )
        self._symbols = symbols.astype(np.uint32)
        self.items = np.split(self.symbols(words), words.borders[1:-1])
        self.word_pairs = _KeyFilter(_bigram_keys(self.symbols(words)))
        by_size = defaultdict(list)
        exact_items = {}
        self.n_left_out = 0
        chars, offsets = _flatten_code_points(words)
        chars_by_item = np.split(chars, offsets[words.borders[1:-1]])
        for item_idx, (item, item_chars) in enumerate(zip(self.items, chars_by_item)):
            below_min_words = len(item) < config.min_words
            if len(item_chars) < config.min_letters:
                self.n_left_out += below_min_words
            # In unspaced scripts, a match's first and last words merge with the surrounding text.
            elif below_min_words or any(map(_is_unspaced, item_chars[[0, -1]])):
                exact_items[item_idx] = item_chars
            if not below_min_words:
                # If the whole item is within the edit threshold, so is at least one of its parts.
                for part in np.array_split(
                    item, math.ceil(len(item) / _MAX_PART_LENGTH)
                ):
                    by_size[max(s for s in _WINDOW_SIZES if s <= len(part))].append(
                        (item_idx, part)
                    )
        self.tables = [
            _WindowHashTable(size, parts, config) for size, parts in by_size.items()
        ]
        self.verbatim = _ExactMatchTable(config.min_letters, exact_items)

    def symbols(self, words: Words) -> np.ndarray:
        return self._symbols[
            pc.index_in(words.keys, self._vocabulary).fill_null(-1).to_numpy()
        ]


@dataclass(frozen=True)
class _LeakScanner:
    index: _BenchmarkIndex

    def __call__(self, texts: pa.StringArray) -> list[list[tuple]]:
        words = self.index.split(texts.to_pylist())
        symbols = self.index.symbols(words)
        leaks = [[] for _ in range(len(texts))]
        exact_matches = self.index.verbatim.copies(words)
        for (text_idx, item_idx), span in exact_matches.items():
            n_words = len(self.index.items[item_idx])
            leaks[text_idx].append((self.index.item_ids[item_idx], 0, n_words, *span))
        for (text_idx, item_idx), cells in self._candidates(words, symbols).items():
            if (text_idx, item_idx) in exact_matches:
                continue
            item = self.index.items[item_idx]
            max_edits = self.index.search.max_edits(len(item))
            ranges = _candidate_ranges(
                cells, len(item) + max_edits, *words.borders[text_idx : text_idx + 2]
            )
            edits, start, end = _find_closest_in_ranges(item, symbols, ranges)
            if edits <= max_edits:
                span = words.starts[start], words.ends[end - 1]
                leaks[text_idx].append(
                    (self.index.item_ids[item_idx], edits, len(item), *span)
                )
        return leaks

    def _candidates(
        self, words: Words, symbols: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the cells where a window shares an LSH key with the item.

        An edit changes at most two bigrams, so windows with too few benchmark bigrams can be
        pruned without losing recall.
        """
        is_known = np.zeros(len(symbols) + max(_WINDOW_SIZES), bool)
        is_known[: len(symbols[1:])] = self.index.word_pairs.passes(
            _bigram_keys(symbols)
        )
        prefix_sums = np.cumulative_sum(is_known, dtype=np.int32, include_initial=True)
        candidate_cells = defaultdict(set)
        for table in self.index.tables:
            size = table.hasher.size
            batch_size = 8 * table.hasher.windows_at_once
            n_known = (
                prefix_sums[size - 1 :][: len(symbols)] - prefix_sums[: len(symbols)]
            )
            candidate_starts = np.flatnonzero(n_known >= size - 1 - 2 * table.edits)
            for i in range(0, len(candidate_starts), batch_size):
                windows = _extract_windows(
                    words, symbols, candidate_starts[i : i + batch_size], size
                )
                starts, item_indices = table.candidates(*windows)
                hits = words.text_of(starts), item_indices, starts // _CELL_WORDS
                for text_idx, item_idx, cell in set(
                    zip(*(column.tolist() for column in hits))
                ):
                    candidate_cells[text_idx, item_idx].add(cell)
        return candidate_cells


def _candidate_ranges(
    cells: set[int], margin: int, first: int, stop: int
) -> list[tuple[int, int]]:
    """Pad ``cells`` by ``margin`` words, clip to ``[first, stop)`` and merge overlapping ranges."""
    ranges = []
    for cell in sorted(cells):
        start = max(cell * _CELL_WORDS - margin, first)
        if ranges and start <= ranges[-1][1]:
            start, _ = ranges.pop()
        ranges.append((start, min((cell + 1) * _CELL_WORDS + margin, stop)))
    return ranges


def _find_closest_in_ranges(
    item: np.ndarray, symbols: np.ndarray, ranges: Iterable[tuple[int, int]]
) -> Passage:
    """Find the closest passage within ``ranges``, to avoid rescanning a long text for each item."""
    passages = (
        (offset, closest_passage(item, symbols[offset:stop])) for offset, stop in ranges
    )
    return min(
        Passage(edits, offset + start, offset + end)
        for offset, (edits, start, end) in passages
    )


def _extract_windows(
    words: Words, symbols: np.ndarray, starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows and their ``starts``, dropping consecutive duplicates within a text."""
    text_idx = words.text_of(starts)
    last_words = words.borders[text_idx + 1, None] - 1
    windows = symbols[np.minimum(starts[:, None] + np.arange(size), last_words)]
    is_new = np.append(
        True,
        (text_idx[1:] != text_idx[:-1]) | (windows[1:] != windows[:-1]).any(axis=1),
    )
    return windows[is_new], starts[is_new]


def _flatten_code_points(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``words`` and the word boundary offsets."""
    content, offsets = bytes_and_offsets(words.keys)
    return content.view("<u4"), offsets.astype(np.int64) // 4


def _is_unspaced(letter: int) -> bool:
    return bool(_UNSPACED_SCRIPT.match(chr(letter)))


def _char_ngram_keys(chars: np.ndarray, size: int) -> np.ndarray:
    """Hash each character n-gram of length ``size``."""
    keys = np.zeros(max(len(chars) - size + 1, 0), np.uint64)
    for offset in range(size):
        keys += chars[offset : offset + len(keys)]
        keys *= _HASH_MULTIPLIER
    return keys


def _bigram_keys(symbols: np.ndarray) -> np.ndarray:
    return (symbols[:-1].astype(np.uint64) << 32 | symbols[1:]) * _HASH_MULTIPLIER
