"""Line-level quality filtering: remove failing lines, then reject documents that lost too much text.

Everything is a built-in expression on one row, so the job is a single scan without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from flowlake.llm.expressions import WORD, let, unwrap, split_words, wrap

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases typical of web page boilerplate, such as footers and cookie banners.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!?=~^]"
_MENU_SEPARATOR = r"[|>›•·]"
_SENTENCE_END = r"[。！？]|[.!?:…؟।][\"'”’»)\]]*(?:\s|$)"
_ALL_CAPS = r"^(?:[^\p{Ll}\p{Lo}\p{Lu}]*+\p{Lu}){20}[^\p{Ll}\p{Lo}]*+$"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    A line is *navigation* if it is one of ``navigation_labels``, or if separators such as ``|``
    split it into cells of at most ``max_menu_cell`` characters on average. It is *boilerplate* if
    it has at most ``max_boilerplate_line`` characters and contains one of ``boilerplate_phrases``,
    or if it duplicates an earlier line. It fails the *punctuation* rule if no sentence ends in its
    second half, if it is all uppercase, or if it has more than two symbols and their ratio to its
    length exceeds ``max_noise``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_noise: float = 0.1
    max_menu_cell: int = 24
    max_boilerplate_line: int = 200
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, raw text metrics, pass/fail flags and ``clean_text``.

    ``base_failed`` flags a text with too few words, or with too many words (``n_repeat_words``) in
    repeated trigrams. ``kept`` flags any other text that loses at most ``max_lost_share`` of its
    characters when failing lines are removed. Values equal to a threshold pass. Null and empty
    texts have no words and are not kept. Blank lines are preserved and fail no rule. Duplicate
    rows, null ids and very long texts get no special handling, and other columns are ignored.
    """
    return docs.select("doc_id", _quality_report(col("text"), rules))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns and the cleaned text."""
    evaluated = wrap(docs, _quality_report(col("text"), rules))
    return unwrap(evaluated.filter("kept"), col("clean_text"))


def _quality_report(text: Column, rules: QualityRules) -> Column:
    """Build the report columns with a generator, so predicate pushdown cannot evaluate them twice."""
    text = coalesce(text, lit(""))

    def build_report(stats: Column) -> Column:
        word_stats = stats["words"]
        line_stats = stats["lines"]
        n_words = word_stats["n_words"]
        n_repeats = word_stats["n_repeat_words"]
        is_repetitive = 100 * n_repeats > rules.max_repeat_percent * n_words
        base_failed = (n_words < rules.min_words) | is_repetitive
        n_removed_chars = F.length(text) - F.length(line_stats["clean_text"])
        lost_share = n_removed_chars / greatest(F.length(text), lit(1))
        return struct(
            n_words.alias("n_words"),
            word_stats["word_chars"].alias("word_chars"),
            regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
            line_stats["n_dup_lines"].alias("n_dup_lines"),
            n_repeats.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
            *(line_stats[rule].alias(f"n_{rule}_lines") for rule in LINE_RULES),
            lost_share.alias("lost_share"),
            line_stats["clean_text"].alias("clean_text"),
        )

    stats = struct(
        let(split_words(text), _word_stats).alias("words"),
        let(_classify_lines(split(text, "\n"), rules), _remove_failed_lines).alias(
            "lines"
        ),
    )
    return inline(array(let(stats, build_report)))


def _classify_lines(lines: Column, rules: QualityRules) -> Column:
    """Tag each line with its ``kind``: blank, the first rule it fails, or prose."""
    label_pattern = (
        rf"(?iuU)^\W*+(?:{_alternation_pattern(rules.navigation_labels)})\W*$"
    )
    phrase_pattern = rf"(?iu)\b(?:{_alternation_pattern(rules.boilerplate_phrases)})\b"

    def classify_line(line: Column) -> Column:
        length = F.length(line)
        is_menu = let(
            regexp_count(line, lit(_MENU_SEPARATOR)) + 1,
            lambda n_cells: (n_cells > 1) & (length / n_cells <= rules.max_menu_cell),
        )
        noise_limit = greatest(rules.max_noise * length, lit(2))
        is_noisy = regexp_count(line, lit(_NOISE)) > noise_limit
        has_sentence_end = substr(line, shiftright(length, 1) + 1).rlike(_SENTENCE_END)
        kind = (
            when(~line.rlike(WORD), "blank")
            .when(is_menu | line.rlike(label_pattern), "navigation")
            .when(
                (length <= rules.max_boilerplate_line) & line.rlike(phrase_pattern),
                "boilerplate",
            )
            .when(~has_sentence_end | is_noisy | line.rlike(_ALL_CAPS), "punctuation")
            .otherwise("prose")
        )
        return struct(line.alias("line"), kind.alias("kind"))

    return transform(lines, classify_line)


def _remove_failed_lines(judged: Column) -> Column:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(judged, lambda entry: entry["kind"].isin(*kinds))

    def append_index_if_blank(entry: Column, index: Column) -> Column:
        indexed_line = concat_ws("\n", entry["line"], index.cast("string"))
        return when(entry["kind"] == "blank", indexed_line).otherwise(entry["line"])

    def summarize(unique_lines: Column) -> Column:
        removed_counts = {rule: size(filter_by_kind(rule)) for rule in LINE_RULES}
        removed_counts["boilerplate"] += size(valid_lines) - size(unique_lines)
        non_blank = filter_by_kind("prose", *LINE_RULES)["line"]
        clean_lines = transform(
            unique_lines, lambda line: substring_index(line, "\n", 1)
        )
        return struct(
            (size(non_blank) - size(array_distinct(non_blank)))
            .cast("long")
            .alias("n_dup_lines"),
            *(count.cast("long").alias(rule) for rule, count in removed_counts.items()),
            array_join(clean_lines, "\n").alias("clean_text"),
        )

    valid_lines = filter_by_kind("prose", "blank")
    # Appending the index makes each blank line unique, so deduplication preserves it.
    return let(array_distinct(transform(valid_lines, append_index_if_blank)), summarize)


def _word_stats(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(array_join(words, "")).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram, in O(n log n) time.

    Sorting by hash finds the few candidate duplicates, and sorting those by text confirms them.
    """

    def get_trigram(index: Column) -> list[Column]:
        return [words[index], words[index + 1], words[index + 2]]

    def pack_hash_and_index(_: Column, index: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(index)), _POSITION_BITS).bitwiseOR(index)

    def unpack_trigram(packed: Column) -> Column:
        index = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(index)).alias("words"), index.alias("at")
        )

    trigram_starts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_duplicated(
        transform(trigram_starts, pack_hash_and_index),
        lambda a, b: shiftrightunsigned(a.bitwiseXOR(b), _POSITION_BITS) == 0,
    )
    duplicates = _filter_duplicated(
        transform(candidates, unpack_trigram), lambda a, b: a["words"] == b["words"]
    )
    covered_indices = transform(duplicates["at"], lambda i: array(i, i + 1, i + 2))
    return size(array_distinct(flatten(covered_indices)))


def _filter_duplicated(
    values: Column, is_duplicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the ``values`` that have a duplicate. Duplicates must be adjacent after sorting."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: is_duplicate(value, get(sorted_values, i + 1))
            | is_duplicate(value, get(sorted_values, i - 1)),
        )

    return let(sort_array(values), filter_adjacent_duplicates)


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
