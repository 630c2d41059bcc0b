"""Toxicity scoring based on fuzzy matching of abusive terms and their surrounding context."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    inline,
    lit,
    log,
    log1p,
    sequence,
    zeroifnull,
)

from flowlake.llm.examples import Calibration, sample_labelled_examples
from flowlake.llm.fuzzy_lexicon import FuzzyLexicon, max_edits
from flowlake.llm.words import WordSplitter
from flowlake.llm.workers import make_text_udf
from flowlake.sources.scratch import materialize

# Common English insults. They seed the lexicon, but labelled data can reduce their weight to zero.
INSULTS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "scum",
    "scumbag",
    "stupid",
)
# Context cues indicating that a term is directed at the reader, reported or negated.
_SECOND_PERSON_WORDS = frozenset(
    "dich du te toi tu tú u usted vous you your yourself".split()
)
_REPORTED_SPEECH_WORDS = frozenset(
    """appelé called calling dijo dit insult llamó mot nannte palabra quote quoted said sagte says
    slur term word wort wrote""".split()
)
_NEGATION_WORDS = frozenset("aren isn kein never nicht nor not pas wasn".split())
_QUOTATION = re.compile(r'(?m)"[^"\n]*"|„[^„“\n]*“|“[^“”\n]*”|«[^«»\n]*»|^>.*')

# Baseline log odds that a term is used abusively, followed by the adjustment for each context.
_BARE = 2.0
_QUOTED = -4.0
_REPORTED = -3.5
_DENIED = -3.5
_ADDRESSED = 2.0
_WINDOW_WORDS = 5
# Prior precision of a match at edit distance 0, 1 and 2, and the prior's pseudo-count.
# Each prior exceeds 0.5, so a spelling has positive weight unless the examples contradict it.
_EXPECTED_PRECISION = (0.9, 0.8, 0.6)
_EXPECTED_IN = 3
_MIN_PRECISION = 0.7
_UNFITTED = Calibration(-4.0, (9.0,))
_UNFITTED_WEIGHTS = (0.9, 0.8, 0.5)
_HITS_SCHEMA = (
    "array<struct<term: string, edits: int, start: int, end: int, quoted: boolean,"
    " abuse: double, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term ``weights`` by edit distance, plus an allowlist of ``harmless`` near matches."""

    weights: Mapping[str, Sequence[float]]
    harmless: frozenset[str] = frozenset()
    calibration: Calibration = _UNFITTED

    @classmethod
    def from_terms(
        cls, terms: Iterable[str], harmless: Iterable[str] = ()
    ) -> ToxicityModel:
        """Build a model from lowercase terms using default weights. No labels are required."""
        return cls(dict.fromkeys(terms, _UNFITTED_WEIGHTS), frozenset(harmless))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seeds: Sequence[str] = INSULTS,
        max_examples: int = 50_000,
        term_batch_size: int = 1_000,
        max_harmless: int = 100_000,
    ) -> ToxicityModel:
        """Fit on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``label``: 1 is toxic).

        Words associated with toxic examples are tested in batches of ``term_batch_size``. A word
        is added to the ``seeds`` if the association, including its misspellings, is statistically
        significant. Up to ``max_harmless`` near matches that recur in clean examples are
        allowlisted rather than treated as misspellings. If either class has no examples, the model
        falls back to the seeds.
        """
        if term_batch_size < 1:
            raise ValueError(f"block_terms must be positive, not {term_batch_size}")
        examples = sample_labelled_examples(docs, labels, max_examples)
        word_counts = materialize(_count_words(examples))
        n_toxic, n_clean, n_recurring = word_counts.selectExpr(
            "sum(toxic)", "sum(clean)", "count_if(toxic + clean > 1)"
        ).first()
        if not (n_toxic and n_clean):
            return cls.from_terms(seeds)
        base_rate = n_toxic / (n_toxic + n_clean)
        candidates_df = word_counts.filter(_meets_min_precision() & (col("toxic") > 1))
        candidates = (
            row.word for row in candidates_df.select("word").toLocalIterator()
        )
        significant_terms: set[str] = set()
        while batch := set(islice(candidates, term_batch_size)):
            significant_terms |= _select_significant_terms(
                _match_spellings(word_counts, batch), base_rate, math.log1p(n_recurring)
            )

        terms = sorted({*seeds, *significant_terms})
        spellings = materialize(_match_spellings(word_counts, set(terms)))
        is_harmless = (col("edits") > 0) & (col("clean") > 1) & ~_meets_min_precision()
        harmless_df = spellings.filter(is_harmless).select("word", "clean").distinct()
        top_harmless = (
            harmless_df.orderBy(desc("clean"), "word").limit(max_harmless).collect()
        )
        weights = _compute_term_weights(spellings.filter(~is_harmless), terms)
        model = cls(weights, frozenset(row.word for row in top_harmless))
        calibration = _UNFITTED.refitted(
            model._with_hits(examples, "label"), [_raw_score()]
        )
        return replace(model, calibration=calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, toxicity probability (``score``) and matches (``hits``).

        Each hit has the term, edit distance, span in code points, the spelling's ``weight``, and
        the probability of ``abuse``, estimated from quotation marks and five words on either side.
        Null and empty texts have no hits and score as clean. Long texts are not truncated.
        Duplicate rows and null ids are scored normally; other columns are ignored.
        """
        score = self.calibration.probability([_raw_score()])
        return self._with_hits(docs, "doc_id").select(
            "doc_id", score.alias("score"), "hits"
        )

    def _with_hits(self, docs: DataFrame, passthrough_col: str) -> DataFrame:
        hits_udf = make_text_udf(
            docs.sparkSession,
            _HITS_SCHEMA,
            _ToxicityScanner,
            self.weights,
            self.harmless,
        )
        return docs.select(passthrough_col, hits_udf("text").alias("hits"))


def _raw_score() -> Column:
    total = aggregate("hits", lit(0.0), lambda acc, hit: acc + hit.weight * hit.abuse)
    return log1p(total)


def _count_words(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""
    words_udf = make_text_udf(
        examples.sparkSession, "array<string>", _DistinctWordExtractor
    )
    return (
        examples.select("label", words_udf("text").alias("words"))
        .select("label", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )


def _match_spellings(word_counts: DataFrame, terms: set[str]) -> DataFrame:
    """Fuzzy-match ``word_counts`` to ``terms``, adding ``term`` and ``edits`` for each match."""
    match_schema = "array<struct<term: string, edits: int>>"
    match_udf = make_text_udf(
        word_counts.sparkSession, match_schema, _TermMatcher, sorted(terms)
    )
    return word_counts.withColumn("close", match_udf("word")).select(
        *word_counts.columns, inline("close")
    )


def _select_significant_terms(
    spellings: DataFrame, base_rate: float, min_llr: float
) -> set[str]:
    """Return terms whose spellings, pooled up to some edit distance, are significantly toxic."""
    radius = explode(sequence("edits", lit(len(_EXPECTED_PRECISION) - 1)))
    cumulative_counts = _sum_by_term_and_edits(spellings.withColumn("edits", radius))
    significant_df = cumulative_counts.filter(
        _meets_min_precision() & (_log_likelihood_ratio(base_rate) >= min_llr)
    )
    return {row.term for row in significant_df.collect()}


def _compute_term_weights(
    spellings: DataFrame, terms: list[str]
) -> dict[str, list[float]]:
    """Compute the smoothed margin of toxic over clean usage per term and edit distance."""
    # Exclude near matches that are terms themselves, as they are no evidence about misspellings.
    variants = spellings.filter((col("edits") == 0) | ~col("word").isin(terms))
    observed_counts = {
        (row.term, row.edits): (row.toxic, row.clean)
        for row in _sum_by_term_and_edits(variants).collect()
    }

    def compute_weight(term: str, edits: int) -> float:
        n_toxic, n_clean = observed_counts.get((term, edits), (0, 0))
        prior_toxic = _EXPECTED_IN * _EXPECTED_PRECISION[edits]
        precision = (n_toxic + prior_toxic) / (n_toxic + n_clean + _EXPECTED_IN)
        return max(2 * precision - 1, 0.0)

    return {
        term: [compute_weight(term, edits) for edits in range(max_edits(term) + 1)]
        for term in terms
    }


def _sum_by_term_and_edits(spellings: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    return spellings.groupBy("term", "edits").agg(*sums)


def _meets_min_precision() -> Column:
    return col("toxic") >= _MIN_PRECISION * (col("toxic") + col("clean"))


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the counts' log-likelihood ratio against a null toxicity rate of ``base_rate``."""
    total = col("toxic") + col("clean")
    counts_and_rates = ((col("toxic"), base_rate), (col("clean"), 1 - base_rate))
    return sum(
        zeroifnull(count * log(count / total / rate))
        for count, rate in counts_and_rates
    )


class _DistinctWordExtractor:
    def __init__(self) -> None:
        self._split = WordSplitter()

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        words = self._split(texts.to_pylist())
        vocabulary, token_ids = words.distinct()
        ids_per_text = [
            np.unique(ids) for ids in np.split(token_ids, words.borders[1:-1])
        ]
        offsets = np.cumsum([0, *map(len, ids_per_text)])
        distinct_words = pa.array(vocabulary, pa.string()).take(
            np.concatenate(ids_per_text)
        )
        return pa.ListArray.from_arrays(offsets, distinct_words)


class _TermMatcher(FuzzyLexicon):
    def __call__(self, words: pa.StringArray) -> list[tuple]:
        return list(map(self.matches, words.to_pylist()))


class _ToxicityScanner:
    def __init__(
        self, weights: Mapping[str, Sequence[float]], harmless: frozenset[str]
    ) -> None:
        self._split = WordSplitter()
        self._lexicon = FuzzyLexicon(weights)
        self._weights, self._harmless = weights, harmless

    def __call__(self, texts: pa.StringArray) -> list[list[tuple]]:
        strings = texts.to_pylist()
        words = self._split(strings)
        vocabulary, token_ids = words.distinct()
        best_matches = {
            token_id: max(
                (self._weights[term][edits], -edits, term) for term, edits in matches
            )
            for token_id, matches in enumerate(map(self._lexicon.matches, vocabulary))
            if matches
            and vocabulary[token_id] not in self._harmless
            and not vocabulary[token_id].isdigit()
        }
        hit_positions = np.flatnonzero(
            np.isin(
                token_ids,
                [token_id for token_id in best_matches if best_matches[token_id][0]],
            )
        )
        hits, quote_offsets = [[] for _ in strings], {}
        for position, text_idx in zip(
            hit_positions.tolist(), words.text_of(hit_positions).tolist()
        ):
            if text_idx not in quote_offsets:
                quotations = _QUOTATION.finditer(strings[text_idx])
                quote_offsets[text_idx] = [
                    offset for quote in quotations for offset in quote.span()
                ]
            start = words.starts[position]
            end = words.ends[position]
            text_start, text_stop = words.borders[text_idx : text_idx + 2]
            is_quoted = bisect_right(quote_offsets[text_idx], start) % 2 == 1
            before = [
                vocabulary[token_id]
                for token_id in token_ids[text_start:position][
                    : -_WINDOW_WORDS - 1 : -1
                ]
            ]
            after = [
                vocabulary[token_id]
                for token_id in token_ids[position + 1 : text_stop][:_WINDOW_WORDS]
            ]
            weight, neg_edits, term = best_matches[token_ids[position]]
            abuse_prob = _abuse_probability(before, after, is_quoted)
            hits[text_idx].append(
                (term, -neg_edits, start, end, is_quoted, abuse_prob, weight)
            )
        return hits


def _abuse_probability(
    before: Sequence[str], after: Sequence[str], is_quoted: bool
) -> float:
    """Estimate abuse probability from context words, nearest first. Closer cues weigh more."""

    def score_proximity(cues: frozenset[str], *contexts: Sequence[str]) -> float:
        distances = [
            distance
            for context in contexts
            for distance, word in enumerate(context)
            if word in cues
        ]
        return 1 - min(distances) / (2 * _WINDOW_WORDS) if distances else 0.0

    log_odds = (
        _BARE
        + _REPORTED * score_proximity(_REPORTED_SPEECH_WORDS, before)
        + _DENIED * score_proximity(_NEGATION_WORDS, before[:2])
        + (
            _QUOTED
            if is_quoted
            else _ADDRESSED * score_proximity(_SECOND_PERSON_WORDS, before, after)
        )
    )
    return 1 / (1 + math.exp(-log_odds))
