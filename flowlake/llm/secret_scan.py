"""Secret scanning: regexes find candidates, and a random forest filters out false positives.

Candidate detection, feature extraction and scoring use built-in expressions. Only the candidates
and a short context window are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_get,
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from flowlake.functions.hashing import fingerprint
from flowlake.llm.examples import sample_at_most
from flowlake.llm.expressions import let
from flowlake.llm.forest_sql import vote_fraction_sql
from flowlake.sources.scratch import materialize

# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple(
    """access account add admin api app array auth base buffer build cache change check class client
    code config connect content context convert count create data date decode default delete demo
    dummy encode enter env error event example factory fake field file format from get handler hash
    header here http index info input insert item json key list load local login manager map message
    model name new node none null number object option output page parse pass path placeholder
    private public query read redacted replace request resource response result sample secret server
    service session set size source start state store string table temp test text the this time todo
    token type update user util value version view with word write your""".split()
)

_SECRET_NAMES = "password|passwd|pwd|secret|token|key|auth|credentials?"
_VALUE = r"[^\s\"',;]{6,}+"
_CANDIDATE = "|".join(
    (
        # A value assigned to a name such as "password", or the password in a URL.
        rf"[:=](?<=(?i:{_SECRET_NAMES})[\"']?[ \t]{{0,3}}[:=])[ \t]{{0,3}}[\"']?{_VALUE}",
        r":(?<=://[^\s/:@]{1,64}:)[^\s/:@]{3,}+(?=@)",
        # A long run of token characters that is not a plain word, or has a provider prefix.
        r"(?<![\w+/-])(?=[\w+/-]{16})"
        r"(?=A[KS]IA|[\w+/-]*?(?:[A-Za-z][\d_]|\d[A-Za-z]|[a-z][A-Z]))[\w+/-]++=*+",
    )
)
_ASSIGNMENT_PREFIX = r"^[:=][ \t]*[\"']?"
_PROVIDER_PREFIX = (
    r"^(?:A[KS]IA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k[_-]|eyJ|MII)"
)
_CONTEXT_CHARACTERS = 40
_TRAINING_TASKS = 4
_NEIGHBOUR_BUCKETS = 16
_NEIGHBOUR_CUES = {
    "secret": f"{_SECRET_NAMES}|bearer|private|://",
    "checksum": "sha|md5|hash|checksum|digest|commit|revision|etag|integrity|[gu]uid|request|trace",
    "example": "example|sample|dummy|fake|mock|placeholder|public",
}
_PATH_CUES = {
    "test": "test|spec|fixture|mock",
    "documentation": r"doc|example|sample|readme|\.md$|\.rst$",
    "generated": r"lock|vendor|node_modules|\.sum$|\.min\.",
    "configuration": r"config|settings|secret|credential|\.env|\.(?:ya?ml|ini|properties|pem)$",
}


def find_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """Return one row per candidate secret.

    Each row has ``doc_id``, the document's ``path``, ``start`` and ``end`` offsets in code points,
    the ``value``, and the context ``before`` and ``after`` it. Null and empty texts produce no
    rows, and a null path becomes an empty string. Findings from rows with the same id, path and
    text are deduplicated. Null ids and very long texts get no special handling, and other columns
    are ignored.
    """
    text, pattern = col("text"), lit(_CANDIDATE)

    def add_context(matches: Column) -> Column:
        def build_records(gaps: Column) -> Column:
            return transform(
                matches,
                lambda match, i: struct(
                    i.alias("at"),
                    match.alias("match"),
                    (F.length(gaps[i]) + F.length(match)).alias("advance"),
                    right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
                    left(gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
                ),
            )

        return when(size(matches) > 0, let(split(text, pattern), build_records))

    doc_path = lit("") if path is None else coalesce(path, lit(""))
    matches = (
        docs.select("doc_id", doc_path.alias("path"), "text")
        .select(
            "doc_id",
            "path",
            fingerprint(["text"]).alias("text_key"),
            inline(let(regexp_extract_all(text, pattern, 0), add_context)),
        )
        .distinct()
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "text_key").orderBy("at")
    )
    value = regexp_replace("match", _ASSIGNMENT_PREFIX, "")
    return matches.select(
        "doc_id",
        "path",
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        value.alias("value"),
        concat("before", regexp_extract("match", _ASSIGNMENT_PREFIX, 0)).alias(
            "before"
        ),
        "after",
    )


@dataclass(frozen=True)
class SecretFilter:
    """A random forest compiled to a SQL expression, with the dictionary used for its features."""

    votes: str
    dictionary: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        max_examples: int = 20_000,
        n_trees: int = 30,
        max_depth: int = 8,
    ) -> SecretFilter:
        """Train on at most ``max_examples`` distinct reviewed ``findings``.

        The required columns are ``path``, ``value``, ``before``, ``after`` and ``label`` (1 for a
        secret, 0 for a false positive). If either class is missing, the filter scores every
        finding as a secret.
        """
        key_columns = ["value", "before", "after", "path", "label"]
        labeled = (
            findings.select(*key_columns)
            .filter("label IN (0, 1)")
            .fillna("")
            .distinct()
        )
        features = _feature_columns(dictionary)
        examples = materialize(
            sample_at_most(materialize(labeled), max_examples, *key_columns)
            .repartition(_TRAINING_TASKS, *key_columns)
            .sortWithinPartitions(*key_columns)
            .select("label", *features)
        )
        if examples.select("label").distinct().count() < 2:
            return cls("1D", tuple(dictionary))
        feature_names = examples.columns[1:]
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(examples)
        forest = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=0,
        ).fit(vectors)
        return cls(vote_fraction_sql(forest, feature_names), tuple(dictionary))

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column: the fraction of trees that classify the finding as a secret."""
        featurized = findings.select(
            struct("*").alias("finding"), *_feature_columns(self.dictionary)
        )
        return featurized.select("finding.*", expr(self.votes).alias("score"))


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: Column | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Score the rows from ``find_candidates``, setting ``is_secret`` if ``score >= threshold``.

    To avoid leaking secrets, the output contains only a truncated ``preview`` of each value.
    """
    preview_length = least(floor(F.length("value") / 4), lit(4)).cast("int")
    return secret_filter.score(find_candidates(docs, path)).select(
        "doc_id",
        "path",
        "start",
        "end",
        concat(left("value", preview_length), lit("…")).alias("preview"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )


def _feature_columns(dictionary: Sequence[str]) -> list[Column]:
    value, path = col("value"), lower("path")
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def extract_words(text: Column) -> Column:
        return regexp_extract_all(text, lit(r"\p{L}+"), 0)

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    n_unmatched_chars = F.length(regexp_replace(lower(value), dictionary_pattern, ""))
    before = lower(regexp_extract("before", r"[^\n]*\n?$", 0))
    after = lower(substring_index("after", "\n", 1))
    context_words = concat(
        F.slice(reverse(extract_words(before)), 1, 2),
        F.slice(extract_words(after), 1, 1),
    )
    bucket_mask = aggregate(
        context_words,
        lit(0).cast("long"),
        lambda acc, word: acc.bitwiseOR(
            F.pow(2, pmod(F.hash(word), lit(_NEIGHBOUR_BUCKETS))).cast("long")
        ),
    )
    features = {
        "length": length,
        "digit_share": match_ratio(r"\d"),
        "capital_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio(r"\p{XDigit}"),
        "provider_prefix": value.rlike(_PROVIDER_PREFIX),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_transitions": match_ratio(r"\d(?=\D)|\D(?=\d)"),
        "symbol_transitions": match_ratio(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "vowel_transitions": match_ratio("(?i)[aeiouy](?=[a-z&&[^aeiouy]])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - n_unmatched_chars / length,
        **{f"path_{name}": path.rlike(pattern) for name, pattern in _PATH_CUES.items()},
        **{
            f"before_{name}": before.rlike(pattern)
            for name, pattern in _NEIGHBOUR_CUES.items()
        },
        **{
            f"after_{name}": after.rlike(pattern)
            for name, pattern in _NEIGHBOUR_CUES.items()
        },
        **{
            f"neighbour_{n}": bit_get(bucket_mask, lit(n))
            for n in range(_NEIGHBOUR_BUCKETS)
        },
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]
