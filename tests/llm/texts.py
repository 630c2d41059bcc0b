"""Helpers for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random

from flowlake.operators.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ke li mo nu ra se ti vo zu ün éa".split()


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def make_prose(seed, n_words=80):
    """Generate random text in lines of up to twenty words, each line ending in a full stop."""
    tokens = words(seed, n_words)
    return "\n".join(" ".join(tokens[i : i + 20]) + "." for i in range(0, n_words, 20))


def make_corpus(spark, texts):
    """Create a multi-partition DataFrame of ``texts``, using each text's index as its ``doc_id``."""
    return create_small_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(3)


def labels(spark, values):
    return create_small_df(spark, enumerate(values), "doc_id long, label int")


def collect_sorted_by_id(df):
    """Collect a DataFrame with one row per document and sort the rows by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def edit_distance(pattern, sequence, anywhere=False):
    """Return the Levenshtein distance to ``sequence``, or its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(sequence) + 1)]
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(sequence):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
