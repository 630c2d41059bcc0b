"""Test fuzzy lexicon matching and toxicity scoring. All insults are synthetic test data."""

import random
from string import ascii_lowercase

from hypothesis import given, settings
from hypothesis import strategies as st

from flowlake.llm import queries
from flowlake.llm.fuzzy_lexicon import FuzzyLexicon, max_edits
from flowlake.llm.toxicity import INSULTS, ToxicityModel
from tests.llm.texts import (
    collect_sorted_by_id,
    make_corpus,
    edit_distance,
    labels,
    make_prose,
)

SPELLINGS = st.lists(st.text("ab", min_size=1, max_size=10), max_size=30)


@settings(deadline=None, database=None)
@given(SPELLINGS, SPELLINGS)
def test_automaton_matches_exactly_the_terms_within_max_edits(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words:
        distances = sorted({(term, edit_distance(term, word)) for term in terms})
        assert list(lexicon.matches(word)) == [
            (t, n) for t, n in distances if n <= max_edits(t)
        ]


def test_misspelled_abuse_is_toxic_and_quotation_is_not(spark):
    abusive = [
        "You idiot!",
        "you are a m0r0n",
        "What an imbecil.",
        "STUUPID",
        'A "fine" idiott.',
    ]
    benign = [
        'The sign read "you idiot" in red.',
        "He called me an idiot.",
        "> what a moron\nPlease be polite.",
        "That is not stupid.",
        "Come closer to the scrum.",
    ]
    model = ToxicityModel.from_terms(INSULTS, harmless=["closer"])
    *rows, two_edit_row = collect_sorted_by_id(
        model.score(make_corpus(spark, [*abusive, *benign, "What an imbesil."]))
    )
    assert [row.score >= 0.5 for row in rows] == [True] * len(abusive) + [False] * len(
        benign
    )
    assert (
        two_edit_row.hits[0][:5] == ("imbecile", 2, 8, 15, False)
        and rows[5].hits[0].quoted
    )
    assert rows[-1].score < two_edit_row.score < rows[2].score


def test_fit_learns_terms_and_harmless_near_matches_but_ignores_duplicated_text(spark):
    rng = random.Random(0)
    toxic = [f"{make_prose(n, 40)} grubnok" for n in range(20)]
    clean = [
        f"{make_prose(n, 40)} {rng.choice(['grubnik', ''])}" for n in range(20, 200)
    ]
    near_duplicates = [f"{make_prose(-1, 300)} grubnok weather {n}" for n in range(60)]
    labels_df = labels(spark, [1] * 20 + [0] * 180 + [1] * 60)
    model = ToxicityModel.fit(
        make_corpus(spark, toxic + clean + near_duplicates), labels_df, seeds=()
    )
    assert set(model.weights) == {"grubnok"} and model.harmless == {"grubnik"}

    rows = collect_sorted_by_id(
        model.score(make_corpus(spark, ["such a grubnock", "a grubnik", "the weather"]))
    )
    assert [row.score >= 0.5 for row in rows] == [True, False, False]


def test_fit_does_not_cap_number_of_significant_terms(spark):
    # Random strings serve as synthetic abusive terms.
    rng = random.Random(0)
    terms = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(1200)]
    toxic = [" ".join(rng.sample(terms[n % 4 :: 4], 300)) for n in range(40)]
    clean = [make_prose(n, 40) for n in range(800)]
    labels_df = labels(spark, [1] * 40 + [0] * 800)
    model = ToxicityModel.fit(make_corpus(spark, toxic + clean), labels_df, seeds=())
    assert len(model.weights) == len(terms)
    rows = collect_sorted_by_id(model.score(make_corpus(spark, terms)))
    assert [hit.term for row in rows for hit in row.hits] == terms


def test_fitted_model_scores_unseen_two_edit_misspellings(spark):
    # The insults and their misspellings are synthetic test data.
    toxic = [f"{make_prose(n, 40)} disgusting" for n in range(20)]
    clean = [make_prose(n, 40) for n in range(20, 200)]
    model = ToxicityModel.fit(
        make_corpus(spark, toxic + clean), labels(spark, [1] * 20 + [0] * 180)
    )
    texts = ["How nice.", "What an imbesil.", "How disgustign.", "How disgusting."]
    clean_row, *two_edit_rows, exact_row = collect_sorted_by_id(
        model.score(make_corpus(spark, texts))
    )
    assert [hit[:2] for row in two_edit_rows for hit in row.hits] == [
        ("imbecile", 2),
        ("disgusting", 2),
    ]
    assert all(clean_row.score < row.score < exact_row.score for row in two_edit_rows)


def test_held_out_precision_and_recall_are_at_least_90_percent(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, input_dir).filter("held_out")
    rows = scored_df.join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows) > 0
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
