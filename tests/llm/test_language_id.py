"""Tests for language identification against a pure-Python reference and on held-out documents."""

from collections import Counter

import pytest

from shelflens.llm.language_id import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from shelflens.llm.queries import document_languages
from tests.builders import as_frame
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    assign_fold,
    count_python_plan_nodes,
    read_sample_rows,
    with_conflicting_columns,
)

PROFILE_SIZE = 40
TRAINING_TEXTS = {
    "de": "Die Katze sitzt auf der Straße und schaut den Kindern über die Schulter",
    "en": "The cat sits in the street and watches the children with the other things",
}


def create_labelled_df(spark, rows):
    return as_frame(spark, "lang string, text string", rows).repartition(3)


def build_ngram_profile(text):
    words = "".join(
        character.lower()[0] if character.isalpha() else " " for character in text or ""
    ).split()
    ngram_counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    return sorted(
        ngram_counts.keys() - {" "},
        key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram),
    )[:PROFILE_SIZE]


def predict_language(text, profiles):
    def compute_rank_distance(profile):
        return sum(
            abs(profile.index(ngram) - rank) if ngram in profile else PROFILE_SIZE
            for rank, ngram in enumerate(doc_profile)
        )

    doc_profile = build_ngram_profile(text)
    min_distance, language = min(
        (compute_rank_distance(profile), language)
        for language, profile in profiles.items()
    )
    return (
        (language, 1 - min_distance / len(doc_profile) / PROFILE_SIZE)
        if doc_profile
        else ("und", 0.0)
    )


LANGUAGE_PROFILES = {
    language: build_ngram_profile(text) for language, text in TRAINING_TEXTS.items()
}


def test_learns_profiles_from_full_text_of_all_documents(spark):
    long_text = "ab " * 100_000 + "cd " * 100_001
    rows = [
        *TRAINING_TEXTS.items(),
        *(("odd", text) for text in EDGE_CASE_TEXTS * 2),
        (None, "zzz"),
        ("mute", "1"),
        ("long", long_text),
    ]
    expected = LANGUAGE_PROFILES | {
        "odd": build_ngram_profile(" ".join(EDGE_CASE_TEXTS[1:])),
        "long": build_ngram_profile(long_text),
    }
    assert (
        learn_profiles(
            with_conflicting_columns(create_labelled_df(spark, rows)), PROFILE_SIZE
        )
        == expected
    )
    with pytest.raises(ValueError, match="more than 3 languages"):
        learn_profiles(create_labelled_df(spark, rows), PROFILE_SIZE, max_languages=3)


def test_edge_cases_match_nearest_profile_and_ties_pick_first_language(spark):
    profiles = LANGUAGE_PROFILES | {"eo": LANGUAGE_PROFILES["en"]}
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "the thing"),
        (20, "the cat " * 50 + "die Kinder " * 60_000),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, docs)),
        profiles,
        PROFILE_SIZE,
    )
    expected = [(doc_id, *predict_language(text, profiles)) for doc_id, text in docs]
    assert [language for _, language, _ in expected[-2:]] == ["en", "de"]
    assert_rows(predictions_df.select("doc_id", "lang_pred", "lang_score"), expected)
    assert_conflicting_columns_preserved(predictions_df)


def test_filter_drops_unknown_scripts_and_excluded_languages(spark):
    docs = [
        (1, TRAINING_TEXTS["de"]),
        (2, TRAINING_TEXTS["en"]),
        (3, "кошка сидит на улице"),
        (4, "404"),
        (5, None),
    ]
    filtered_df = filter_by_language(
        create_documents_df(spark, docs), LANGUAGE_PROFILES, size=PROFILE_SIZE
    )
    assert count_python_plan_nodes(filtered_df) == 1
    assert_rows(filtered_df, docs[:2])
    assert_rows(
        filter_by_language(
            create_documents_df(spark, docs),
            LANGUAGE_PROFILES,
            ["en"],
            size=PROFILE_SIZE,
        ),
        [docs[1]],
    )


def test_handles_empty_inputs(spark):
    assert learn_profiles(create_labelled_df(spark, [])) == {}
    assert_rows(
        identify_languages(create_documents_df(spark, [(1, "the")]), {}),
        [(1, "the", "und", 0.0)],
    )
    assert_rows(
        identify_languages(create_documents_df(spark, []), LANGUAGE_PROFILES), []
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    language_by_doc_id = dict(
        read_sample_rows(sample_dir, "documents", "doc_id", "lang")
    )
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(language_by_doc_id)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 3) == 1) and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == language_by_doc_id[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97
