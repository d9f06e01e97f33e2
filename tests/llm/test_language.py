import zlib

import numpy as np
import pyarrow as pa
import pytest

from basketwatch.llm import jobs, language
from basketwatch.llm.language import (
    LanguageProfiles,
    sum_trigram_vectors,
    fit_profiles,
    identify_language,
    keep_languages,
)
from tests.builders import load
from tests.compare import collect_sorted_rows
from tests.llm.samples import generate_text

ALPHABETS = {"aa": "aeiklmn", "bb": "aeorstu", "gr": "αβγδεζη"}


@pytest.fixture
def profiles(frame) -> LanguageProfiles:
    rows = [
        (lang, generate_text(seed, 100, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    return fit_profiles(
        frame(
            [*rows, (None, "abc"), ("zz", None), ("zz", "123")],
            "lang string, text string",
        )
    )


def vector_of(*texts: str) -> np.ndarray:
    return sum_trigram_vectors(pa.array(texts), np.zeros(len(texts), np.int64), 2_048)[
        0
    ]


def test_trigram_vectors_are_bipolar_and_order_sensitive():
    assert set(vector_of("a")) == {-1, 1}
    assert (vector_of("Ab, 12 c!") == vector_of("ab c")).all()
    assert abs(vector_of("ab") @ vector_of("ba")) < 0.1 * vector_of("ab") @ vector_of(
        "ab"
    )


def test_trigram_vectors_are_additive_regardless_of_window_size(monkeypatch):
    texts = [generate_text(seed, 50) for seed in range(3)]
    expected = sum(map(vector_of, texts))
    monkeypatch.setattr(language, "WINDOW_CHARACTERS", 37)
    assert (vector_of(texts[0], "", *texts[1:], "") == expected).all()


def test_identify_language_handles_edge_case_texts(frame, profiles):
    mostly_greek = f"{generate_text(1, 2_000, ALPHABETS['aa'])} {generate_text(2, 100_000, ALPHABETS['gr'])}"
    cases = dict.fromkeys([None, "", "12 + 3 ́🙂"], "und")
    cases |= {generate_text(9, 8, ALPHABETS["bb"]).upper(): "bb", mostly_greek: "gr"}
    documents_df = frame(
        [(text, "aa", "x") for text in cases] * 2,
        "text string, lang string, score string",
    )
    predictions = identify_language(documents_df, profiles).collect()
    assert profiles.languages == tuple(ALPHABETS) and len(predictions) == 2 * len(cases)
    for row in predictions:
        assert row.lang_pred == cases[row.text] and row.lang == "aa"
        assert row.score == 0 if row.lang_pred == "und" else 0.2 < row.score <= 1


def test_filters_out_unknown_and_unselected_languages(frame, profiles):
    texts = [
        generate_text(20, 60, alphabet) for alphabet in (*ALPHABETS.values(), "абвгдеж")
    ]
    documents_df = frame(enumerate([*texts, None]))
    assert collect_sorted_rows(keep_languages(documents_df, profiles), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        keep_languages(documents_df, profiles, ["bb"]), "doc_id"
    ) == [(1,)]


def test_language_ties_are_broken_alphabetically(frame):
    identical_profiles = fit_profiles(
        frame([("y", "same text"), ("x", "same text")], "lang string, text string")
    )
    assert collect_sorted_rows(
        identify_language(frame([(1, "same text")]), identical_profiles),
        "lang_pred",
        "score",
    ) == [("x", 1)]


def test_language_is_undetermined_without_training_data(frame):
    empty_profiles = fit_profiles(frame([], "lang string, text string"))
    assert collect_sorted_rows(
        identify_language(frame([(1, "text")]), empty_profiles), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_language(frame([]), empty_profiles).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in load(data_dir, "documents")}
    held_out = [
        row
        for row in jobs.language_predictions(spark, data_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
