"""Test language identification on synthetic languages, and Viterbi decoding against the naive recurrence."""

from random import Random

import numpy as np
import pytest

from shelfwatch.llm import language_id, viterbi
from shelfwatch.llm.arrays import offsets_from_lengths
from shelfwatch.llm.language_id import fit_language_model, identify_languages
from shelfwatch.session import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support import sorted_tuples

LETTERS = {
    "north": "bdgklmnrstaeiø",
    "south": "bcflmnprstaouñ",
    "east": "бвгдклмнаеио",
    "far": "山川日月木水火土",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    random = Random(8)
    rows = [
        (lang, prose(random, 200, letters))
        for lang, letters in LETTERS.items()
        for _ in range(30)
    ]
    rows += [(None, "no label"), ("north", None), ("digits", "123 !"), rows[0]]
    return fit_language_model(
        with_conflicting_columns(
            create_small_df(spark, rows, LABELLED_SCHEMA).repartition(3), "feature"
        )
    )


@pytest.mark.parametrize("penalty", [0, 6, 300])
def test_viterbi_spans_have_optimal_score(monkeypatch, penalty):
    monkeypatch.setattr(viterbi, "LANE_LENGTH", 8)
    offsets = offsets_from_lengths([0, 1, 7, 8, 0, 300, 16, 45, 0])
    scores = (
        np.random.default_rng(penalty)
        .integers(-5, 1, (3, offsets[-1]))
        .astype(np.int16)
    )
    span_offsets, labels = viterbi.find_best_spans(scores, offsets, penalty)
    assert set(offsets) <= set(span_offsets)
    path = np.repeat(labels, np.diff(span_offsets))
    for start, end in zip(offsets, offsets[1:]):
        best_scores = np.zeros(3)
        for emission_scores in scores.T[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + emission_scores
            )
        n_switches = np.count_nonzero(np.diff(path[start:end]))
        assert (
            scores[path[start:end], np.arange(start, end)].sum() - penalty * n_switches
            == best_scores.max()
        )


def test_mixed_text_is_split_at_language_boundaries(spark, model):
    random = Random(9)
    segments = [
        (lang, prose(random, n, LETTERS[lang]))
        for lang, n in [("north", 40), ("east", 1), ("south", 120), ("far", 5)]
    ]
    text = " ".join(segment for _, segment in segments)
    row = identify_languages(make_docs_df(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "south" and 0.6 < row.score < 0.8


def test_switch_penalty_suppresses_span_for_single_foreign_word(spark, model):
    context = prose(Random(10), 30, LETTERS["north"])
    docs_df = make_docs_df(spark, [(1, f"{context} coñufop {context}")])
    assert [span.lang for span in identify_languages(docs_df, model).first().spans] == [
        "north"
    ]
    assert "south" in [
        span.lang
        for span in identify_languages(docs_df, model, switch_penalty=1).first().spans
    ]


def test_handles_edge_case_texts(spark, model, in_small_steps):
    assert model.languages == sorted(LETTERS)
    long_text = prose(Random(11), 50_000, LETTERS["south"])
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 + 3 …\n"),
        (None, "ДОМ"),
        (4, "山"),
        (4, "山"),
        (5, long_text),
        (6, "ᚠᚢᚦ"),
    ]
    result_df = identify_languages(
        with_conflicting_columns(make_docs_df(spark, rows), "score"), model
    )
    expected = [
        (None, "east", 1.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "far", 1.0),
        (4, "far", 1.0),
    ]
    assert sorted_tuples(
        result_df.selectExpr("doc_id", "lang_pred", "round(score, 3)")
    ) == [*expected, (5, "south", 1.0), (6, "east", 0.25)]
    assert_conflicting_columns_preserved(result_df)


def test_empty_training_set_predicts_undetermined(spark, model):
    untrained_model = fit_language_model(create_small_df(spark, [], LABELLED_SCHEMA))
    assert sorted_tuples(
        identify_languages(make_docs_df(spark, [(1, "word")]), untrained_model)
    ) == [(1, "word", "und", 0.0, [])]
    assert identify_languages(make_docs_df(spark, []), model).collect() == []


def test_too_many_languages_raises_error(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1 languages"):
        fit_language_model(
            create_small_df(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA)
        )
