"""Tests for weakly supervised toxicity classification. The abusive texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_preserves_other_columns,
    assert_rows_equal,
    collect_by_id,
    documents,
    random_text,
    table,
)
from topictide.llm.label_model import fit_label_model
from topictide.llm.terms import select_predictive_terms
from topictide.llm.toxicity import fit_toxicity_model, score_toxicity
from topictide.llm.voters import DEFAULT_LABELING_FUNCTIONS

# "snarfle" only co-occurs with a known insult; "grobnix" can only be learned from manual labels.
TOXIC_SUFFIXES = {0: "you idiot snarfle", 1: "grobnix grobnix"}
CORPUS = [
    (i, f"{random_text(i, 30)} {TOXIC_SUFFIXES.get(i % 10, '')}") for i in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(i, int(i % 10 < 2)) for i in range(200) if i % 10]
    label_rows += [(1, 1), (2, 1), (3, None), (None, 1), (9999, 1)]
    edge_case_rows = [(500, None), (501, ""), (None, "no id"), *[CORPUS[1]] * 50]
    labels_df = table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())
    return fit_toxicity_model(documents(spark, CORPUS + edge_case_rows), labels_df)


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(1)
    true_labels = (rng.random(40_000) < 0.2).astype(int)
    rates = np.array([[0.02, 0.05, 0.1, 0.03, 0.3], [0.8, 0.7, 0.6, 0.5, 0.6]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels]
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    votes, counts = np.unique(
        np.c_[votes, correlated_votes].astype(int), axis=0, return_counts=True
    )
    label_model = fit_label_model(votes, counts, np.full(len(votes), np.nan))
    assert label_model.prior == pytest.approx(0.2, abs=0.02)
    assert label_model.rates[:, :5] == pytest.approx(rates, abs=0.04)
    assert label_model.parents[5] == 4 or label_model.parents[4] == 5
    assert label_model.accuracies[0] > 0.85 > 0.4 > label_model.accuracies[4]
    assert label_model.posterior(np.array([[0, 0, 0, 0, 1, 1]])) < 0.05


def test_each_labeling_function_type_matches_expected_texts():
    cases = {
        "IDIOTS, all morons": ["stupidity", "stupidity_dense"],
        "a sh*t f**k day, shut up": ["dismissal", "masked_word"],
        "I will hurt you. GET OUT NOW!": ["threat", "shouting"],
        "scummy Scunthorpe idiom": [],
    }
    votes = DEFAULT_LABELING_FUNCTIONS.unpack(
        DEFAULT_LABELING_FUNCTIONS.vote(pa.array(cases))
    )
    matched_names = [
        [DEFAULT_LABELING_FUNCTIONS.names[i] for i in np.flatnonzero(row)]
        for row in votes
    ]
    assert matched_names == list(cases.values())


def test_term_selection_uses_frequency_and_excludes_single_document_terms(spark):
    rows = [(f"{random_text(i, 20)} {'grobnix ' * 4}", 1.0) for i in range(5)]
    rows += [(f"{random_text(i, 2000)} grobnix", 0.0) for i in range(5, 20)]
    rows += [("snarfle " * 50, 1.0), ("", 0.0), ("kalo " * 4_000_000 + "stray", 0.0)]
    examples_df = table(spark, rows, text=pa.string(), target=pa.float64())
    selected_terms = {
        entry.term for entry in select_predictive_terms(examples_df, 0.25, 1000)
    }
    assert "grobnix" in selected_terms
    assert "snarfle" not in selected_terms


def test_classifier_generalizes_beyond_labeling_functions_and_scores_full_text(
    spark, model
):
    assert not any(term.startswith("snar") for term in model.voters.vocabulary)
    rows = [
        (1, f"{random_text(901, 30)} snarfle snarfles", 1),
        (2, f"Grobnixen! {random_text(902, 30)} grobnix", 1),
        *[(3, random_text(903, 30), 0)] * 2,
        (4, random_text(904, 50_000), 0),
        (None, random_text(904, 50_000) + " idiot" * 100, 1),
        (5, None, 0),
        (6, "", 0),
    ]
    scored_df = score_toxicity(documents(spark, [row[:2] for row in rows]), model)
    assert_rows_equal(scored_df.drop("score"), rows)
    rows_by_id = collect_by_id(scored_df)
    assert 0 < rows_by_id[5]["score"] == rows_by_id[6]["score"] < 0.1


def test_handles_empty_input_and_preserves_extra_columns(spark, model):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "idiot")])
    assert_rows_equal(
        score_toxicity(single_row_df, fit_toxicity_model(empty_df)),
        [(1, "idiot", 0.0, 0)],
    )
    assert score_toxicity(empty_df, model).count() == 0
    assert_preserves_other_columns(
        single_row_df, lambda df: score_toxicity(df, model), "score"
    )


def test_handles_single_class_labels(spark):
    input_df = documents(spark, [(1, "kalo"), (2, None)])
    labels_df = table(spark, [(1, 0), (2, 0)], doc_id=pa.int64(), toxic=pa.int32())
    scored_df = score_toxicity(input_df, fit_toxicity_model(input_df, labels_df))
    assert_rows_equal(scored_df.select("predicted"), [(0,), (0,)])
