"""Test language identification: the spectrum kernel, held-out accuracy and edge cases."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_preserves_other_columns,
    assert_rows_equal,
    collect_by_id,
    documents,
    random_text,
    table,
)
from topictide.llm.language import SpectrumKernel, fit_language_model, identify_language

LANGUAGES = {
    "aa": ["ka", "lo", "mi", "ren", "tu"],
    "bb": ["ak", "ol", "im", "ner", "ut"],
    "cc": ["да", "ле", "мир", "но"],
}


def create_labelled_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


def generate_examples(seeds):
    return [
        (lang, random_text(seed, 20, syllables))
        for seed in seeds
        for lang, syllables in LANGUAGES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    majority_rows = [
        ("aa", random_text(seed, 20, LANGUAGES["aa"])) for seed in range(1000, 3000)
    ]
    edge_cases = [
        (None, "kalo"),
        ("zz", None),
        ("zz", "12 34"),
        *[("bb", "akol imner")] * 500,
    ]
    train_df = create_labelled_df(
        spark, generate_examples(range(30)) + majority_rows + edge_cases
    )
    return fit_language_model(train_df, sample_rows=90, landmarks=30)


def test_kernel_matches_binary_ngram_cosine_similarity(spark):
    def extract_ngrams(text):
        text = f" {' '.join(re.findall('[a-zé]+', text.lower()))} "
        ngrams = {
            text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)
        }
        return ngrams - {" "}

    landmark = "The café, the cat."
    texts = ["the cat", "CAFÉ 42 au lait", "xyz"]
    fitted_model = fit_language_model(create_labelled_df(spark, [("en", landmark)]))
    landmark_ngrams = extract_ngrams(landmark)
    expected = [
        len(landmark_ngrams & ngrams) / (len(landmark_ngrams) * len(ngrams)) ** 0.5
        for ngrams in map(extract_ngrams, texts)
    ]
    assert SpectrumKernel(fitted_model.landmarks, 1)(texts).ravel() == pytest.approx(
        expected
    )


def test_rare_languages_are_learned_from_a_small_sample(spark, model):
    assert model.languages == tuple(LANGUAGES)
    result_df = identify_language(
        create_labelled_df(spark, generate_examples(range(100, 150))), model
    )
    assert (
        result_df.filter(
            (col("lang") != col("lang_pred")) | (col("score") < 0.6)
        ).count()
        == 0
    )


def test_nulls_duplicates_and_long_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ?! ́ 😀"), (4, "中文"), *[(5, "KALOMI")] * 2]
    rows.append((None, "0 " * 50_000 + random_text(1, 50_000, LANGUAGES["cc"])))
    result_df = identify_language(documents(spark, rows), model)
    actual = collect_by_id(result_df)
    assert {(actual[key]["lang_pred"], actual[key]["score"]) for key in (1, 2, 3)} == {
        ("und", 0)
    }
    assert (actual[4]["lang_pred"], actual[4]["score"]) == ("aa", 0)
    assert (actual[5]["lang_pred"], actual[None]["lang_pred"]) == ("aa", "cc")
    assert (result_df.count(), result_df.distinct().count()) == (7, 6)


def test_empty_tables_and_extra_columns(spark, model):
    docs = documents(spark, [(1, "kalo")])
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert_rows_equal(identify_language(docs, empty_model), [(1, "kalo", "und", 0.0)])
    assert identify_language(documents(spark, []), model).count() == 0
    assert_preserves_other_columns(
        docs, lambda df: identify_language(df, model), "score"
    )
