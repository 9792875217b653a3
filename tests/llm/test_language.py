"""Tests for language identification on three synthetic languages with overlapping syllables."""

import pytest

from tests.llm.corpus import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    assert_keeps_other_columns,
    collect_sorted_by_id,
    count_row_occurrences,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tickloom.llm.language import identify_languages, train_language_model
from tickloom.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": "ta ne ri ko shi mu".split(),
    "bb": "ta ne ör sch ung ei".split(),
    "cc": "ta ri же но ст ка".split(),
}
LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(language, n_words, seed="held out"):
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 200, seed))
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("aa", ""), ("aa", "123")]
    return train_language_model(
        with_clashing_columns(table(spark, LABELLED_SCHEMA, rows))
    )


def test_identifies_monolingual_texts_of_any_length(spark, model):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (3, 40, 60_000)]
    texts = [generate_language_text(*case).upper() for case in cases]
    for (lang, _), row in zip(
        cases, collect_sorted_by_id(identify_languages(documents(spark, texts), model))
    ):
        assert (row["lang_pred"], row["languages"]) == (
            lang,
            [{"lang": lang, "share": 1}],
        )
        assert 0.99 < row["score"] <= 1
    assert model.languages == list(SYLLABLES)


def test_reports_language_shares_and_ignores_single_foreign_word(spark, model):
    mixtures = [{"aa": 400, "bb": 1_600}, {"cc": 500, "bb": 300, "aa": 200}]
    texts = [
        " ".join(generate_language_text(*part) for part in mixture.items())
        for mixture in mixtures
    ]
    texts.append(f"{generate_language_text('aa', 400)} ör")
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), model))
    shares = [
        {entry["lang"]: entry["share"] for entry in row["languages"]} for row in rows
    ]
    expected = [{"bb": 0.8, "aa": 0.2}, {"cc": 0.5, "bb": 0.3, "aa": 0.2}, {"aa": 1}]
    assert shares == [pytest.approx(mixture, abs=0.01) for mixture in expected]
    assert list(map(list, shares)) == list(map(list, expected))
    assert [row["score"] for row in rows] == pytest.approx([0.8, 0.5, 1], abs=0.01)


def test_only_texts_without_letters_are_undetermined(spark, model):
    non_alpha_texts = [*BLANK_TEXTS, "12 + 3!", "\U0001f600 € …"]
    for row in collect_sorted_by_id(
        identify_languages(
            documents(spark, [*non_alpha_texts, *EDGE_CASE_TEXTS, "漢"]), model
        )
    ):
        if row["text"] in non_alpha_texts:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])
        else:
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1


def test_prediction_depends_only_on_text(spark, model):
    text = f"ta {generate_language_text('bb', 9)} {generate_language_text('cc', 8)} ta"
    rows = [(1, text, "aa", "x"), (1, text, "aa", "x"), (None, text, None, None)]
    rows += [(i, generate_language_text("cc", i), "cc") for i in range(9)]
    input_df = with_clashing_columns(table(spark, SCHEMAS["documents"], rows))
    predictions_df = identify_languages(input_df, model)
    assert list(
        count_row_occurrences(
            predictions_df.filter(input_df.text == text), "lang_pred", "score"
        ).values()
    ) == [3]
    assert_keeps_other_columns(predictions_df, "lang_pred", "score")


def test_breaks_ties_alphabetically_and_returns_undetermined_without_training_data(
    spark,
):
    def predict(training_rows):
        model = train_language_model(table(spark, LABELLED_SCHEMA, training_rows))
        row = identify_languages(documents(spark, ["same"]), model).first()
        return row.lang_pred, row.score

    assert predict([("yy", "same words"), ("xx", "same words")]) == ("xx", 0.5)
    assert predict([("yy", "same words"), ("xx", None), (None, "same")]) == ("yy", 1)
    assert predict([]) == predict([("xx", None)]) == ("und", 0)


def test_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            table(spark, LABELLED_SCHEMA, [("a", "a"), ("b", "b")]), max_languages=1
        )
