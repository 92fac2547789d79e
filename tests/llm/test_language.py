import random
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tillhouse.llm import language
from tillhouse.llm.language import (
    LanguageModel,
    generate_codewords,
    drop_unidentified,
    fit,
    identify_language,
    ngram_profile,
    train_language_model,
)

LABELLED_ROWS = [
    (n, generate_text(100 + n, 60, lang), lang) for lang in SYLLABLES for n in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, LABELLED_ROWS + make_edge_case_rows(), clashing=True),
        max_samples=60,
    )


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decoding_corrects_bit_errors(languages):
    codes = generate_codewords(languages)
    min_distance = min((a != b).sum() for a, b in combinations(codes, 2))
    decoder = LanguageModel([], codes, np.empty(0), np.ones_like(codes))
    assert min_distance >= max(3, codes.shape[1] / 4)
    for i, code in enumerate(codes):
        corrupted_code = np.where(
            np.arange(len(code)) < (min_distance - 1) // 2, -code, code
        )
        assert decoder.losses(corrupted_code).argmin() == i


def test_decoding_downweights_unreliable_bits_per_language():
    codes = generate_codewords(3)
    margins = np.array([1.0, -1.0, 1.0])
    reliability = np.full((3, 3), 1 / 3)
    reliability[1] = np.where(codes[1] == margins, 0.45, 0.1)
    assert (
        LanguageModel([], codes, np.empty(0), reliability).losses(margins).argmin() == 1
    )


def test_classifies_held_out_texts_in_many_languages():
    rng = random.Random(9)
    syllables_by_lang = {
        f"l{n:02}": ["".join(rng.choices(ascii_lowercase, k=2)) for _ in range(25)]
        for n in range(12)
    }

    def sample_text(lang: str, n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(syllables_by_lang[lang], k=3)) for _ in range(n_words)
        )

    fitted_model = fit(
        [(lang, sample_text(lang, 80)) for lang in syllables_by_lang for _ in range(15)]
    )
    assert all(
        fitted_model.identify(sample_text(lang, 8), 0.05)[::2] == (lang, False)
        for lang in syllables_by_lang
        for _ in range(10)
    )


def test_ngram_profile_covers_full_text_regardless_of_chunk_size(model, monkeypatch):
    text = f"{generate_text(1, 3000)} {generate_text(1, 60_000, 'bb')}"
    expected_profile = ngram_profile(text)
    monkeypatch.setattr(language, "_PIECE_BYTES", 1001)
    assert (
        np.array_equal(ngram_profile(text), expected_profile)
        and model.identify(text, 0.05)[0] == "bb"
    )
    assert all(
        np.isclose(np.square(ngram_profile("a" * length)).sum(), 1)
        for length in range(997, 1004)
    )


def test_balanced_bilingual_text_is_ambiguous(model):
    predictions = [
        model.identify(
            f"{generate_text(1, n_words)} {generate_text(1, 400 - n_words, 'bb')}", 0.05
        )
        for n_words in range(0, 401, 5)
    ]
    assert predictions[0][::2] == ("bb", False) and predictions[-1][::2] == (
        "aa",
        False,
    )
    assert 0 < sum(ambiguous for _, _, ambiguous in predictions) < 15
    assert all(score < 0.6 for _, score, ambiguous in predictions if ambiguous)


def test_training_is_independent_of_duplicates_ids_and_partitioning(spark, model):
    rows = [
        (7, *row[1:])
        for row in LABELLED_ROWS + make_edge_case_rows() + LABELLED_ROWS[:1] * 200
    ]
    retrained_model = train_language_model(
        documents(spark, rows).repartition(3), max_samples=60
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark,
        make_edge_case_rows()
        + [(20, "12 + ½ = 😀"), (21, generate_text(2, 9, "cc").upper(), "aa")],
        clashing=True,
    )
    results = identify_language(docs, model).collect()
    assert_columns_preserved(results)
    assert len(results) == len(make_edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in results
    )
    undetermined = {
        (row.doc_id, row.score, row.ambiguous)
        for row in results
        if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0.0, True) for doc_id in (3, 4, 5, 20, None)}
    expected = {
        1: "aa",
        2: "aa",
        6: "aa",
        7: "aa",
        8: "bb",
        9: "cc",
        21: "cc",
        None: "aa",
    }
    assert {
        row.doc_id: row.lang_pred
        for row in results
        if not row.ambiguous and row.doc_id != -3
    } == expected

    identified_df = drop_unidentified(docs, model)
    assert (
        get_physical_plan(identified_df).count("ArrowEvalPython") == 1
        and identified_df.dtypes == docs.dtypes
    )
    assert identified_df.collect() == [
        row[: len(docs.columns)] for row in results if not row.ambiguous
    ]


def test_handles_zero_or_one_training_language(spark):
    empty_df = documents(spark, [])
    untrained_model = train_language_model(empty_df)
    assert identify_language(empty_df, untrained_model).collect() == []
    assert untrained_model.identify("word", 0.05) == ("und", 0.0, True)
    unlabelled_df = documents(
        spark, [(1, "word", None), (2, "12", None), (3, None, None)]
    )
    assert [
        row.doc_id
        for row in drop_unidentified(
            unlabelled_df, train_language_model(unlabelled_df)
        ).collect()
    ] == [1]
    assert fit([("aa", "word")]).identify("other", 0.05) == ("aa", 1.0, False)
