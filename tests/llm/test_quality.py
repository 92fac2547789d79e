import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    assert_native_plan,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tillhouse.llm.quality import (
    jensen_shannon_distance,
    build_language_profiles,
    score_quality,
)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang) for lang in SYLLABLES for n in range(20)
    ] + [(99, "too few words", "dd")]
    return build_language_profiles(
        documents(spark, rows + make_edge_case_rows(), clashing=True)
    )


def test_language_profiles_contain_function_words(references):
    assert {
        lang: set(profile.common_words) for lang, profile in references.items()
    } == {lang: set(syllables) for lang, syllables in SYLLABLES.items()}
    for profile in references.values():
        assert (sum(profile.class_shares), sum(profile.word_shares)) == pytest.approx(
            (1, 1)
        )
        assert profile.word_shares[-1] == pytest.approx(2 / 3, abs=0.03)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([3, 3], [0.5, 0.5]), ([9, 0], [0.0, 1.0]), ([4, 0], [0.5, 0.5])]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_counts_match_python_reference_on_random_and_edge_case_rows(spark, references):
    rng = random.Random(10)
    fragments = [
        "a",
        "b",
        "A",
        "#",
        "<&>",
        "😀",
        " ",
        "1",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.choice((3, 9, 400)))))
        for n in range(200)
    ]
    half_repeated = " ".join(f"w{n}" for n in range(30)) + " x" * 30
    rows += [
        (200, half_repeated),
        (201, f"{half_repeated} x"),
        (202, "a a a"),
        (203, "a a a a"),
        (204, "ha " * 50_000),
    ]
    scored_df = score_quality(
        documents(spark, rows + make_edge_case_rows(), clashing=True), references
    )
    actual = scored_df.collect()
    assert_native_plan(scored_df)
    assert_columns_preserved(actual)
    assert "Exchange" not in get_physical_plan(scored_df) and len(actual) == len(
        rows + make_edge_case_rows()
    )
    for row in actual:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert counts == compute_expected_counts(row.text) and row.kept in (
            (False,) if row.base_failed else (False, True)
        )
        assert (row.word_distance is None) == (row.n_words < 50)


def test_keeps_prose_and_rejects_out_of_distribution_text(spark, references):
    # The low-quality samples are synthetic.
    text = generate_text(77, 400)
    low_quality = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(word for word in text.split() if len(word) > 2),
    ]
    low_quality += [
        " ".join(str(7 * n) for n in range(400)),
        generate_text(77, 400, "bb"),
    ]
    labels = [(lang, label) for lang in SYLLABLES for label in (lang, None, "zz")]
    high_quality = [
        (generate_text(n, 50 + 9 * n, lang), label)
        for n in range(30)
        for lang, label in labels
    ]
    rows = [(0, sample, "aa") for sample in low_quality] + [
        (1, *sample) for sample in high_quality
    ]
    actual = score_quality(documents(spark, rows), references).collect()
    assert {(row.doc_id, row.base_failed, row.kept) for row in actual} == {
        (0, False, False),
        (1, False, True),
    }


def test_handles_empty_input_and_missing_profiles(spark):
    empty_df = documents(spark, [])
    assert (
        build_language_profiles(empty_df) == {}
        and score_quality(empty_df, {}).collect() == []
    )
    row = score_quality(documents(spark, [(1, generate_text(1, 80))]), {}).first()
    assert (row.kept, row.class_distance, row.word_distance) == (True, None, None)
