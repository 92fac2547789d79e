"""Language identification with error-correcting output codes.

Each language has a binary codeword. For each bit, a linear classifier on byte n-grams separates the languages with that
bit set from the rest. Codewords are far apart, so the nearest one is still correct when several classifiers are wrong.
Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): each bit is weighted by its accuracy on each language.
A text that is almost equally close to two codewords is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.documents import text_or_empty, unpack_row, pack_row
from tillhouse.llm.expressions import uniform_hash, with_computed_columns
from tillhouse.operators.merge import first_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_FEATURE_BITS = 13
_LONGEST_NGRAM = 4
_PIECE_BYTES = 1 << 20
_RIDGE_PENALTY = 0.1
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_EXCERPT_CHARACTERS = (20, 40, 80, 160)
_SHARPNESS = 4.0
_LETTER_PATTERN = r"\p{L}"
# Map ASCII bytes other than lowercase letters to spaces. Non-ASCII bytes are preserved.
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).islower() else 32 for byte in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codes`` and ``reliability`` have shape (languages, bits), and ``weights`` has shape (features, bits).
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of the classifier margins against each codeword."""
        return (self.reliability * np.exp(-self.codes * margins)).sum(axis=1)

    def identify(self, text: str, min_gap: float) -> tuple[str, float, bool]:
        """Return the predicted language, its score, and whether the two lowest losses are within ``min_gap``."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        losses = self.losses(ngram_profile(text) @ self.weights)
        loss_gaps = np.sort(losses) - losses.min()
        score = 1 / np.exp(-_SHARPNESS * loss_gaps).sum()
        return (
            self.languages[losses.argmin()],
            float(score),
            bool((loss_gaps[1:] < min_gap).any()),
        )


def train_language_model(
    labelled_docs: DataFrame, max_samples: int = 800, max_chars: int = 4000
) -> LanguageModel:
    """Train a model on the rows that have a ``lang`` label and at least one letter in ``text``.

    Uses up to ``max_samples`` distinct texts, but at least one per language, each truncated to ``max_chars``. Sampling
    is by text hash with an equal quota per language, so it is independent of duplicates, ids and partitioning.
    Returns a model with no languages if no rows qualify. Raises ``ValueError`` above ``MAX_LANGUAGES`` languages.
    """
    valid_docs = (
        labelled_docs.select(
            F.col("lang").cast("string").alias("lang"), text_or_empty()
        )
        .where(F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
        .withColumn("lot", uniform_hash("text"))
    )
    counts_by_lang = dict(
        valid_docs.groupBy("lang")
        .agg(F.count_distinct("lot"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not counts_by_lang:
        return fit([])
    quota = max(max_samples // len(counts_by_lang), 1)
    n_texts = F.create_map(
        *(F.lit(value) for entry in counts_by_lang.items() for value in entry)
    )[F.col("lang")]
    sampled_docs = (
        valid_docs.where(F.col("lot") * n_texts < 2 * quota + 20)
        .withColumn("text", F.left("text", F.lit(max_chars)))
        .distinct()
    )
    return fit(
        sorted(
            first_per_key(sampled_docs, ["lang"], ["lot"], quota)
            .select("lang", "text")
            .collect()
        )
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, a ``score`` from 0 to 1 and an ``ambiguous`` flag, based only on the full ``text``.

    Texts that are null, empty or have no letters are labelled 'und' with score 0 and flagged as ambiguous, as are all
    texts if the model has no languages. Ties resolve to the first language by code point and are also ambiguous. Long
    texts are processed in chunks. Rows, including duplicates, are scored independently without a shuffle. Empty input
    returns an empty DataFrame.
    """

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                model.identify(text.as_py().decode(errors="replace"), min_gap)
                for text in texts
            ],
            _PREDICTION_TYPE,
        )

    predictions = docs.select(
        pack_row(), predict_language(text_or_empty().cast("binary")).alias("found")
    )
    return unpack_row(
        with_computed_columns(predictions, verdict=F.col("found")).select(
            "row", "verdict.*"
        ),
        *_PREDICTION_TYPE.names,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.05
) -> DataFrame:
    """Return the rows, unchanged, for which ``identify_language`` makes an unambiguous prediction.

    A model with no languages cannot classify anything, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(_LETTER_PATTERN))
    return unpack_row(
        identify_language(docs.select(pack_row(), "text"), model, min_gap).where(
            "NOT ambiguous"
        )
    )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return a code matrix of -1 and 1 with one row per language.

    Uses an exhaustive code for a small number of languages, and otherwise the best separated of many random codes.
    """
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = [
            split
            for split in product((1, -1), repeat=n_languages)
            if -1 in split and split[0] == 1
        ]
        return np.array(splits, float).reshape(len(splits), n_languages).T
    n_bits = 10 * (n_languages - 1).bit_length()
    balanced_code = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], n_bits)
    rng = np.random.default_rng(n_languages)
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)),
        key=lambda code: np.triu(code @ code.T, 1).max(),
    )


def ngram_profile(text: str) -> np.ndarray:
    """Return a unit vector of hashed byte n-gram frequencies, square-root scaled to downweight repeated words."""
    data = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTER_BYTES), np.uint8
    )
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for start in range(0, len(data), _PIECE_BYTES):
        chunk = data[start : start + _PIECE_BYTES + _LONGEST_NGRAM - 1]
        hashes = np.zeros(len(chunk) + 1, np.uint32)
        features = []
        for offset in range(_LONGEST_NGRAM):
            hashes = (hashes[:-1] + chunk[offset:]) * np.uint32(0x9E3779B1)
            features.append(hashes[:_PIECE_BYTES] >> (32 - _FEATURE_BITS))
        counts += np.bincount(np.concatenate(features), minlength=len(counts))
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def fit(samples: list[tuple[str, str]]) -> LanguageModel:
    """Fit all bit classifiers at once by ridge regression on (language, text) pairs.

    The training set is augmented with a short excerpt of each text, since short texts are the hardest to classify.
    Leave-one-out margins from the regression estimate each bit's reliability for each language.
    """
    examples = list(samples)
    for i, (language, text) in enumerate(samples):
        examples.append(
            (
                language,
                text[len(text) // 2 :][
                    : _EXCERPT_CHARACTERS[i % len(_EXCERPT_CHARACTERS)]
                ],
            )
        )
    languages = sorted({language for language, _ in samples})
    labels = np.array([languages.index(language) for language, _ in examples], int)
    codes = generate_codewords(len(languages))
    profiles = np.empty((len(examples), 1 << _FEATURE_BITS), np.float32)
    for profile, (_, text) in zip(profiles, examples):
        profile[:] = ngram_profile(text)

    gram_inverse = np.linalg.inv(
        profiles @ profiles.T + _RIDGE_PENALTY * np.eye(len(examples), dtype=np.float32)
    )
    dual_coefs = gram_inverse @ codes[labels].astype(np.float32)
    is_correct = (codes[labels] - dual_coefs / np.diag(gram_inverse)[:, None]) * codes[
        labels
    ] > 0
    correct_counts = np.eye(len(languages))[labels].T @ is_correct + 1
    return LanguageModel(
        languages,
        codes,
        profiles.T @ dual_coefs,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )
