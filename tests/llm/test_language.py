import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextshelf.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    NGrams,
    character_ngrams,
    surprisals,
)
from nextshelf.llm.language import LanguageIdentifier
from nextshelf.llm.queries import language_predictions
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic languages, each with its own syllable set.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ein ung ö ber ta",
    "cc": "жи ра но ску ве",
}


def reference_ngrams(text):
    padded = " " * (ORDER - 1) + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def fit_reference_model(texts):
    """Fit a reference Kneser-Ney model and return a function mapping an n-gram to its surprisal in bits."""
    counts_by_order = [
        Counter(ngram for text in texts for ngram in reference_ngrams(text))
    ]
    while len(counts_by_order) < ORDER:
        counts_by_order.insert(
            0, Counter(longer_ngram[1:] for longer_ngram in counts_by_order[0])
        )

    def compute_surprisal(ngram):
        probability = 2.0**-SYMBOL_BITS
        for order, counts in enumerate(counts_by_order, 1):
            count_freqs, suffix = Counter(counts.values()), ngram[-order:]
            discount = (
                count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                if count_freqs[1] and count_freqs[2]
                else 0.75
            )
            if context_counts := [
                count for other, count in counts.items() if other[:-1] == suffix[:-1]
            ]:
                probability = (
                    max(counts[suffix] - discount, 0)
                    + discount * len(context_counts) * probability
                ) / sum(context_counts)
        return -math.log2(probability)

    return compute_surprisal


def fit_identifier(spark, rows, **fit_kwargs):
    return LanguageIdentifier.fit(
        spark.createDataFrame(rows, "text string, lang string"), **fit_kwargs
    )


def predict_languages(spark, identifier, texts):
    rows = collect_by_doc_id(
        with_conflicting_columns(documents(spark, texts)).select(
            "doc_id", identifier.predict("text").alias("of")
        )
    )
    return [rows[doc_id].of for doc_id in range(len(texts))]


def test_ngrams_keep_only_letters_and_collapse_separators():
    lengths, ngrams = character_ngrams(pa.array(["  Ab, 12 c!", None, "?", "ab c"]))
    assert (
        lengths.tolist() == [5, 0, 0, 5]
        and ngrams.keys[:5].tolist() == ngrams.keys[5:].tolist()
    )


def test_letters_map_to_distinct_symbols():
    letters = [
        letter
        for letter in map(chr, range(0x110000))
        if letter.isalpha() and letter == letter.lower()
    ]
    _, ngrams = character_ngrams(pa.array(["".join(letters)]))
    assert all(
        len(ngrams.endings(order).distinct()[0].symbols) == len(letters) + 1
        for order in range(1, ORDER + 1)
    )


def test_predictions_match_reference_kneser_ney_and_probabilities_sum_to_one(spark):
    train_texts = {
        lang: [generate_prose(seed, 40, syllables) for seed in range(8)]
        for lang, syllables in SYLLABLES.items()
    }
    train_texts["ab"] = train_texts["aa"]
    identifier = fit_identifier(
        spark, [(text, lang) for lang, texts in train_texts.items() for text in texts]
    )
    models = {lang: fit_reference_model(texts) for lang, texts in train_texts.items()}
    test_texts = [
        *(generate_prose(99, 6, syllables) for syllables in SYLLABLES.values()),
        "Unseen 漢字, ta ta!",
    ]
    for text, row in zip(test_texts, predict_languages(spark, identifier, test_texts)):
        min_cross_entropy, lang = min(
            (np.mean(list(map(model, reference_ngrams(text)))), lang)
            for lang, model in models.items()
        )
        assert (row.lang_pred, row.cross_entropy) == (
            lang,
            pytest.approx(min_cross_entropy, abs=1e-4),
        ) and lang != "ab"

    context = character_ngrams(pa.array(test_texts))[1].contexts[6]
    continuations = NGrams(np.full(2**SYMBOL_BITS, context), np.arange(2**SYMBOL_BITS))
    assert np.exp2(
        -surprisals(identifier.models[:1], continuations)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_retains_all_ngrams_of_capped_samples_for_100_languages(spark):
    rows = [(generate_prose(i, 400), f"l{i:03d}") for i in range(100)]
    majority_rows = [(chr(0x4E00 + i), "many") for i in range(2000)]
    *models, downsampled_model = fit_identifier(
        spark, rows + majority_rows, max_texts=200
    ).models
    for model, (text, _) in zip(models, rows, strict=True):
        assert len(model.masses.hashes) == len(
            {
                ngram[start:]
                for ngram in reference_ngrams(text)
                for start in range(ORDER)
            }
        )
    assert 150 < len(downsampled_model.masses.hashes) / 7 < 250


def test_classifies_held_out_sample_documents(spark, sample_dir):
    rows = collect_by_doc_id(language_predictions(spark, sample_dir))
    labels = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "lang"]
    ).to_pylist()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    held_out = [
        (rows[doc["doc_id"]], doc["lang"])
        for doc in labels
        if rows[doc["doc_id"]].held_out
    ]
    assert np.mean([row.lang_pred == lang for row, lang in held_out]) > 0.98
    assert np.mean([row.rejected for row, _ in held_out]) < 0.05 and all(
        0 <= row.score <= 1 for row in rows.values()
    )


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(spark):
    rows = [
        (generate_prose(seed, 5 + seed % 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(300)
    ]
    rows += [(None, "aa"), ("", "bb"), ("unlabelled", None), rows[0]]
    identifier = LanguageIdentifier.fit(
        with_conflicting_columns(
            spark.createDataFrame(rows, "text string, lang string")
        )
    )
    known_lang_texts = [
        generate_prose(1000, 20, syllables).upper() for syllables in SYLLABLES.values()
    ] + [generate_prose(1, 400_000, SYLLABLES["aa"])]
    predictions = predict_languages(
        spark,
        identifier,
        [*known_lang_texts, generate_prose(0, 30, "wy xq zz pf"), None, "", "12 + 3!"],
    )
    assert [(row.lang_pred, row.rejected) for row in predictions[:4]] == [
        (lang, False) for lang in (*SYLLABLES, "aa")
    ]
    assert all(row.score > 0.9 for row in predictions[:4])
    assert predictions[4].rejected and predictions[4].lang_pred in SYLLABLES
    assert list(map(tuple, predictions[5:])) == [("und", 0.0, None, True)] * 3


def test_fits_one_text_per_language_and_predicts_undetermined_when_untrained(spark):
    rows = [
        (generate_prose(0, 50, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ] + [("123", "no letters")]
    train_df = spark.createDataFrame(rows, "text string, lang string")
    test_texts = [generate_prose(1, 20, syllables) for syllables in SYLLABLES.values()]
    assert [
        row.lang_pred
        for row in predict_languages(
            spark, LanguageIdentifier.fit(train_df), test_texts
        )
    ] == list(SYLLABLES)

    untrained = LanguageIdentifier.fit(train_df.limit(0))
    assert {
        row.lang_pred for row in predict_languages(spark, untrained, test_texts)
    } == {"und"}
    assert predict_languages(spark, untrained, []) == []
