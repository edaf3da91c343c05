"""Language identification: predict the language whose character model has the lowest cross-entropy on a text.

A tenth of the labelled texts is also scored as a held-out fold, by models trained without it. Those
scores calibrate the confidence and the cross-entropy threshold above which a text is rejected as
matching none of the known languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrow import from_matrix, numbers, offsets
from nextshelf.functions.columns import ColumnOrName, array_literal
from nextshelf.functions.draws import uniform
from nextshelf.llm.batches import map_texts, split_text_batches
from nextshelf.llm.kneser_ney import (
    CharacterModel,
    character_ngrams,
    estimate_models,
    surprisals,
)
from nextshelf.llm.scratch import ScratchDirectory

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 8
# Beyond this many symbols, variation in cross-entropy comes from the topic rather than sampling noise.
_SETTLED_SYMBOLS = 400
_INVERSE_TEMPERATURES = 2.0 ** np.arange(-5, 3.1, 0.5)
_SLICE_BYTES = 2**21
_COUNTS_SCHEMA = "model long, context long, symbol int, count long"
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    models: list[CharacterModel]
    # Per language: the median cross-entropy, and the rejection threshold for the length-scaled excess over it.
    usual_bits: np.ndarray
    allowed_excess: np.ndarray
    # Inverse temperature that converts cross-entropy differences to log odds.
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_texts: int = 100_000,
        false_reject_rate: float = 0.01,
    ) -> LanguageIdentifier:
        """Train on rows with a ``text`` and a non-null ``lang``. Other columns are ignored; duplicates are kept.

        To bound model size, a language with over ``max_texts`` rows is downsampled to about that many
        by text hash. About ``false_reject_rate`` of the texts in a known language will be rejected,
        or none if the language has too few labelled texts to calibrate a threshold.
        """
        labelled = labelled.filter(F.col("lang").isNotNull()).select("lang", "text")
        text_counts = dict(
            sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        )
        languages = list(text_counts)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        untrained = cls(
            languages, [], np.zeros(len(languages)), np.full(len(languages), np.inf)
        )
        if not languages:
            return untrained

        language_index = (
            F.array_position(array_literal(languages, "string"), F.col("lang")) - 1
        )
        is_calibration = F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0
        if max(text_counts.values()) > max_texts:
            sample_fractions = array_literal(
                [max_texts / n_texts for n_texts in text_counts.values()], "double"
            )
            labelled = labelled.filter(
                uniform("language sample", 0, "text") < sample_fractions[language_index]
            )
        texts = labelled.select(
            "text", language_index.alias("language"), is_calibration.alias("calibrates")
        )
        with ScratchDirectory(labelled.sparkSession, "language") as scratch:
            counts = texts.mapInArrow(
                partial(_count_ngrams, len(languages)), _COUNTS_SCHEMA
            )
            counts = scratch.store(
                counts.groupBy("model", "context", "symbol").agg(
                    F.sum("count").alias("count")
                )
            )
            models = estimate_models(counts, 2 * len(languages))
            holdout_identifier = replace(untrained, models=models[len(languages) :])
            calibrated = holdout_identifier._calibrated(
                texts.filter("calibrates"), false_reject_rate, scratch
            )
        return replace(calibrated, models=models[: len(languages)])

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits, and ``rejected``.

        A rejected text still reports the closest language, and ties are broken alphabetically.
        Null texts, texts without letters, and all texts if there was no training data are rejected
        as ``und`` with a score of 0. Each text is scored in full, independently and without a shuffle.
        """
        return map_texts(text, self._predictions, _PREDICTION_SCHEMA, self._slice_bytes)

    @property
    def _slice_bytes(self) -> int:
        """The slice size, reduced for many languages as scoring stores a value per language and distinct n-gram."""
        return _SLICE_BYTES // max(1, len(self.languages) // 8)

    def _predictions(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        min_entropy = np.full(len(texts), np.nan)
        rejected = np.ones(len(texts), bool)
        if self.languages:
            rows, lengths, entropies = self._cross_entropies(texts)
            best = entropies.argmin(axis=1)
            labels[rows], min_entropy[rows] = np.array(self.languages, object)[
                best
            ], entropies.min(axis=1)
            score[rows] = np.exp(
                _log_posteriors(entropies, lengths, self.sharpness).max(axis=1)
            )
            excess = (min_entropy[rows] - self.usual_bits[best]) * np.sqrt(
                np.minimum(lengths, _SETTLED_SYMBOLS)
            )
            rejected[rows] = excess > self.allowed_excess[best]
        columns = [
            pa.array(labels, pa.string()),
            score,
            pa.array(min_entropy, mask=np.isnan(min_entropy)),
            rejected,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "cross_entropy", "rejected"]
        )

    def _cross_entropies(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of texts with letters, their symbol counts, and their bits per symbol in each language."""
        lengths, ngrams = character_ngrams(texts)
        rows, (distinct, inverse) = np.flatnonzero(lengths), ngrams.distinct()
        totals = [
            np.add.reduceat(bits[inverse], offsets(lengths)[rows])
            for bits in surprisals(self.models, distinct)
        ]
        return rows, lengths[rows], np.stack(totals, axis=1) / lengths[rows, None]

    def _calibrated(
        self, texts: DataFrame, false_reject_rate: float, scratch: ScratchDirectory
    ) -> LanguageIdentifier:
        schema = "language long, length long, bits double, losses array<double>, flat_losses array<double>"
        scored = scratch.store(texts.mapInArrow(self._score_labelled, schema))
        losses = scored.select(
            F.posexplode(F.arrays_zip("losses", "flat_losses")).alias("choice", "of")
        )
        # Add one pseudo-observation with a uniform label distribution to avoid overconfidence on an error-free fold.
        losses = losses.groupBy("choice").agg(
            (F.sum("of.losses") + F.avg("of.flat_losses")).alias("loss")
        )
        best = losses.orderBy("loss", "choice").first()

        median_bits = self.usual_bits.copy()
        allowed_excess = self.allowed_excess.copy()
        for language, median in (
            scored.groupBy("language").agg(F.percentile_approx("bits", 0.5)).collect()
        ):
            median_bits[language] = median
        baseline = array_literal(median_bits.tolist(), "double")[F.col("language")]
        excess = (F.col("bits") - baseline) * F.sqrt(
            F.least("length", F.lit(_SETTLED_SYMBOLS))
        )
        thresholds = scored.groupBy("language").agg(
            F.percentile_approx(excess, 1 - false_reject_rate), F.count("*")
        )
        for language, threshold, count in thresholds.collect():
            if count >= _MIN_CALIBRATION_TEXTS:
                # A small sample's maximum underestimates a high quantile, so extrapolate with an exponential tail.
                allowed_excess[language] = threshold * max(
                    1, np.log(2 * false_reject_rate) / np.log(2 / count)
                )
        inv_temp = _INVERSE_TEMPERATURES[best["choice"]] if best else self.sharpness
        return replace(
            self,
            usual_bits=median_bits,
            allowed_excess=allowed_excess,
            sharpness=inv_temp,
        )

    def _score_labelled(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "text", self._slice_bytes):
            rows, lengths, entropies = self._cross_entropies(batch["text"])
            label_indices = np.arange(len(rows)), numbers(batch["language"])[rows]
            losses = np.stack(
                [
                    -_log_posteriors(entropies, lengths, inv_temp)
                    for inv_temp in _INVERSE_TEMPERATURES
                ],
                axis=2,
            )
            yield pa.record_batch(
                {
                    "language": label_indices[1],
                    "length": lengths,
                    "bits": entropies[label_indices],
                    "losses": from_matrix(losses[label_indices]),
                    "flat_losses": from_matrix(losses.mean(axis=1)),
                }
            )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inv_temp: float
) -> np.ndarray:
    """Return log posteriors, scaling logits by sqrt(length) as the standard error of a mean shrinks at that rate."""
    logits = (
        inv_temp
        * np.sqrt(lengths)[:, None]
        * (entropies.min(axis=1, keepdims=True) - entropies)
    )
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _count_ngrams(
    n_languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams for model ``language`` (all texts) and model ``language + n_languages`` (no calibration texts)."""
    for batch in batches:
        groups = 2 * numbers(batch["language"]) + numbers(batch["calibrates"])
        for group in np.unique(groups).tolist():
            language, is_calibration = divmod(group, 2)
            for batch_slice in split_text_batches(
                [batch.filter(groups == group)], "text", _SLICE_BYTES
            ):
                ngrams, inverse = character_ngrams(batch_slice["text"])[1].distinct()
                columns = {
                    "context": ngrams.contexts,
                    "symbol": ngrams.symbols,
                    "count": np.bincount(inverse),
                }
                for model_id in (
                    [language] if is_calibration else [language, language + n_languages]
                ):
                    yield pa.record_batch(
                        {"model": np.full(len(ngrams.symbols), model_id)} | columns
                    )
