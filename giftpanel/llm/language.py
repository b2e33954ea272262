"""Nearest-centroid language identification with multiple centroids per language.

Texts are represented as L2-normalised TF-IDF vectors over hashed character n-grams. Each language is clustered so that
different scripts or styles get separate centroids. A text is rejected if its distance to the nearest centroid is an
outlier among that language's training texts of similar length, since it is likely noise or an unseen language.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftpanel.errors import DataError
from giftpanel.llm.frames import map_slices, broadcast_by_value
from giftpanel.llm.words import lengths_to_offsets

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
# Caps the model size at 128 MB with four centroids per language.
MAX_LANGUAGES = 256

_FEATURE_BITS = 15
_N_FEATURES = 1 << _FEATURE_BITS
_N_BANDS = 33
_MIN_BAND_TEXTS = 8
_MIN_MARGIN = 0.1
_KMEANS_ITERATIONS = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``centroids`` has one column per entry in ``languages``. ``radii`` holds each language's rejection radii by length band.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: dict[str, np.ndarray]


def fit_languages(
    labelled_df: DataFrame, n_centroids: int = 4, texts_per_language: int = 2000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Centroids are fitted on a hash-based sample of at most ``texts_per_language`` distinct texts per language.
    IDF weights and rejection radii use all valid rows. If there are no valid rows, the model has no languages.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = valid_df.groupBy("lang").agg(
        F.count("*").alias("n"), F.count_distinct(F.xxhash64("text")).alias("n_texts")
    )
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise DataError(f"there are more than {MAX_LANGUAGES} language labels")
    idf = _compute_idf(valid_df, sum(lang_counts["n"].to_pylist()))

    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    sample_df = valid_df.join(
        F.broadcast(valid_df.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sample_df = (
        sample_df.filter(hash_fraction * F.col("n_texts") < texts_per_language)
        .select("lang", "text")
        .distinct()
    )
    centroid_table = (
        _fit_centroids(sample_df, idf, n_centroids, texts_per_language)
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    model = LanguageModel(
        idf, centroid_table["lang"].to_pylist(), np.ascontiguousarray(centroids.T), {}
    )
    return replace(model, radii=_fit_radii(_find_nearest_language(valid_df, model)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``nearest``, ``cosine``, ``rejected`` and ``language``.

    ``nearest`` is the language of the nearest centroid, with ties broken by name. ``language`` equals ``nearest``, or
    ``und`` if the text is rejected. If a text is null or has no letters, or the model has no languages, the row is
    rejected with cosine 0 and ``und`` in both columns. IDs do not affect predictions. Empty input yields an empty result.
    """
    scored_df = _find_nearest_language(docs.select("doc_id", "text"), model).drop(
        "band"
    )
    return scored_df.withColumn(
        "language", F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
    )


class _HashedNgrams:
    """Hashed character n-grams for a batch of texts, lowercased and with non-word runs collapsed to a single space."""

    def __init__(self, texts: pa.Array):
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in padded])
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        code_counts = np.bincount(codes)
        normalised_codes = np.zeros(len(code_counts), np.uint32)
        is_letter = np.zeros(len(code_counts), bool)
        for code in np.flatnonzero(code_counts):
            category = unicodedata.category(chr(code))[0]
            normalised_codes[code], is_letter[code] = (
                ord(chr(code).lower()[0]) * (category in "LM"),
                category == "L",
            )
        self.n_letters = np.add.reduceat(is_letter[codes], offsets[:-1], dtype=np.int64)

        codes = normalised_codes[codes]
        keep_mask = (codes != 0) | np.roll(codes != 0, 1)
        keep_mask[offsets[:-1]] = True
        key_type = np.min_scalar_type(len(padded) << _FEATURE_BITS)
        base_keys = np.arange(len(padded) + 1, dtype=key_type) << _FEATURE_BITS
        text_keys = np.repeat(
            base_keys[:-1], np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        )
        codes = codes[keep_mask] + 1
        keys = []
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for step in range(MAX_NGRAM_SIZE):
            hashes = ((hashes ^ hashes >> 15)[:-1] + codes[step:]) * _HASH_MULTIPLIER
            keys.append(
                (text_keys[step:] | hashes >> 32 - _FEATURE_BITS)[
                    text_keys[step:] == text_keys[: len(hashes)]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.features = (keys[run_starts] & _N_FEATURES - 1).astype(np.int32)
        self._counts = np.diff(run_starts, append=len(keys))
        self._bounds = np.searchsorted(keys[run_starts], base_keys)

    def vectors(self, idf: np.ndarray) -> Iterator[Vector]:
        """Yield the feature indices and L2-normalised TF-IDF weights of each text."""
        weights = (1 + np.log(self._counts, dtype=np.float32)) * idf[self.features]
        for start, end in pairwise(self._bounds):
            yield self.features[start:end], weights[start:end] / np.linalg.norm(
                weights[start:end]
            )


def _compute_idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    def count_features(batch: pa.RecordBatch) -> dict:
        counts = np.bincount(_HashedNgrams(batch["text"]).features)
        return {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = (
        map_slices(texts.select("text"), count_features, "feature long, n long")
        .groupBy("feature")
        .sum("n")
        .toArrow()
    )
    doc_frequencies = np.zeros(_N_FEATURES)
    doc_frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, n_centroids: int, texts_per_language: int
) -> DataFrame:
    def vectorise_batch(batch: pa.RecordBatch) -> dict:
        features, weights = zip(*_HashedNgrams(batch["text"]).vectors(idf))
        return {
            "lang": batch["lang"],
            "draw": batch["draw"],
            "features": features,
            "weights": weights,
        }

    def cluster_language(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        vectors = list(zip(sample["features"].to_numpy(), sample["weights"].to_numpy()))
        centroids = _spherical_k_means(vectors, n_centroids)
        return pa.table(
            {"lang": sample["lang"][: len(centroids)], "centroid": list(centroids)}
        )

    schema = "lang string, draw long, features array<int>, weights array<float>"
    return (
        map_slices(
            sample_df.withColumn("draw", F.xxhash64("text")), vectorise_batch, schema
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= texts_per_language)
        .groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroid array<float>")
    )


def _spherical_k_means(vectors: list[Vector], k: int) -> np.ndarray:
    """Return up to ``k`` unit-norm centroids. Initialisation is round-robin and assumes randomly ordered vectors."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((k, _N_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            np.argmax(centroids.take(features, axis=1) @ weights)
            for features, weights in vectors
        ]
    return centroids


def _find_nearest_language(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the ``text`` column of a two-column DataFrame, passing the first column through unchanged."""
    model_bc = broadcast_by_value(texts.sparkSession, model)
    key_col, key_type = texts.dtypes[0]

    def classify(
        model: LanguageModel, vector: Vector, band: int
    ) -> tuple[str, float, bool]:
        if not (band and model.languages):
            return UNDETERMINED, 0.0, True
        cosines = vector[1] @ model.centroids.take(vector[0], axis=0)
        language = model.languages[cosines.argmax()]
        cosine = min(round(float(cosines.max()), 6), 1.0)
        return (
            language,
            cosine,
            language in model.radii and bool(1 - cosine > model.radii[language][band]),
        )

    def score_batch(batch: pa.RecordBatch) -> dict:
        ngrams = _HashedNgrams(batch["text"])
        bands = [n.bit_length() for n in ngrams.n_letters.tolist()]
        predictions = [
            classify(model_bc.value, *args)
            for args in zip(ngrams.vectors(model_bc.value.idf), bands)
        ]
        return {key_col: batch[key_col], "band": bands} | dict(
            zip(("nearest", "cosine", "rejected"), zip(*predictions))
        )

    return map_slices(
        texts,
        score_batch,
        f"{key_col} {key_type}, nearest string, cosine double, rejected boolean, band int",
    )


def _fit_radii(scored_df: DataFrame) -> dict[str, np.ndarray]:
    """Compute rejection radii as Tukey's outer fence of the training distances, per language and log2 length band.

    Short texts are further from every centroid, so the radius depends on length. A band with too few texts inherits
    the radius of the next shorter band, and texts below the shortest fitted band are never rejected.
    """
    quartiles = (
        scored_df.filter(F.col("lang") == F.col("nearest"))
        .groupBy("lang", "band", F.round(1 - F.col("cosine"), 3).alias("distance"))
        .count()
        .groupBy("lang", "band")
        .agg(
            F.percentile("distance", [0.25, 0.75], F.col("count")),
            F.sum("count").alias("n"),
        )
        .filter(F.col("n") >= _MIN_BAND_TEXTS)
    )
    radii = {}
    for language, band, (q1, q3), _ in sorted(quartiles.collect()):
        radii.setdefault(language, np.ones(_N_BANDS))[band:] = q3 + max(
            3 * (q3 - q1), _MIN_MARGIN
        )
    return radii
