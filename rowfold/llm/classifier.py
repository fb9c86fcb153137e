"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

A text is represented as a set of hashed n-grams: one or two words, and one to three word shapes
such as `Aa,` or `A!`. Shapes let the model detect markup and all-caps text in unseen words. Each
binary feature is scaled by its log-count ratio between good and bad texts, and a linear model with
hinge loss is fitted to the scaled vectors.

Spark selects the labelled documents in one pass, counts all their n-grams, and scores the corpus.
Only the hinge-loss fit runs on the driver, using a sample with configurable size limits.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowfold.functions.sql import named
from rowfold.llm.hashing import (
    TEXT_AS_BINARY,
    hash_ngrams,
    hash_words,
    rebatch_by_size,
    rehash,
)
from rowfold.llm.linear import SparseVector, fit_hinge, fit_sigmoid, sigmoid
from rowfold.workspace import materialize

# Broadcast up to this many labels (about 40 bytes each); use a shuffle join above that.
_MOST_BROADCAST_LABELS = 1_000_000

# Maps each byte to its word-shape character; punctuation is left unchanged.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def ngram_features(text: bytes, bits: int) -> np.ndarray:
    """Hash a text's n-grams and log-scale length into distinct feature indexes of `bits` bits."""
    shape_chars = _deduplicate(
        np.frombuffer(text.translate(_CHAR_SHAPE_TABLE), np.uint8)
    )
    words, shape_hashes = hash_words([text, shape_chars.tobytes()])
    shapes = ~shape_hashes
    # Give a word a distinct shape when it repeats the previous word.
    shapes[1:] += words[1:] == words[:-1]
    ngrams = [
        *(hash_ngrams(words, length) for length in (1, 2)),
        *(hash_ngrams(shapes, length) for length in (1, 2, 3)),
        rehash(np.ones(1, np.uint64), len(words).bit_length()),
    ]
    indexes = (np.concatenate(ngrams) >> np.uint64(64 - bits)).astype(np.int32)
    return _deduplicate(np.sort(indexes))


def _deduplicate(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return values[is_run_start]


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute log(p / q) per feature from its bad (row 0) and good (row 1) document frequencies.

    p and q are the feature's smoothed shares of the good and bad counts. Each class is smoothed in
    proportion to its total count, so an unseen feature has ratio 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    log_q, log_p = np.log(counts / totals + 2 * smoothing / totals.sum())
    return log_p - log_q


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> SparseVector:
    """Scale binary features by their ratios and L2-normalize so long texts do not dominate."""
    values = ratios.take(features)
    return features, values / (np.sqrt(values @ values) or 1)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: a ratio and weight per feature and a bias, for any corpus size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        """Return the log odds that a text with these features is good."""
        indexes, values = _scale_features(features, self.ratios)
        return float(self.weights.take(indexes) @ values) + self.bias

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability, from 0 to 1, that `text` is good.

        The score depends only on the full text, so identical texts get identical scores. A null
        text is scored as empty.
        """
        return docs.withColumn("score", self._scores())

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least `min_score`, preserving all columns.

        A model with all-zero weights gives every text the same score, so it keeps all rows.
        """
        return docs.filter(self._scores() >= min_score) if self.weights.any() else docs

    def _scores(self) -> Column:
        bits = len(self.ratios).bit_length() - 1

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            margins = [
                self.margin(ngram_features(text.as_py(), bits)) for text in texts
            ]
            return pa.array(sigmoid(np.array(margins)))

        return score_texts(F.expr(TEXT_AS_BINARY))


@dataclass(frozen=True)
class QualityTrainer:
    """Trains a `QualityModel` with the given hyperparameters.

    Attributes:
        feature_bits: N-grams are hashed to 2 ** `feature_bits` features.
        smoothing: Average pseudocount added to each feature in each class.
        cost: Weight of the hinge loss relative to the regularization term.
        sample_rows: Maximum number of distinct labelled texts sampled for the hinge-loss fit.
        sample_bytes: Maximum total size of the sample in bytes. Texts are never truncated.
        folds: Number of cross-validation folds used to calibrate the scores.
    """

    feature_bits: int = 18
    smoothing: float = 1.0
    cost: float = 1.0
    sample_rows: int = 20_000
    sample_bytes: int = 24 << 20
    folds: int = 3

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Train on `docs` (`doc_id`, `text`) that have `labels` (`doc_id`, `label`: 1 or 0).

        Null labels and null ids are ignored, and conflicting labels resolve to 0. Duplicate rows
        all count toward the ratios but are deduplicated in the sample. With fewer than two classes,
        every text gets the same score: the smoothed fraction of good examples. Training is
        deterministic.
        """
        doc_labels = labels.filter("label IS NOT NULL").groupBy("doc_id")
        doc_labels = doc_labels.agg(*named(good="min(int(label)) > 0"))
        if doc_labels.count() <= _MOST_BROADCAST_LABELS:
            doc_labels = F.broadcast(doc_labels)
        examples = (
            docs.selectExpr("doc_id", TEXT_AS_BINARY)
            .join(doc_labels, "doc_id")
            .drop("doc_id")
        )
        examples = materialize(examples, "labelled-texts")

        counts = self._count_features(examples)
        features, is_good = self._sample(examples)
        if len(set(is_good.tolist())) < 2:
            odds = (is_good.sum() + 1) / ((~is_good).sum() + 1)
            return QualityModel(*np.zeros(counts.shape), float(np.log(odds)))
        model = self._fit_margins(counts, features, is_good)
        slope, intercept = fit_sigmoid(
            self._unseen_margins(counts, features, is_good), is_good
        )
        return QualityModel(
            model.ratios, slope * model.weights, slope * model.bias + intercept
        )

    def _count_features(self, examples: DataFrame) -> np.ndarray:
        """Count the bad and good texts with each feature, pre-aggregating before the shuffle."""
        bits = self.feature_bits

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, 1 << bits), np.int64)
            for chunk in rebatch_by_size(batches):
                for text, is_good in zip(
                    chunk["text"].to_pylist(), chunk["good"].to_pylist()
                ):
                    counts[int(is_good)][ngram_features(text, bits)] += 1
            seen = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch([seen, *counts[:, seen]], ["feature", "bad", "good"])

        partial_counts = examples.mapInArrow(
            count_partition, "feature bigint, bad bigint, good bigint"
        )
        totals = (
            partial_counts.groupBy("feature")
            .agg(*named(bad="sum(bad)", good="sum(good)"))
            .toArrow()
        )
        counts = np.zeros((2, 1 << bits), np.int64)
        features, bad_counts, good_counts = (
            column.to_numpy() for column in totals.columns
        )
        counts[:, features] = bad_counts, good_counts
        return counts

    def _sample(self, examples: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
        """Return features and labels of the lowest-hash distinct examples within the limits."""
        candidates = examples.filter(f"length(text) <= {self.sample_bytes}")
        candidates = candidates.selectExpr("*", "xxhash64(text, good) AS draw")
        max_hash = self._last_draw(
            candidates.selectExpr("draw", "length(text) AS size").distinct()
        )
        bits = self.feature_bits

        @F.arrow_udf("binary")
        def extract_features(texts: pa.Array) -> pa.Array:
            serialized = [
                ngram_features(text.as_py(), bits).tobytes() for text in texts
            ]
            return pa.array(serialized, pa.binary())

        sample = candidates.filter(F.col("draw") <= max_hash).distinct()
        sample = sample.select(
            "draw", "good", extract_features("text").alias("features")
        ).toArrow()
        is_good = np.array(sample["good"].to_pylist(), bool)
        order = np.lexsort([sample["draw"].to_numpy(), is_good])
        features = [
            np.frombuffer(sample["features"][i].as_buffer(), np.int32) for i in order
        ]
        return features, is_good[order]

    def _last_draw(self, hashes: DataFrame) -> int | None:
        """Return the highest hash that keeps the sample within its row and byte limits.

        Hashes are uniform, so only the range holding about twice the required rows is sorted.
        """
        fraction = min(1, (2 * self.sample_rows + 100) / (hashes.count() + 1))
        lowest_hashes = hashes.filter(f"draw <= {(fraction - 0.5) * 2**64}D").orderBy(
            "draw"
        )
        fits_expr = f"sum(size) OVER (ORDER BY draw) <= {self.sample_bytes} AS fits"
        within_limits = (
            lowest_hashes.limit(self.sample_rows)
            .selectExpr("draw", fits_expr)
            .filter("fits")
        )
        return within_limits.selectExpr("max(draw)").first()[0]

    def _fit_margins(
        self, counts: np.ndarray, features: Sequence[np.ndarray], is_good: np.ndarray
    ) -> QualityModel:
        ratios = log_count_ratios(counts, self.smoothing).astype(np.float32)
        vectors = [_scale_features(indexes, ratios) for indexes in features]
        return QualityModel(
            ratios, *fit_hinge(vectors, is_good, len(ratios), self.cost)
        )

    def _unseen_margins(
        self, counts: np.ndarray, features: Sequence[np.ndarray], is_good: np.ndarray
    ) -> np.ndarray:
        """Compute out-of-fold margins, holding each fold out of both the counts and the fit."""
        margins = np.zeros(len(features))
        for fold in range(self.folds):
            held_out = np.arange(len(features)) % self.folds == fold
            train_counts = counts.copy()
            for i in np.flatnonzero(held_out):
                train_counts[int(is_good[i]), features[i]] -= 1
            model = self._fit_margins(
                train_counts, list(compress(features, ~held_out)), is_good[~held_out]
            )
            margins[held_out] = [
                model.margin(indexes) for indexes in compress(features, held_out)
            ]
        return margins
