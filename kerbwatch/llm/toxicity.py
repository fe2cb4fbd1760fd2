"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Each window of a
document is compressed with both, and its *gain* is the number of bytes the toxic dictionary saves
over the ordinary one. Gains are filtered by a calibrated threshold, and logistic regression
converts their density into a probability.

Toxic and ordinary texts share most of their vocabulary, and zstandard's built-in trainer fills both
dictionaries with it. This trainer uses only discriminative byte n-grams, so a class with none in
the sample gets an empty dictionary.
"""

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, lit, rank, xxhash64

from kerbwatch.llm import arrays
from kerbwatch.llm.rows import repartition_if_small, text_or_empty

log = logging.getLogger(__name__)

WINDOW_BYTES = 256
DICTIONARY_BYTES = 1 << 15

_WINDOW_OVERLAP = 16
_PASSAGE_WINDOWS = 8
# Smoothing added to the text length, so that one match can't dominate a short text's density.
_PRIOR_BYTES = 256
_MATCH_BYTES = 7
# A discriminative n-gram needs this frequency ratio between classes, and this log-likelihood ratio
# on its document frequencies. Both were chosen by cross-validation on training rows.
_MIN_RATIO, _MIN_EVIDENCE = 25, 12
# Maximum example length, as a multiple of the class median or the window size, whichever is larger.
_MAX_LENGTH_RATIO = 32
_FOLDS = 5
_PART_BITS = 3
_THRESHOLDS = range(1, 8)
_RIDGE_PENALTY = 0.05
_SKETCH_SHINGLES = 16
# Neither byte occurs in normalised text. The trailer stops zstandard from storing a window
# uncompressed when the saving is small, which would hide small gains.
_FILLER, _TRAILER = b"\1", bytes(32)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class compression dictionaries, a gain threshold and logistic regression weights."""

    ordinary: bytes
    toxic: bytes
    threshold: int
    weights: tuple[float, ...]

    def score(self, text: Column | str = "text") -> Column:
        """Return a text's toxicity probability, using all its windows. Null is treated as empty."""

        @arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _CompressionGainScorer(self.ordinary, self.toxic)
            for batch in batches:
                texts = (_normalise_text(text.as_py()) for text in batch)
                features = [
                    _extract_features(scorer.gains(text), len(text), self.threshold)
                    for text in texts
                ]
                yield pa.array(
                    _logistic(
                        np.reshape(features, (-1, len(self.weights))) @ self.weights
                    )
                )

        return scores(text_or_empty(text).cast("binary"))


def train_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 8 << 20
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Each class is sampled by ID hash, up to ``max_rows`` whole texts and ``max_bytes`` in total.
    Texts far longer than the rest of their class are excluded, as they would exhaust the budget
    and dominate the sample. Null IDs and labels are ignored, an ID with both labels is treated as
    toxic, and duplicates and near-duplicates are counted once. Unless both classes have examples,
    every text scores below 0.5.
    """
    model = _fit_model(_sample_by_class(docs, labels, max_rows, max_bytes))
    if not model.ordinary and not model.toxic:
        log.warning(
            "nothing in the examples sets toxic texts apart, so all texts will score alike"
        )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for each row. The score depends only on the text."""
    return repartition_if_small(docs).select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, score_threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``score_threshold``, unchanged.

    Each row is scored on its own text, even if its ID is null or duplicated. Null texts are
    treated as empty. An empty input produces an empty result.
    """
    return repartition_if_small(docs).filter(model.score() < score_threshold)


def _fit_model(sample: list) -> ToxicityModel:
    texts = [_normalise_text(bytes(row.text)) for row in sample]
    is_novel = list(_flag_novel_texts(texts))
    texts, sample = list(compress(texts, is_novel)), list(compress(sample, is_novel))
    is_toxic = np.array([row.toxic for row in sample], bool)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            b"", b"", _THRESHOLDS[0], (0.0, 0.0, 0.0, -np.log(len(texts) + 2.0))
        )

    # Calibration needs out-of-fold gains, from texts the dictionaries weren't trained on.
    trainer = _DictionaryTrainer(texts, is_toxic)
    gains = [np.empty(0)] * len(texts)
    for fold in range(_FOLDS):
        scorer = _CompressionGainScorer(*trainer.dictionaries(without_fold=fold))
        gains[fold::_FOLDS] = [scorer.gains(text) for text in texts[fold::_FOLDS]]
    # Weight each class by its inverse sampling rate to restore the original class proportions.
    sample_weights = (
        np.array([row.labelled for row in sample])
        / np.bincount(is_toxic)[is_toxic.astype(int)]
    )
    candidates = []
    for threshold in _THRESHOLDS:
        features = [
            _extract_features(text_gains, len(text), threshold)
            for text_gains, text in zip(gains, texts)
        ]
        candidates.append(
            (
                *_fit_logistic(
                    np.array(features), is_toxic, sample_weights / sample_weights.mean()
                ),
                threshold,
            )
        )
    _, weights, threshold = min(candidates)
    return ToxicityModel(*trainer.dictionaries(), threshold, weights)


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list:
    """Collect a stratified sample of (toxic, labelled, text). ``labelled`` is the full class size."""
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = valid_labels.withColumn("draw", xxhash64("doc_id"))
    class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
    ordinary, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("labelled", lit(class_sizes.get(label, 0)))
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    sample = texts.join(broadcast(ordinary.union(toxic)), "doc_id")
    sample = sample.filter(length("text") <= max_bytes).distinct()
    sample = sample.selectExpr(
        "*", "median(length(text)) OVER (PARTITION BY toxic) AS typical"
    )
    sample = sample.filter(
        f"length(text) <= {_MAX_LENGTH_RATIO} * greatest(typical, {WINDOW_BYTES})"
    )
    class_window = Window.partitionBy("toxic").orderBy("draw", "text")
    within_budget = (F.sum(length("text")).over(class_window) <= max_bytes) & (
        rank().over(class_window) <= max_rows
    )
    rows = sample.withColumn("fits", within_budget).filter("fits").collect()
    return sorted(rows, key=lambda row: (row.draw, row.text))


def _normalise_text(text: bytes) -> bytes:
    lowercased = text.decode(errors="replace").lower().encode()
    return b" %b " % lowercased.translate(arrays.SPLIT_AT_PUNCTUATION)


def _flag_novel_texts(texts: Sequence[bytes]) -> Iterator[bool]:
    """Yield whether each text is mostly new. Near-duplicates would inflate n-gram frequencies."""
    seen = set()
    for text in texts:
        shingles = arrays.shingle_hashes(arrays.word_hashes([text])[0], 3)
        sketch = set(np.sort(shingles)[:_SKETCH_SHINGLES].tolist()) or {text}
        yield 2 * len(sketch & seen) <= len(sketch)
        seen |= sketch


def _byte_ngrams(text: bytes) -> np.ndarray:
    return arrays.byte_ngrams(text, _MATCH_BYTES)[: 1 - _MATCH_BYTES]


def _training_folds(held_out_fold: int | None) -> list[int]:
    return [fold for fold in range(_FOLDS) if fold != held_out_fold]


class _DictionaryTrainer:
    """Counts byte n-grams by fold and class, and builds dictionaries from the discriminative ones.

    N-grams are counted one hash partition at a time to limit memory use.
    """

    def __init__(self, texts: Sequence[bytes], is_toxic: np.ndarray):
        self._texts = [
            [
                list(compress(texts[f::_FOLDS], is_toxic[f::_FOLDS] == label))
                for label in (0, 1)
            ]
            for f in range(_FOLDS)
        ]
        ngram_totals = np.zeros((_FOLDS, 2), np.int64)
        distinct_counts = [
            arrays.is_run_start(np.sort(_byte_ngrams(text))).sum() for text in texts
        ]
        np.add.at(
            ngram_totals,
            (np.arange(len(texts)) % _FOLDS, is_toxic.astype(int)),
            distinct_counts,
        )
        self._parts = [
            self._telling_strings(partition, ngram_totals)
            for partition in range(1 << _PART_BITS)
        ]

    def dictionaries(self, without_fold: int | None = None) -> tuple[bytes, bytes]:
        """Build the (ordinary, toxic) dictionaries, optionally holding out one fold."""
        return tuple(
            self._cover(
                (
                    b"\0".join(self._texts[fold][label])
                    for fold in _training_folds(without_fold)
                ),
                np.concatenate(
                    [partition[without_fold, label] for partition in self._parts]
                ),
            )
            for label in (0, 1)
        )

    def _telling_strings(
        self, partition: int, ngram_totals: np.ndarray
    ) -> dict[tuple, np.ndarray]:
        """Return a hash partition's discriminative n-grams, keyed by (held-out fold, class)."""
        ngram_stats = [
            self._tally(class_texts, partition)
            for fold in self._texts
            for class_texts in fold
        ]
        ngrams = np.sort(
            np.concatenate([group_ngrams for group_ngrams, _ in ngram_stats])
        )
        ngrams = ngrams[arrays.is_run_start(ngrams)]
        ngram_stats = [
            (np.searchsorted(ngrams, group_ngrams), counts)
            for group_ngrams, counts in ngram_stats
        ]
        discriminative = {}
        for without_fold in (*range(_FOLDS), None):
            folds = _training_folds(without_fold)
            counts = np.zeros((2, 2, len(ngrams)), np.int32)
            for fold, label in product(folds, (0, 1)):
                indices, group_counts = ngram_stats[2 * fold + label]
                counts[label][:, indices] += group_counts
            for label in (0, 1):
                prior = (ngram_totals[folds, label].sum() + 1) / (
                    ngram_totals[folds].sum() + 2
                )
                indices = self._telling(counts[label], counts[1 - label], prior)
                discriminative[without_fold, label] = ngrams[indices]
        return discriminative

    @staticmethod
    def _tally(texts: list[bytes], partition: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash partition's n-grams with their document and term frequencies."""
        ngrams_by_text = [
            np.sort(
                ngrams[
                    (ngrams * arrays.ODD_MULTIPLIER) >> (64 - _PART_BITS) == partition
                ]
            )
            for ngrams in map(_byte_ngrams, texts or [b""])
        ]
        distinct_per_text = np.concatenate(
            [ngrams[arrays.is_run_start(ngrams)] for ngrams in ngrams_by_text]
        )
        ngrams, doc_freqs = np.unique(distinct_per_text, return_counts=True)
        _, term_freqs = np.unique(np.concatenate(ngrams_by_text), return_counts=True)
        return ngrams, np.stack([doc_freqs, term_freqs], dtype=np.int32)

    @staticmethod
    def _telling(
        class_counts: np.ndarray, other_counts: np.ndarray, prior: float
    ) -> np.ndarray:
        """Return the indices of a class's discriminative n-grams.

        ``prior`` is the fraction of all n-grams that belong to the class.
        """
        frequent = np.flatnonzero(
            class_counts[1] > _MIN_RATIO * prior / (1 - prior) * (other_counts[1] + 1)
        )
        n_class_docs = class_counts[0, frequent]
        n_other_docs = other_counts[0, frequent]
        observed = n_class_docs / (n_class_docs + n_other_docs + 1e-9)
        llr = n_class_docs * np.log(observed / prior) + n_other_docs * np.log(
            (1 - observed) / (1 - prior)
        )
        return frequent[(observed > prior) & (llr >= _MIN_EVIDENCE)]

    @staticmethod
    def _cover(texts: Iterator[bytes], discriminative: np.ndarray) -> bytes:
        """Greedily build a dictionary from the most frequent runs of discriminative n-grams.

        Each segment must add an uncovered n-gram. The most frequent segments are placed last.
        """
        segment_counts = Counter()
        for text in texts if len(discriminative) else ():
            ngrams = pa.array(arrays.byte_ngrams(text, _MATCH_BYTES))
            mask = pc.is_in(ngrams, pa.array(discriminative)).to_numpy(
                zero_copy_only=False
            )
            runs = pairwise([*arrays.run_starts(mask).tolist(), len(text)])
            segment_counts.update(
                text[start : end + _MATCH_BYTES - 1]
                for start, end in runs
                if mask[start]
            )
        content, covered = b"", set()
        for segment, _ in segment_counts.most_common():
            segment_ngrams = {
                segment[i : i + _MATCH_BYTES]
                for i in range(len(segment) - _MATCH_BYTES + 1)
            }
            if (
                not segment_ngrams <= covered
                and len(content) + len(segment) < DICTIONARY_BYTES
            ):
                content = segment + _FILLER + content
                covered |= segment_ngrams
        return content


class _CompressionGainScorer:
    """Compresses windows with both dictionaries, using otherwise identical settings."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self._ordinary, self._toxic = self._compressor(ordinary), self._compressor(
            toxic
        )

    def gains(self, text: bytes) -> np.ndarray:
        """Return each window's difference in compressed size: ordinary minus toxic dictionary."""
        starts = range(
            0, max(len(text) - _WINDOW_OVERLAP, 1), WINDOW_BYTES - _WINDOW_OVERLAP
        )
        windows = (text[start : start + WINDOW_BYTES] + _TRAILER for start in starts)
        return np.array(
            [
                len(self._ordinary(window)) - len(self._toxic(window))
                for window in windows
            ]
        )

    @staticmethod
    def _compressor(content: bytes):
        # This strategy and target length leave literals uncompressed, so only matches save bytes.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=_MATCH_BYTES,
            hash_log=16,
            window_log=16,
            search_log=1,
            chain_log=6,
        )
        padded = content.rjust(DICTIONARY_BYTES, _FILLER) + 8 * _FILLER
        dictionary = zstandard.ZstdCompressionDict(
            padded, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress


def _extract_features(gains: np.ndarray, n_bytes: int, threshold: int) -> list[float]:
    """Return the square roots of three per-kilobyte gain densities, followed by a bias term.

    The densities are overall toxic gain, maximum toxic gain in a passage and overall ordinary gain.
    """
    toxic_gains = np.where(gains >= threshold, gains, 0)
    max_passage_gain = np.convolve(toxic_gains, np.ones(_PASSAGE_WINDOWS)).max()
    densities = (
        toxic_gains.sum() / (n_bytes + _PRIOR_BYTES),
        max_passage_gain / (_PASSAGE_WINDOWS * WINDOW_BYTES),
        -gains[gains <= -threshold].sum() / (n_bytes + _PRIOR_BYTES),
    )
    return [*((1024 * density) ** 0.5 for density in densities), 1.0]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple]:
    """Fit a ridge logistic regression with bounded Newton steps and return (loss, weights)."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probs = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - is_toxic))
            + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step / max(1, np.abs(step).max())
    loss = sample_weights @ np.logaddexp(
        0, np.where(is_toxic, -1, 1) * (features @ weights)
    )
    return float(loss), tuple(weights.tolist())
