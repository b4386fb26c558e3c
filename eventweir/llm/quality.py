"""A quality classifier on document statistics: kernel ridge regression, linearised with random Fourier features.

The inner product of two documents' features approximates a Gaussian kernel of their standardised statistics (Rahimi
and Recht, 2007). Training therefore needs only the normal equations, which tasks sum over all labelled rows, and whose
size doesn't depend on the data. Isotonic regression on leave-one-out scores then calibrates scores to probabilities.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    count,
    greatest,
    lit,
    stddev_pop,
    zeroifnull,
)

from eventweir.functions.columns import ColumnOrName
from eventweir.llm.batches import to_list_array, to_matrix, iter_values
from eventweir.llm.rows import sanitize_text
from eventweir.operators.partitioning import repartition_if_small
from eventweir.warehouse.scratch import ScratchSpace

CHARACTER_CLASSES = (
    "letters",
    "capitals",
    "digits",
    "spaces",
    "punctuation",
    "symbols",
)
STATISTICS = (
    *CHARACTER_CLASSES,
    "brevity",
    "word_length",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "line_breaks",
    "repeated_lines",
    "unfinished_lines",
)
# Punctuation used in ordinary prose. All other punctuation is classified as symbols.
PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”–—…。、！？"
# Repeated words are counted within windows of this many words, so the repeat ratio doesn't grow with text length.
REPEAT_WINDOW = 100
# Lower bound on the standard deviation used for scaling, for statistics that barely vary in the labelled texts.
MIN_SPREAD = 0.05
# Scores are binned at this width for calibration, which bounds the rows collected to the driver.
SCORE_BIN_WIDTH = 1 / 256
# Broadcast up to this many labels, so that statistics are computed only for labelled texts.
MAX_BROADCAST_LABELS = 1 << 20
ROWS_PER_CHUNK = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features: cosines of random projections of the statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with the isotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is good. Out-of-distribution texts, e.g. empty ones, score low."""

        def score_rows(rows: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [
                    self.features(to_matrix(chunk)) @ self.weights
                    for chunk in _iter_chunks(rows)
                ]
            )
            return pa.array(np.interp(scores, self.scores, self.probabilities))

        # Round because the last digits depend on how rows are batched.
        return F.round(arrow_udf(score_rows, "double")(text_statistics(text)), 9)


def text_statistics(text: ColumnOrName = "text") -> Column:
    """Compute the ``STATISTICS`` of the full text, each in [0, 1]. All proportions are 0 for a null or empty text."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        class_lookup = np.array(
            [
                CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
                for code_point in range(1 << 16)
            ],
            np.uint8,
        )
        return to_list_array(
            np.array(
                [_compute_statistics(text, class_lookup) for text in iter_values(texts)]
            ).reshape(-1, len(STATISTICS))
        )

    return arrow_udf(compute_batch_statistics, "array<double>")(sanitize_text(text))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 1.5,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a model on all documents labelled in ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    The kernel width is ``bandwidth`` times the typical distance of a text from the mean. Null labels and ids are
    ignored, labels are averaged per id, and duplicate rows count once per occurrence. If all examples are of one
    class, every text gets that label as its score. If there are no examples, every text scores 1.
    """
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    means = array(*(zeroifnull(avg(col)) for col in stat_cols))
    stddevs = array(*(greatest(stddev_pop(col), lit(MIN_SPREAD)) for col in stat_cols))
    with ScratchSpace(docs.sparkSession) as scratch:
        examples, metrics = scratch.keep_measured(
            _build_training_examples(docs, labels, scratch),
            means=means,
            spreads=stddevs,
        )

        rng = np.random.default_rng(seed)
        length_scales = (
            bandwidth * math.sqrt(len(stat_cols)) * np.array(metrics["spreads"])
        )
        frequencies = (
            rng.normal(size=(len(stat_cols), n_features)) / length_scales[:, None]
        )
        features = FourierFeatures(
            frequencies,
            rng.uniform(0, math.tau, n_features) - metrics["means"] @ frequencies,
        )

        equations = _normal_equations(examples, features)
        # Invert by eigendecomposition, since numpy's ``inv`` has been seen to hang in a process running Spark.
        inverse = np.linalg.pinv(
            equations[:, :-1] + ridge * np.eye(n_features), hermitian=True
        )
        weights = inverse @ equations[:, -1]
        score_bins = _leave_one_out_scores(examples, features, inverse, weights)
    return QualityModel(
        features, weights, *fit_isotonic_curve(score_bins or [(0.0, 1.0, 1)])
    )


def fit_isotonic_curve(
    score_bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit (score, label sum, row count) bins by pool adjacent violators, returning scores and probabilities."""
    score_bins, pools = sorted(score_bins), []
    for _, n_positive, n_rows in score_bins:
        pool = np.array([n_positive, n_rows, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    n_positive, n_rows, n_bins = np.array(pools).T
    return np.array([score_bin[0] for score_bin in score_bins]), np.repeat(
        n_positive / n_rows, n_bins.astype(int)
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``statistics`` and ``label`` for each labelled row. Text is never shuffled, whatever the label count."""
    doc_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").cast("double").alias("label"))
    )
    doc_labels, metrics = scratch.keep_measured(doc_labels, n_labels=count("*"))
    texts = repartition_if_small(docs).select("doc_id", "text")
    statistics = text_statistics().alias("statistics")
    if metrics["n_labels"] <= MAX_BROADCAST_LABELS:
        return texts.join(broadcast(doc_labels), "doc_id").select(statistics, "label")
    return texts.select("doc_id", statistics).join(doc_labels, "doc_id").drop("doc_id")


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix ``[X^T X | X^T y]`` for features X and labels y, summed over all examples."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for chunk in (chunk for batch in batches for chunk in _iter_chunks(batch)):
            feature_matrix = features(to_matrix(chunk["statistics"]))
            sums += feature_matrix.T @ np.column_stack([feature_matrix, chunk["label"]])
        yield pa.record_batch(
            {"equation": np.arange(n_features), "sums": to_list_array(sums)}
        )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = to_matrix(partials["sums"]).sum(axis=0, keepdims=True)
        return pa.table(
            {"equation": partials["equation"][:1], "sums": to_list_array(sums)}
        )

    schema = "equation long, sums array<double>"
    totals = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    return (
        to_matrix(totals.sort_by("equation")["sums"])
        if totals.num_rows
        else np.zeros((n_features, n_features + 1))
    )


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Return (score, label sum, row count) per leave-one-out score bin. Ridge's closed form avoids refitting."""

    def score_leave_one_out(rows: pa.Array, labels: pa.Array) -> pa.Array:
        fitted, leverage = [], []
        for chunk in _iter_chunks(rows):
            feature_matrix = features(to_matrix(chunk))
            fitted.append(feature_matrix @ weights)
            leverage.append((feature_matrix @ inverse * feature_matrix).sum(axis=1))
        fitted = np.concatenate(fitted)
        leverage = np.concatenate(leverage)
        return pa.array(
            np.clip((fitted - leverage * labels.to_numpy()) / (1 - leverage), -1, 2)
        )

    score = arrow_udf(score_leave_one_out, "double")("statistics", "label")
    binned = examples.select(
        (F.round(score / SCORE_BIN_WIDTH) * SCORE_BIN_WIDTH).alias("score"), "label"
    )
    return binned.groupBy("score").agg(F.sum("label"), count("*")).collect()


def _iter_chunks(
    rows: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    return (
        rows[start : start + ROWS_PER_CHUNK]
        for start in range(0, len(rows), ROWS_PER_CHUNK)
    )


def _classify_character(character: str) -> str:
    if character in PUNCTUATION:
        return "punctuation"
    if character.isspace():
        return "spaces"
    if character.isupper():
        return "capitals"
    return {"L": "letters", "M": "letters", "N": "digits"}.get(
        unicodedata.category(character)[0], "symbols"
    )


def _compute_statistics(text: str, class_lookup: np.ndarray) -> np.ndarray:
    """Return each ratio's square root, which spreads out small values. Characters above U+FFFF count as symbols."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_ratios = np.bincount(
        class_lookup.take(code_points, mode="clip"), minlength=len(CHARACTER_CLASSES)
    ) / max(1, len(text))
    words = text.split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    n_distinct = sum(
        len(set(words[start : start + REPEAT_WINDOW]))
        for start in range(0, len(words), REPEAT_WINDOW)
    )
    ratios = {
        "brevity": 1 / (1 + len(words) / 10),
        "word_length": len(text) / (len(text) + 10 * n_words),
        "commonest_word": (max(Counter(words).values(), default=1) - 1) / n_words,
        "doubled_words": sum(map(eq, words, words[1:])) / n_words,
        "repeated_words": (len(words) - n_distinct) / n_words,
        "line_breaks": (n_lines - 1) / n_words,
        "repeated_lines": (sum(map(len, lines)) - sum(map(len, set(lines))))
        / max(1, len(text)),
        "unfinished_lines": sum(line[-1] not in PUNCTUATION for line in lines)
        / n_lines,
    }
    return np.sqrt(
        [
            *class_ratios,
            *(ratios[name] for name in STATISTICS[len(CHARACTER_CLASSES) :]),
        ]
    )
