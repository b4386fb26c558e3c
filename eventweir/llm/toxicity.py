"""A toxicity classifier trained to avoid bias against texts that mention identity groups.

A text's score is the maximum over its passages, so that a long benign text cannot dilute an insult. A passage's logit
is a sum of non-negative weights for its distinct words and their prefixes, which approximate stems.

When abusive texts name a group, a naive classifier learns the name as a sign of toxicity. To counter this, identity
terms in labeled sentences are swapped for others, and any resulting change in the logit is penalized (counterfactual
logit pairing; Garg et al., 2019).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from eventweir.functions.columns import ColumnOrName
from eventweir.llm.rows import sanitize_text
from eventweir.llm.words import (
    TokenizedTexts,
    group_into_lists,
    iter_slices,
    sorted_pairs,
    start_offsets,
)
from eventweir.operators.partitioning import repartition_if_small
from eventweir.warehouse.scratch import ScratchSpace

# Terms for groups by gender, orientation, religion, origin, age or ability, plus two neutral terms.
IDENTITY_TERMS = tuple("""
    woman women man men female male transgender trans nonbinary
    gay lesbian bisexual queer homosexual heterosexual
    muslim muslims christian christians jewish jews hindu hindus buddhist sikh catholic atheist
    black white asian african european arab latino hispanic mexican chinese indian immigrant immigrants refugees
    elderly disabled deaf blind
    person people
    """.split())

SENTENCE_END = r"[.!?\n]"
# Sliding window size in words. Consecutive passages overlap by half.
PASSAGE_WORDS = 128
STEM_LENGTHS = (4, 5, 6)
# Feature selection thresholds: number of toxic texts with the feature, and its increase in the log odds of toxicity.
MIN_TOXIC_TEXTS = 2
MIN_LIFT = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model of passage logits: a bias term and one weight per feature."""

    bias: float
    weights: dict[str, float]

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text gets the lowest possible score."""

        def score_texts(texts: pa.Array) -> pa.Array:
            features = pa.array(self.weights.keys(), pa.string())
            weights = np.array(list(self.weights.values()))
            max_sums = np.zeros(len(texts))
            for row_slice in iter_slices(texts):
                passages = _Passages(texts[row_slice], features)
                max_sums[row_slice] = np.maximum.reduceat(
                    passages.sums(weights), passages.firsts
                )
            return pa.array(_sigmoid(self.bias + max_sums))

        return arrow_udf(score_texts, "double")(sanitize_text(text))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = 5.0,
    max_texts: int = 50_000,
    max_passages: int = 8,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Train a model on the documents in ``labels`` (``doc_id``, ``label``), where 1 is toxic and 0 is non-toxic.

    ``fairness`` is the weight of the mean squared logit change, per mention of one of the lowercase
    ``identity_terms``, relative to the log loss of one text. Features and swaps are counted in Spark. The weights
    are then fitted on the driver, on a bounded sample: ``max_texts`` distinct texts sampled by hash, the
    ``max_passages`` highest-lift passages of each, and the ``max_features`` most predictive features.

    Null labels and ids are ignored. Duplicate texts count once, as toxic if any copy is labeled toxic. Without
    examples of both classes, the model returns a constant score, which is below 0.5 unless all examples are toxic.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = _sample_labeled_texts(docs, labels, max_texts, scratch)
        sample, counts = scratch.keep_measured(
            sample, toxic=count_if("is_toxic"), clean=count_if(~col("is_toxic"))
        )
        base_rate = (counts["toxic"] + 0.1) / (counts["toxic"] + counts["clean"] + 1)
        lifts = _select_features(sample, base_rate, max_features)
        if not lifts or not counts["clean"]:
            return ToxicityModel(_logit(base_rate), {})
        examples = _select_top_passages(sample, lifts, max_passages)
        pairing_loss = _LogitPairingLoss(
            _count_identity_swaps(sample, identity_terms), identity_terms, list(lifts)
        )

    log_loss = _MaxPassageLoss(examples)
    # Features with higher lift are regularized less.
    penalty = np.array(list(lifts.values())) ** -2

    def compute_gradient(bias: float, weights: np.ndarray) -> np.ndarray:
        bias_grad, weight_grad = log_loss.gradient(bias, weights)
        return np.append(
            bias_grad,
            weight_grad
            + penalty * (1 + weights)
            + fairness * pairing_loss.gradient(weights),
        )

    bias, weights = _optimize_adam(compute_gradient, _logit(base_rate), len(lifts))
    return ToxicityModel(
        bias,
        {
            feature: weight
            for feature, weight in zip(lifts, weights, strict=True)
            if weight
        },
    )


def _extract_features(words: pa.Array) -> list[pa.Array]:
    """Return the words and one array of stems per stem length, with nulls for words that are too short."""
    n_chars = pc.utf8_length(words)

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "-", ""
        )
        return pc.if_else(pc.greater_equal(n_chars, length), stems, None)

    return [words, *map(extract_stems, STEM_LENGTHS)]


def _feature_indices(features: pa.Array, words: pa.Array) -> np.ndarray:
    """Return one row per word with the indices of its features in ``features``, or -1 where absent."""
    return np.column_stack(
        [
            pc.index_in(values, features).fill_null(-1).to_numpy()
            for values in _extract_features(words)
        ]
    )


class _Passages:
    """A sparse passage-by-feature matrix for a batch of texts, in text order. A text with no words has one passage.

    ``owners`` holds each passage's text index, and ``firsts`` the index of each text's first passage. An *entry* is
    a feature of one of a passage's distinct words.
    """

    def __init__(self, texts: pa.Array, features: pa.Array):
        words = TokenizedTexts(texts)
        stride = PASSAGE_WORDS // 2
        counts = np.maximum(1, (words.counts - 1) // stride)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self.firsts = start_offsets(counts)

        word_features = _feature_indices(features, words.vocabulary)
        matched_idx = np.flatnonzero((word_features >= 0).any(axis=1)[words.numbers])
        text_idx = words.owners[matched_idx]
        stride_idx = words.positions()[matched_idx] // stride
        windows = [
            self.firsts[text_idx] + np.clip(stride_idx - lag, 0, counts[text_idx] - 1)
            for lag in (0, 1)
        ]
        passage_idx, vocab_idx = sorted_pairs(
            np.concatenate(windows), np.tile(words.numbers[matched_idx], 2)
        )
        rows, cols = np.nonzero(word_features[vocab_idx] >= 0)
        # Sort so that floating-point rounding in a sum does not depend on the other texts in the slice.
        self.passage_of_entry, self.feature_of_entry = sorted_pairs(
            passage_idx[rows], word_features[vocab_idx[rows], cols], distinct=False
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each passage."""
        return np.bincount(
            self.passage_of_entry, weights[self.feature_of_entry], len(self.owners)
        )

    def heaviest(self, weights: np.ndarray, n_passages: int) -> pa.ListArray:
        """Return each text's top ``n_passages`` passages by total weight, as lists of feature indices."""
        ranked_idx = np.lexsort((-self.sums(weights), self.owners))
        top_idx = ranked_idx[
            np.arange(len(ranked_idx)) - self.firsts[self.owners] < n_passages
        ]
        entries = group_into_lists(
            self.passage_of_entry,
            self.feature_of_entry.astype(np.int32),
            len(self.owners),
        )
        return group_into_lists(
            self.owners[top_idx], entries.take(top_idx), len(self.firsts)
        )


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample up to ``max_texts`` distinct labeled texts by hash, so that only the sampled texts are shuffled."""
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    doc_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labeled = texts.drop("text").join(scratch.keep(doc_labels), "doc_id")
    sampled = (
        labeled.groupBy("draw")
        .agg((F.max("label") > 0).alias("is_toxic"))
        .orderBy("draw")
        .limit(max_texts)
    )
    return (
        texts.join(broadcast(scratch.keep(sampled)), "draw")
        .select("text", "is_toxic")
        .distinct()
    )


def _select_features(
    sample: DataFrame, base_rate: float, max_features: int
) -> dict[str, float]:
    """Return the features most predictive of toxicity, each with its lift (log odds increase over the base rate)."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words = TokenizedTexts(batch["text"][row_slice])
                is_toxic = batch["is_toxic"][row_slice].to_numpy(zero_copy_only=False)
                word_text_idx, vocab_idx = sorted_pairs(words.owners, words.numbers)
                for values in _extract_features(words.vocabulary):
                    encoded = values.dictionary_encode(null_encoding="encode")
                    text_idx, feature_idx = sorted_pairs(
                        word_text_idx, encoded.indices.to_numpy()[vocab_idx]
                    )
                    n_texts = np.bincount(feature_idx)
                    n_toxic = np.bincount(
                        feature_idx[is_toxic[text_idx]], minlength=len(n_texts)
                    )
                    counts = {
                        "feature": encoded.dictionary,
                        "n_texts": n_texts,
                        "n_toxic": n_toxic,
                    }
                    yield pa.record_batch(counts).drop_null()

    counts = repartition_if_small(sample).mapInArrow(
        count_features, "feature string, n_texts long, n_toxic long"
    )
    n_toxic = F.sum("n_toxic")
    # Smooth with two pseudo-observations at the base rate to avoid extreme odds for rare features.
    odds = (n_toxic + 2 * base_rate) / (
        F.sum("n_texts") - n_toxic + 2 * (1 - base_rate)
    )
    features = counts.groupBy("feature").agg(
        n_toxic.alias("n_toxic"), (log(odds) - _logit(base_rate)).alias("lift")
    )
    candidates = features.filter(
        (col("n_toxic") >= MIN_TOXIC_TEXTS) & (col("lift") >= MIN_LIFT)
    )
    top_features = candidates.orderBy(
        desc(col("n_toxic") * col("lift")), "feature"
    ).limit(max_features)
    return dict(top_features.select("feature", "lift").collect())


def _select_top_passages(
    sample: DataFrame, lifts: dict[str, float], max_passages: int
) -> pa.Table:
    """Collect each text's ``is_toxic`` and highest-lift ``passages`` (as feature indices), in deterministic order."""

    def encode_top_passages(texts: pa.Array) -> pa.Array:
        features = pa.array(lifts.keys(), pa.string())
        weights = np.array(list(lifts.values()))
        chunks = [
            _Passages(texts[row_slice], features).heaviest(weights, max_passages)
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.list_(pa.int32()))).combine_chunks()

    passages = arrow_udf(encode_top_passages, "array<array<int>>")("text").alias(
        "passages"
    )
    return (
        repartition_if_small(sample)
        .select(xxhash64("text").alias("draw"), "is_toxic", passages)
        .toArrow()
        .sort_by("draw")
    )


def _count_identity_swaps(sample: DataFrame, identity_terms: Sequence[str]) -> pa.Table:
    """Count the sentences affected by each possible swap of one identity term for another.

    ``removed`` and ``added`` are term indices; ``added`` is null if the sentence already contains that term.
    """

    def find_identity_terms(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        words = TokenizedTexts(texts)
        vocab_to_term = pc.index_in(
            words.vocabulary, pa.array(identity_terms, pa.string())
        )
        term_idx = vocab_to_term.fill_null(-1).to_numpy()[words.numbers]
        text_idx, term_idx = sorted_pairs(
            words.owners[term_idx >= 0], term_idx[term_idx >= 0]
        )
        matched_idx = np.unique(text_idx)
        return texts.take(matched_idx), group_into_lists(
            text_idx, term_idx.astype(np.int32), len(texts)
        ).take(matched_idx)

    def find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                texts, _ = find_identity_terms(batch["text"][row_slice])
                if len(texts):
                    _, terms = find_identity_terms(
                        pc.split_pattern_regex(texts, SENTENCE_END).flatten()
                    )
                    yield pa.record_batch({"terms": terms})

    sentences = repartition_if_small(sample).mapInArrow(
        find_mentions, "terms array<int>"
    )
    swaps = (
        sentences.groupBy("terms")
        .count()
        .withColumn("removed", explode("terms"))
        .withColumn("other", explode(sequence(lit(0), lit(len(identity_terms) - 1))))
        .filter(col("other") != col("removed"))
    )
    added = when(~array_contains("terms", col("other")), col("other")).alias("added")
    return (
        swaps.groupBy("removed", added)
        .agg(F.sum("count").alias("n_sentences"))
        .toArrow()
    )


class _MaxPassageLoss:
    """Log loss with each text scored by its maximum passage logit."""

    def __init__(self, examples: pa.Table):
        passages = examples["passages"].combine_chunks()
        self.labels = examples["is_toxic"].to_numpy()
        self.text_of_passage = pc.list_parent_indices(passages).to_numpy()
        self.first_passages = np.flatnonzero(np.diff(self.text_of_passage, prepend=-1))
        self.passage_of_entry = pc.list_parent_indices(passages.flatten()).to_numpy()
        self.feature_of_entry = passages.flatten().flatten().to_numpy().astype(np.intp)

    def gradient(self, bias: float, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the bias and weight gradients. A softmax distributes each text's error over its passages."""
        logits = bias + np.bincount(
            self.passage_of_entry,
            weights[self.feature_of_entry],
            len(self.text_of_passage),
        )
        max_logits = np.maximum.reduceat(logits, self.first_passages)
        errors = _sigmoid(max_logits) - self.labels
        exp_logits = np.exp(2 * (logits - max_logits[self.text_of_passage]))
        passage_grad = (
            exp_logits
            * (errors / np.add.reduceat(exp_logits, self.first_passages))[
                self.text_of_passage
            ]
        )
        return errors.sum(), np.bincount(
            self.feature_of_entry, passage_grad[self.passage_of_entry], len(weights)
        )


class _LogitPairingLoss:
    """Half the squared change in a sentence's logit from a term swap, averaged per mention and then summed."""

    def __init__(
        self, swaps: pa.Table, identity_terms: Sequence[str], features: Sequence[str]
    ):
        # An extra sentinel term with no features represents swaps that add no term.
        self.n_terms = len(identity_terms) + 1
        term_features = _feature_indices(
            pa.array(features, pa.string()), pa.array(identity_terms, pa.string())
        )
        self.term_of_entry = np.nonzero(term_features >= 0)[0]
        self.feature_of_entry = term_features[term_features >= 0]
        self.removed = swaps["removed"].to_numpy()
        self.added = swaps["added"].fill_null(len(identity_terms)).to_numpy()
        self.shares = swaps["n_sentences"].to_numpy() / max(1, len(identity_terms) - 1)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        logits = np.bincount(
            self.term_of_entry, weights[self.feature_of_entry], self.n_terms
        )
        deltas = self.shares * (logits[self.added] - logits[self.removed])
        term_grad = np.bincount(self.added, deltas, self.n_terms) - np.bincount(
            self.removed, deltas, self.n_terms
        )
        return np.bincount(
            self.feature_of_entry, term_grad[self.term_of_entry], len(weights)
        )


def _optimize_adam(
    gradient_fn: Callable[[float, np.ndarray], np.ndarray],
    bias: float,
    n_weights: int,
    n_steps: int = 300,
) -> tuple[float, list[float]]:
    """Fit the bias and non-negative weights with Adam, decaying the learning rate linearly from 0.2 toward zero."""
    params = np.append(bias, np.zeros(n_weights))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, n_steps + 1):
        grad = gradient_fn(params[0], params[1:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params -= 0.2 * (1 - step / (n_steps + 1)) * direction
        params[1:] = np.maximum(params[1:], 0)
    return float(params[0]), params[1:].tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
