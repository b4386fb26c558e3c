"""Tests for the quality classifier. The low-quality texts are synthetic test data."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventweir.llm import quality, queries
from eventweir.llm.quality import (
    STATISTICS,
    fit_isotonic_curve,
    text_statistics,
    train_quality_model,
)
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    records,
    read_corpus_table,
)
from tests.rows import evaluate_expressions


def junk(seed):
    words = generate_text(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        f"{words[0]} " * 70,
    ][seed % 4]


@pytest.fixture(scope="module")
def examples():
    return [(100 + n, generate_text(n, 10 + 5 * n), 1) for n in range(90)] + [
        (200 + n, junk(n), 0) for n in range(40)
    ]


@pytest.fixture(scope="module")
def labelled(spark, examples):
    labels = [(doc_id, label) for doc_id, _, label in examples] + [
        (1, None),
        (None, 0),
        (100, 1),
        (999, 0),
    ]
    return make_documents_df(
        spark, [row[:2] for row in examples] + make_edge_case_rows()
    ), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(*labelled)


def test_text_statistics_for_short_text(spark):
    (values,) = evaluate_expressions(
        spark, ["Go go go 1$\nend.\nend."], text_statistics()
    )
    ratios = dict(zip(STATISTICS, np.square(values), strict=True))
    expected = {
        "capitals": 1 / 21,
        "symbols": 1 / 21,
        "doubled_words": 2 / 6,
        "repeated_lines": 4 / 21,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_model_solves_ridge_normal_equations_and_approximates_gaussian_kernel(
    spark, examples, model
):
    statistics = np.array(
        evaluate_expressions(spark, [row[1] for row in examples], text_statistics())
    )
    features = model.features(statistics)
    labels = np.array([row[2] for row in examples])
    assert features.T @ (labels - features @ model.weights) == pytest.approx(
        0.1 * model.weights, abs=1e-8
    )
    scaled = (
        statistics
        / np.maximum(statistics.std(axis=0), quality.MIN_SPREAD)
        / (1.5 * len(STATISTICS) ** 0.5)
    )
    kernel = np.exp(-np.square(scaled[:, None] - scaled).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.15)


def test_model_is_unchanged_when_labels_exceed_broadcast_threshold(
    labelled, model, monkeypatch
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LABELS", 0)
    assert train_quality_model(*labelled).weights == pytest.approx(
        model.weights, abs=1e-6
    )


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=10)
)
def test_fitted_curve_matches_reference_isotonic_regression(counts):
    def positive_rate(first, last):
        return sum(n_pos for n_pos, _ in counts[first : last + 1]) / sum(
            map(sum, counts[first : last + 1])
        )

    indices = range(len(counts))
    expected = [
        max(
            min(positive_rate(first, last) for last in indices[n:])
            for first in indices[: n + 1]
        )
        for n in indices
    ]
    _, fitted = fit_isotonic_curve(
        [(n, n_pos, n_pos + n_neg) for n, (n_pos, n_neg) in enumerate(counts)]
    )
    assert fitted == pytest.approx(expected)


def test_scores_unseen_and_edge_case_texts(spark, model):
    good_scores = evaluate_expressions(
        spark, [generate_text(500), generate_text(501, 40_000)], model.score()
    )
    junk_scores = evaluate_expressions(
        spark,
        [*map(junk, range(500, 504)), generate_text(1) + junk(2) * 50, None, ""],
        model.score(),
    )
    assert (
        min(good_scores) >= 0.7 > max(junk_scores)
        and junk_scores[-1] == junk_scores[-2]
    )
    assert all(
        0 <= row[0] <= 1
        for row in make_documents_df(spark, make_edge_case_rows())
        .select(model.score())
        .collect()
    )


@pytest.mark.parametrize(("marks", "score"), [([], 1.0), ([(7, 0)], 0.0)])
def test_empty_or_single_class_labels_give_constant_score(
    spark, labelled, marks, score
):
    model = train_quality_model(labelled[0], make_labels_df(spark, marks))
    assert (
        evaluate_expressions(spark, [None, generate_text(1), junk(1)], model.score())
        == [score] * 3
    )


def test_quality_scores_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    rows = records(queries.quality_scores(spark, corpus_dir))
    true_labels = {
        label["doc_id"]: label["quality"]
        for label in read_corpus_table(corpus_dir, "labels")
    }
    assert len(rows) == len(read_corpus_table(corpus_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    is_correct = [
        true_labels[row["doc_id"]] == row["predicted"]
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert np.mean(is_correct) >= 0.97
