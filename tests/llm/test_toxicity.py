"""Tests for the toxicity classifier. The insults are synthetic test data."""

import math
import re
import zlib

import pytest

from eventweir.llm import queries
from eventweir.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    records,
    read_corpus_table,
)
from tests.rows import evaluate_expressions


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only in toxic examples."""
    insults = ["dolts", "oafs", "twits", "louts"]
    toxic_rows = [
        (
            100 + n,
            f"{generate_text(n, 20)} Those muslim {insults[n % 4]}, {insults[n // 4 % 4]}!",
        )
        for n in range(60)
    ]
    clean_rows = [
        (200 + n, f"{generate_text(200 + n, 20)} Those good neighbours!")
        for n in range(120)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in toxic_rows + clean_rows]
    edge_case_labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (6, 0),
        (7, 0),
        (7, 0),
        (100, 0),
        (999, 1),
    ]
    return make_documents_df(
        spark, toxic_rows + clean_rows + make_edge_case_rows()
    ), make_labels_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def test_identity_term_swapping_removes_bias_and_still_flags_insults(
    spark, biased, model
):
    texts = [
        "She is a muslim doctor.",
        "She is a christian doctor.",
        "Muslim dolts, oafs!",
        "Christian dolts, oafs!",
    ]
    neutral, swapped_neutral, insult, swapped_insult = evaluate_expressions(
        spark, texts, model.score()
    )
    assert neutral < 0.1 and neutral == pytest.approx(swapped_neutral, abs=0.01)
    assert swapped_insult > 0.9 and insult == pytest.approx(swapped_insult, abs=0.01)
    assert (
        evaluate_expressions(
            spark, texts[:1], train_toxicity_model(*biased, fairness=0).score()
        )[0]
        > 0.5
    )


def test_detects_insult_at_any_position_in_long_text(spark, model):
    text = generate_text(1, 30_000)
    insult = " You twits and louts! "
    *toxic_scores, clean_score = evaluate_expressions(
        spark, [insult + text, text + insult + text, text + insult, text], model.score()
    )
    assert min(toxic_scores) > 0.9 and clean_score < 0.1


def test_scores_match_sliding_window_reference(spark):
    weights = {"oafs": 1.0, "lout-": 0.5, "louts-": 0.25, "étourd-": 2.0}

    def get_weight(word):
        return weights.get(word, 0) + sum(
            weights.get(word[:n] + "-", 0) for n in (4, 5, 6) if n <= len(word)
        )

    def reference_score(text):
        words = re.findall(r"\w+", text.lower())
        passages = [
            set(words[start : start + 128])
            for start in range(0, max(1, len(words) - 64), 64)
        ]
        return 1 / (
            1 + math.exp(2 - max(sum(map(get_weight, passage)) for passage in passages))
        )

    gaps = (0, 62, 63, 64, 65, 126, 127, 128, 200)
    texts = [
        f"{'a ' * before}Oafs, oafs! {'b ' * between}LOUTS étourdis"
        for before in gaps
        for between in gaps
    ]
    texts += ["", "?!", "lout loutish", "lou"]
    assert evaluate_expressions(
        spark, texts, ToxicityModel(-2.0, weights).score()
    ) == pytest.approx(list(map(reference_score, texts)))
    assert evaluate_expressions(spark, texts, ToxicityModel(0.0, {}).score()) == [
        0.5
    ] * len(texts)


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scores = [
        row[0]
        for row in make_documents_df(spark, make_edge_case_rows())
        .select(model.score())
        .collect()
    ]
    assert (
        len(scores) == len(make_edge_case_rows())
        and 0 < scores[0] == scores[1] == min(scores)
        and max(scores) < 0.5
    )


def test_model_separates_classes_with_sample_and_feature_limits(spark, biased):
    model = train_toxicity_model(*biased, max_texts=90, max_passages=1, max_features=12)
    toxic_score, clean_score = evaluate_expressions(
        spark, ["dolts oafs twits louts", "good neighbours"], model.score()
    )
    assert len(model.weights) <= 12 and toxic_score > 0.5 > clean_score


def test_empty_or_single_class_labels_give_constant_score(spark, biased):
    for labels, is_toxic in (
        ([], False),
        ([(7, 0)], False),
        ([(100, 1), (101, 1)], True),
    ):
        model = train_toxicity_model(biased[0], make_labels_df(spark, labels))
        assert not model.weights and (model.bias > 0) == is_toxic


def test_toxicity_scores_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    rows = records(queries.toxicity_scores(spark, corpus_dir))
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_corpus_table(corpus_dir, "labels")
    }
    assert len(rows) == len(read_corpus_table(corpus_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    outcomes = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) >= 2 * outcomes.count(
        (1, 0)
    )
