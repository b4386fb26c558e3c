"""Tests for language identification. The pages and URLs in this module are synthetic."""

import pytest

from eventweir.llm import queries
from eventweir.llm.languages import (
    extract_declared_language,
    extract_host,
    identify_languages,
    train_language_model,
    extract_visible_text,
)
from eventweir.runtime import create_local_dataframe
from tests.llm.corpora import records, read_corpus_table
from tests.rows import assert_rows_equal, evaluate_expressions

ENGLISH = (
    "the quick brown fox jumps over the lazy dog while they think about the weather. "
    * 10
)
GERMAN = (
    "der schnelle braune fuchs springt über den faulen hund und sie möchten nicht gehen. "
    * 10
)


def make_pages_df(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    return df.selectExpr(
        "*", "'extra' AS lang", "'extra' AS host", "'extra' AS text_lang"
    )


def make_texts_df(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_texts_df(
            spark,
            [(ENGLISH, "en"), (GERMAN, "de"), (None, "en"), ("", "de"), (GERMAN, None)],
        )
    )


@pytest.fixture(scope="module")
def identified(spark, model):
    english_pages = [
        (100 + n, f"http://site{n % 5}.com/{n}", f'<html lang="en"><p>{ENGLISH}')
        for n in range(60)
    ]
    german_pages = [
        (200 + n, f"https://www.zeitung.com/{n}", f'<html lang="de"><p>{GERMAN}')
        for n in range(20)
    ]
    edge_case_pages = [
        (1, "https://www.zeitung.com/bild", "<img src=a.png>"),
        (2, "https://neu.zeitung.com/", "12:45"),
        (3, "http://unbekannt.de/", ""),
        (4, "http://elsewhere.org/", "<html lang='de-AT'>"),
        (5, "http://elsewhere.org/", "<html lang=tlh>"),
        (
            6,
            "https://www.zeitung.com/abroad",
            f'<html lang="de"><script>{GERMAN * 3}</script>{ENGLISH}',
        ),
        (7, "no address", ENGLISH + GERMAN * 1000),
        *[(None, None, None)] * 2,
    ]
    return records(
        identify_languages(
            make_pages_df(spark, english_pages + german_pages + edge_case_pages), model
        )
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(identified):
    rows_by_id = {row["page_id"]: row for row in identified}
    assert [rows_by_id[n]["lang"] for n in (1, 2, 3, 4, 5, 6, 7, None)] == [
        "de",
        "de",
        "de",
        "de",
        "en",
        "en",
        "de",
        "en",
    ]
    assert rows_by_id[1]["probability"] > rows_by_id[2]["probability"]
    assert len(identified) == 89 and all(
        0.5 <= row["probability"] <= 1 for row in identified
    )


def test_host_prior_is_smoothed_towards_domain_suffix_and_global_priors(identified):
    prior = (21 + 1) / (82 + 2)
    for n_german, n_total in ((20, 81), (20, 21), (20, 21)):
        prior = (n_german + 5 * prior) / (n_total + 5)
    assert [row["probability"] for row in identified if row["page_id"] == 1] == [
        pytest.approx(prior)
    ]


def test_html_and_urls_are_parsed_leniently(spark):
    markup = [
        '<HTML class=x xml:LANG = "PT-br">',
        "<meta content='fr' http-equiv=Content-Language>",
        "<p lang=it>",
    ]
    assert evaluate_expressions(
        spark, [*markup, None], extract_declared_language("text")
    ) == ["pt", "fr", None, None]
    urls = ["HTTP://u:p@Shop.Example.co.uk.:80/a b", "//[::1]/", "mailto:x", None]
    assert evaluate_expressions(spark, urls, extract_host("text")) == [
        "shop.example.co.uk",
        "[::1]",
        None,
        None,
    ]
    (text,) = evaluate_expressions(
        spark,
        ['<nav>a</nav>1 < 2<!-- b --><script>"</p>"</script><b>c<style>d'],
        extract_visible_text("text"),
    )
    assert text.split() == ["1", "<", "2", "c"]


def test_handles_empty_input_and_empty_model(spark, model):
    assert_rows_equal(identify_languages(make_pages_df(spark, []), model), [])
    unidentified_df = identify_languages(
        make_pages_df(spark, [(1, None, ENGLISH)]),
        train_language_model(make_texts_df(spark, [])),
    )
    assert_rows_equal(unidentified_df, [(1, None, None, None, None, None)])


def test_text_model_is_accurate_on_held_out_documents(spark, corpus_dir):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    model = train_language_model(docs_df.filter("doc_id % 2 = 0"))
    scored_rows = (
        docs_df.filter("doc_id % 2 = 1")
        .select("lang", model.log_likelihoods("text"))
        .collect()
    )
    assert sum(
        scores[model.languages.index(lang)] == 0 for lang, scores in scored_rows
    ) >= 0.97 * len(scored_rows)


def test_query_matches_declared_languages(spark, corpus_dir):
    rows = records(queries.page_languages(spark, corpus_dir))
    assert sorted(row["page_id"] for row in rows) == sorted(
        page["page_id"] for page in read_corpus_table(corpus_dir, "pages")
    )
    n_fused_matches, n_text_matches = (
        sum(row[name] == row["declared_lang"] for row in rows)
        for name in ("lang", "text_lang")
    )
    assert n_fused_matches >= 0.99 * len(
        rows
    ) and n_fused_matches >= n_text_matches >= 0.9 * len(rows)
