"""Bayesian language identification for web pages, based on their text, markup and URL.

    P(language | page)  ∝  P(text | language) · P(declared language | language) · P(language | host)

The first factor is a naive Bayes model of byte trigrams. The other two are estimated from the input pages: each page
that can be classified confidently from its text counts as one *vote* for that language. Vote counts are smoothed
hierarchically, from host to domain to top-level domain (TLD) to the global distribution. As a result, the text
dominates for long pages, while short pages rely more on the host prior.
"""

import html
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    exp,
    get,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from eventweir.functions.columns import ColumnOrName, full_match
from eventweir.llm.batches import to_list_array, iter_values
from eventweir.llm.rows import sanitize_text
from eventweir.operators.partitioning import repartition_if_small
from eventweir.warehouse.scratch import ScratchSpace

# Country-code TLDs with one dominant language, which is given half of the initial prior mass for that TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
    "us": "en",
}

# Trigrams are hashed to this many bits. Together with MAX_LANGUAGES, this caps the model size at 64 MB.
TRIGRAM_BITS = 16
MAX_LANGUAGES = 256
# Expected fraction of foreign or noisy trigrams in any language.
NOISE = 0.01
# Probability that a very short text, such as an advertisement, is not in its page's language, and the length over
# which that probability decays by a factor of e. Together they set a floor on each language's relative likelihood.
STRAY_TEXT, STRAY_BYTES = 0.05, 100
# Log-likelihood margin, in nats, that the top language needs over all others for a page to count as a vote.
MIN_VOTE_MARGIN = 5.0
# Pseudocount given to the parent level when smoothing the votes of a host, domain or TLD.
PRIOR_VOTES = 5.0
# Prior probability that a declared language is correct, before any votes are observed.
DECLARED_ACCURACY_PRIOR = 0.9

_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Multiplier for 32-bit Fibonacci hashing.
_GOLDEN_RATIO = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding the log probability of each hashed trigram (rows) in each language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: ColumnOrName) -> Column:
        """Return the full text's log likelihood per language, minus the maximum. All are 0 if it has no letters."""

        def score_texts(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(self.languages)))
            for row, text in zip(scores, iter_values(texts), strict=True):
                trigrams, counts = np.unique(
                    _hash_trigrams(html.unescape(text)), return_counts=True
                )
                # Trigrams overlap, so each byte has been counted three times.
                raw_scores = counts @ self.log_probabilities[trigrams] / 3
                row += np.maximum(
                    raw_scores - raw_scores.max(initial=-np.inf),
                    math.log(STRAY_TEXT) - counts.sum() / STRAY_BYTES,
                )
            return to_list_array(scores)

        return arrow_udf(score_texts, "array<double>")(sanitize_text(text))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting the trigrams of each full ``text`` per ``lang``. Rows missing either add no counts."""
    labelled = docs.filter(col("lang").isNotNull())
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    shape = (len(languages), 1 << TRIGRAM_BITS)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        counts_by_language = dict(zip(languages, counts, strict=True))
        for batch in batches:
            for language, text in zip(
                iter_values(batch["lang"]), iter_values(batch["text"]), strict=True
            ):
                np.add.at(counts_by_language[language], _hash_trigrams(text), 1)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})

    texts = repartition_if_small(labelled).select("lang", sanitize_text().alias("text"))
    totals = (
        texts.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages, np.log((1 - NOISE) * frequencies + NOISE / shape[1]).T.copy()
    )


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Predict the most likely ``lang`` and its ``probability`` for each page (``page_id``, ``url``, ``html``).

    Also returns the features used: ``text_lang`` (set only if the text alone gives a confident prediction),
    ``declared_lang`` and ``host``. Features that are null, empty, unparseable or unknown to the model are ignored,
    so a page without any gets the most common language. A page's own vote is excluded from its prediction, but votes
    from duplicate rows are not. Ties are broken alphabetically. A model with no languages yields nulls.
    """
    scratch = ScratchSpace(pages.sparkSession)
    languages = lit(model.languages).cast("array<string>")
    scored = repartition_if_small(pages).select(
        "page_id",
        extract_host("url").alias("host"),
        extract_declared_language("html").alias("declared_lang"),
        model.log_likelihoods(extract_visible_text("html")).alias("log_likelihoods"),
    )
    is_confident = (
        size(F.filter("log_likelihoods", lambda value: value > -MIN_VOTE_MARGIN)) == 1
    )
    features = scratch.keep(
        scored.withColumn(
            "text_lang",
            when(is_confident, _argmax_language(languages, "log_likelihoods")),
        )
    )

    known_declared = when(
        array_contains(languages, col("declared_lang")), col("declared_lang")
    )
    levels = {
        "domain": _registered_domain(col("host")),
        "suffix": _top_level_domain(col("host")),
        "declared": known_declared,
    }
    features = features.withColumns(levels)
    votes = scratch.keep(
        features.groupBy("host", *levels, "text_lang").agg(count("*").alias("n_votes"))
    )

    def aggregate_votes(level: str) -> DataFrame:
        counts = (
            votes.dropna(subset=[level, "text_lang"])
            .groupBy(level, "text_lang")
            .agg(F.sum("n_votes").alias("n"))
        )
        by_language = map_from_entries(collect_list(struct("text_lang", "n"))).alias(
            f"{level}_votes"
        )
        return scratch.keep(
            counts.groupBy(level).agg(by_language, F.sum("n").alias(f"{level}_total"))
        )

    hosts = votes.select("host", "domain", "suffix").distinct()
    for level in ("host", "domain", "suffix"):
        hosts = hosts.join(aggregate_votes(level), level, "left")
    enriched = features.join(
        scratch.keep(hosts.drop("domain", "suffix")), "host", "left"
    )
    enriched = enriched.join(broadcast(aggregate_votes("declared")), "declared", "left")

    prior = _host_prior(
        _collect_vote_totals(votes),
        len(model.languages),
        _map_literal(suffix_languages, "string")[col("suffix")],
    )
    declared_likelihood = _declared_likelihood(
        _collect_vote_totals(votes.dropna(subset="declared")), len(model.languages)
    )
    joint = zip_with(
        languages,
        "log_likelihoods",
        lambda lang, score: exp(score) * declared_likelihood(lang) * prior(lang),
    )
    return enriched.withColumn("joint", joint).select(
        "page_id",
        _argmax_language(languages, "joint").alias("lang"),
        try_divide(
            array_max("joint"), aggregate("joint", lit(0.0), lambda acc, x: acc + x)
        ).alias("probability"),
        "text_lang",
        "declared_lang",
        "host",
    )


def extract_visible_text(markup: ColumnOrName) -> Column:
    """Strip HTML tags, comments, scripts, styles and site boilerplate (navigation, footers and sidebars)."""
    boilerplate_pattern = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)[\s>].*?(?:</\1\s*>|\z)"
    return regexp_replace(
        regexp_replace(markup, boilerplate_pattern, " "), r"<[a-zA-Z/!?][^<>]*+>", " "
    )


def extract_declared_language(markup: ColumnOrName) -> Column:
    """Return the language code, without region, from the ``html`` tag or else a Content-Language tag, or null."""
    code_pattern = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    html_prefix = r"<html(?=\s)[^<>]*?[\s:]lang"
    meta_prefix = r"<meta(?=[^<>]*content-language)[^<>]*?\scontent"
    matches = (
        nullif(regexp_extract(markup, f"(?i){prefix}{code_pattern}", 1), lit(""))
        for prefix in (html_prefix, meta_prefix)
    )
    return lower(coalesce(*matches))


def extract_host(url: ColumnOrName) -> Column:
    """Return a URL's lowercase host name without user info, port or trailing dot, or null if it has none."""
    host = regexp_extract(
        url,
        r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(rtrim(host, lit("."))), lit(""))


def _top_level_domain(host: Column) -> Column:
    return when(full_match(host, r".*\.\p{L}[^.]*"), substring_index(host, ".", -1))


def _registered_domain(host: Column) -> Column:
    """Return the host's last two labels, or the last three under a generic second-level domain such as ``co.uk``."""
    has_generic_sld = full_match(host, r".*\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}")
    domain = when(has_generic_sld, substring_index(host, ".", -3)).otherwise(
        substring_index(host, ".", -2)
    )
    return when(_top_level_domain(host).isNotNull(), domain)


def _host_prior(
    global_votes: dict[str, int], n_languages: int, suffix_language: Column
) -> Callable[[Column], Column]:
    """Build P(language | host) by smoothing each level's votes towards its parent: global, TLD, domain, then host."""
    n_own_votes = col("text_lang").isNotNull().cast("int")

    def prior(language: Column) -> Column:
        n_total = sum(global_votes.values()) - n_own_votes
        prob = (
            _leave_one_out_votes(_map_literal(global_votes, "long"), language) + 1
        ) / (n_total + n_languages)
        suffix_prior = (prob + (language == suffix_language).cast("int")) / 2
        prob = coalesce(suffix_prior, prob)
        for level in ("suffix", "domain", "host"):
            n_total = zeroifnull(col(f"{level}_total") - n_own_votes)
            prob = (
                _leave_one_out_votes(col(f"{level}_votes"), language)
                + PRIOR_VOTES * prob
            ) / (n_total + PRIOR_VOTES)
        return prob

    return prior


def _declared_likelihood(
    vote_totals: dict[str, int], n_languages: int
) -> Callable[[Column], Column]:
    """Build P(declared | language), estimated from the other pages in that language that have a declaration."""

    def likelihood(language: Column) -> Column:
        mismatch_prob = (1 - DECLARED_ACCURACY_PRIOR) / max(1, n_languages - 1)
        prior = when(col("declared") == language, DECLARED_ACCURACY_PRIOR).otherwise(
            mismatch_prob
        )
        n_matching = _leave_one_out_votes(col("declared_votes"), language)
        n_total = _leave_one_out_votes(_map_literal(vote_totals, "long"), language)
        smoothed = (n_matching + PRIOR_VOTES * prior) / (n_total + PRIOR_VOTES)
        return when(col("declared").isNull(), 1.0).otherwise(smoothed)

    return likelihood


def _leave_one_out_votes(votes: Column, language: Column) -> Column:
    """Return the vote count for a language, excluding the current page's own vote."""
    return zeroifnull(
        votes[language] - col("text_lang").eqNullSafe(language).cast("int")
    )


def _collect_vote_totals(votes: DataFrame) -> dict[str, int]:
    return dict(
        votes.dropna(subset="text_lang")
        .groupBy("text_lang")
        .agg(F.sum("n_votes"))
        .collect()
    )


def _map_literal(values: Mapping[str, object], value_type: str) -> Column:
    return create_map(*(lit(part) for entry in values.items() for part in entry)).cast(
        f"map<string,{value_type}>"
    )


def _argmax_language(languages: Column, scores_col: str) -> Column:
    return get(
        languages, (array_position(scores_col, array_max(scores_col)) - 1).cast("int")
    )


def _hash_trigrams(text: str) -> np.ndarray:
    """Hash a text's byte trigrams after lowercasing it and delimiting its words with single spaces."""
    words = (
        text.lower()
        .replace("\N{NO-BREAK SPACE}", " ")
        .encode()
        .translate(_LETTERS_ONLY)
        .split()
    )
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * _GOLDEN_RATIO >> (
        32 - TRIGRAM_BITS
    )
