"""Identify the language of web pages by combining evidence from their text, markup and URL.

By Bayes' rule, a language's posterior is proportional to its prior for the page's host, times the likelihood of the
declared language, times the likelihood of the text. Priors and declaration likelihoods are estimated from the input
pages, each voting for the language predicted from its text, so declarations are weighted by their accuracy in this
crawl. Priors are smoothed hierarchically: host towards domain, domain towards TLD, and TLD towards the whole crawl.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.batches import build_list_column, split_batches_by_bytes
from snapledger.llm.groups import with_group_totals
from snapledger.llm.language_model import MAX_BATCH_BYTES, LanguageModel
from snapledger.llm.web_pages import (
    extract_declared_language,
    extract_registered_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from snapledger.operators.frames import look_up
from snapledger.sources.scratch import materialize_as_table

# Primary language of selected country-code TLDs. Sets the initial prior, which the TLD's own pages can outweigh.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pe": "es",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}
# Assumed accuracy of a declared language or country-code TLD before any pages are observed.
_PRIOR_WEIGHT = 0.8
# A page's n-grams are highly correlated: beyond roughly this many, evidence grows with the square root of their count.
_INDEPENDENT_NGRAMS = 200


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    smoothing: float = 5.0,
    countries: Mapping[str, str] = COUNTRY_LANGUAGES,
) -> DataFrame:
    """Predict ``lang`` and its ``confidence`` for each input row of ``page_id``, ``url`` and ``html``.

    Also returns ``host``, ``suffix`` (the TLD), the ``declared`` language and ``text_lang``, the text-only prediction.
    ``smoothing`` is the pseudo-count, in pages, given to the parent level's prior. Each page is excluded from its own
    host prior. Missing evidence is ignored: a page with no text, declaration or URL gets the prior of pages without
    a TLD. Ties are broken alphabetically by language code. A model with no languages yields nulls.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    features_df = materialize_as_table(_extract_page_features(pages, model))
    output_cols = ["page_id", "host", "suffix", "declared", "text_lang"]
    if not model.languages:
        return features_df.select(
            *output_cols,
            F.col("text_lang").alias("lang"),
            F.lit(None).cast("double").alias("confidence"),
        )

    languages = list(model.languages)
    votes = [
        F.col("text_lang").eqNullSafe(language).cast("long") for language in languages
    ]
    vote_counts = F.array(*map(F.sum, votes))
    declared_index = F.coalesce(
        F.array_position(F.lit(languages), F.col("declared")), F.lit(0)
    ).cast("int")
    confusion_matrix = np.zeros((len(languages) + 1, len(languages)))
    for index, counts in features_df.groupBy(declared_index).agg(vote_counts).collect():
        confusion_matrix[index] = counts
    global_prior = (confusion_matrix.sum(axis=0) + 1) / (
        confusion_matrix.sum() + len(languages)
    )

    votes_df = look_up(
        features_df,
        materialize_as_table(
            features_df.groupBy("suffix").agg(vote_counts.alias("suffix_votes"))
        ),
        ["suffix"],
        "page_id",
    )
    for level in ("domain", "host"):
        aggregations = {
            f"{level}_{index}": (F.sum, vote) for index, vote in enumerate(votes)
        }
        level_votes = F.when(
            F.col(level).isNotNull(), F.array(*aggregations)
        ).otherwise(F.array(*votes))
        votes_df = with_group_totals(
            votes_df, [level], "page_id", **aggregations
        ).withColumn(f"{level}_votes", level_votes)

    prior = _country_prior(languages, global_prior, countries)
    for parent_votes, child_votes in pairwise(
        ["suffix_votes", "domain_votes", "host_votes", F.array(*votes)]
    ):
        sibling_votes = F.zip_with(
            parent_votes, child_votes, lambda total, own: total - own
        )
        votes_df = _normalize_weights(
            votes_df,
            F.zip_with(
                sibling_votes,
                prior,
                lambda observed, prior_prob: observed + smoothing * prior_prob,
            ),
        )
        prior = F.col("shares")
    metadata_weights = F.zip_with(
        prior,
        F.lit(_declaration_likelihoods(confusion_matrix, smoothing).tolist())[
            declared_index
        ],
        _multiply,
    )
    posterior_df = _normalize_weights(
        votes_df, F.zip_with(metadata_weights, "likelihoods", _multiply)
    )
    predicted_lang = F.element_at(
        F.lit(languages), F.array_position("shares", F.array_max("shares")).cast("int")
    )
    return posterior_df.select(
        *output_cols,
        predicted_lang.alias("lang"),
        F.array_max("shares").alias("confidence"),
    )


def _extract_page_features(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one compact feature row per page. ``likelihoods`` are scaled to a maximum of 1, and all 1 without text."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language_codes = pa.array([*model.languages, None], pa.string())
        for batch in split_batches_by_bytes(batches, MAX_BATCH_BYTES):
            log_likelihoods, ngram_counts = model.log_likelihoods(
                extract_visible_text(batch["text"])
            )
            log_likelihoods /= np.sqrt(1 + ngram_counts / _INDEPENDENT_NGRAMS)[:, None]
            likelihoods = np.exp(
                log_likelihoods
                - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
            )
            predicted_indices = np.column_stack(
                [likelihoods, np.where(ngram_counts > 0, -1, 2)]
            ).argmax(axis=1)
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "host": batch["host"],
                    "declared": extract_declared_language(batch["text"]),
                    "text_lang": language_codes.take(predicted_indices),
                    "likelihoods": build_list_column(
                        likelihoods.ravel(),
                        np.arange(len(batch) + 1) * len(model.languages),
                    ),
                }
            )

    html = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
    input_df = pages.select(
        F.col("page_id").cast("long"),
        extract_host(F.col("url")).alias("host"),
        html.alias("text"),
    )
    schema = "page_id long, host string, declared string, text_lang string, likelihoods array<double>"
    features_df = input_df.mapInArrow(extract_features, schema)
    return features_df.withColumns(
        {
            "domain": extract_registered_domain(F.col("host")),
            "suffix": extract_tld(F.col("host")),
        }
    )


def _declaration_likelihoods(
    confusion_matrix: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return P(declaration | language), with one row per declaration. Row 0 is for pages with no usable declaration."""
    num_languages = confusion_matrix.shape[1]
    smoothed_counts = confusion_matrix[1:] + smoothing * (
        _PRIOR_WEIGHT * np.eye(num_languages) + (1 - _PRIOR_WEIGHT) / num_languages
    )
    return np.vstack(
        [np.ones(num_languages), smoothed_counts / smoothed_counts.sum(axis=0)]
    )


def _country_prior(
    languages: list[str], global_prior: np.ndarray, countries: Mapping[str, str]
) -> Column:
    prior = F.lit(global_prior.tolist())
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if tlds := [
            tld for tld, tld_language in countries.items() if tld_language == language
        ]:
            tld_prior = F.lit(
                (_PRIOR_WEIGHT * one_hot + (1 - _PRIOR_WEIGHT) * global_prior).tolist()
            )
            prior = F.when(F.col("suffix").isin(tlds), tld_prior).otherwise(prior)
    return prior


def _normalize_weights(df: DataFrame, weights: Column) -> DataFrame:
    """Set ``shares`` to the weights divided by their sum."""
    summed_df = df.withColumn("shares", weights).withColumn(
        "total", F.aggregate("shares", F.lit(0.0), _add)
    )
    return summed_df.withColumn(
        "shares", F.transform("shares", lambda weight: weight / F.col("total"))
    )


def _add(left: Column, right: Column) -> Column:
    return left + right


def _multiply(left: Column, right: Column) -> Column:
    return left * right
