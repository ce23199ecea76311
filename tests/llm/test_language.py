"""Test language identification on synthetic pages: text takes precedence, with URL and markup hints as the fallback."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapledger.llm.language import identify_languages
from snapledger.llm.language_model import train_language_model
from snapledger.llm.web_pages import (
    extract_declared_language,
    extract_registered_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from snapledger.sources.tables import read_table
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    generate_words,
    add_dirty_rows_and_columns,
)

SYLLABLES = {
    "de": ("sch", "ung", "ein", "ü"),
    "en": ("th", "ing", "wh", "ed"),
    "fr": ("eau", "oi", "é", "que"),
}


def generate_text(language, num_words=30, seed=0):
    return " ".join(generate_words(random.Random(seed), num_words, SYLLABLES[language]))


def make_html_page(text, declared_lang=None):
    return (
        f"<html lang='{declared_lang}'><p>{text}</p></html>"
        if declared_lang
        else f"<p>{text}</p>"
    )


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def languages(spark, model, rows):
    return [
        lang
        for _, (lang,) in sorted(
            collect_by_id(
                identify_languages(make_pages_df(spark, rows), model), "lang"
            ).items()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    lang_codes = [*SYLLABLES, None]
    texts = {
        n: generate_text(lang_codes[n % 4] or "de", seed=n) if n > 3 else None
        for n in range(200)
    }
    return train_language_model(
        add_dirty_rows_and_columns(
            make_documents_df(spark, texts, lang=lambda n: lang_codes[n % 4])
        )
    )


def test_hints_classify_pages_without_text_but_unambiguous_text_overrides_them(
    spark, model
):
    crawl = [
        (f"http://site{n}.com/", make_html_page(generate_text("en"), "en"))
        for n in range(40)
    ]
    crawl += [("http://www.blatt.com/", make_html_page(generate_text("de"), "de"))] * 20
    crawl += [("http://fr.blatt.com/", make_html_page(generate_text("fr"), "fr"))] * 8
    expected = {
        ("http://fr.blatt.com/2024", make_html_page("2024")): "fr",
        ("http://new.blatt.com/", None): "de",
        ("http://unknown.fr/", ""): "fr",
        ("http://unknown.com/", ""): "en",
        ("http://unknown.org/", make_html_page("", "FR-ca")): "fr",
        ("http://www.blatt.com/x", make_html_page(generate_text("en"), "de")): "en",
    }
    assert languages(spark, model, [*expected, *crawl])[: len(expected)] == list(
        expected.values()
    )


def test_language_declared_by_every_page_is_uninformative(spark, model):
    crawl = [
        (
            f"http://site{n}.com/",
            make_html_page(generate_text("de" if n % 4 else "en"), "en"),
        )
        for n in range(200)
    ]
    assert (
        languages(
            spark, model, [("http://other.com/", make_html_page("", "en")), *crawl]
        )[0]
        == "de"
    )


def test_held_out_texts_are_identified_without_hints(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    held_out_df = docs.filter("doc_id % 5 = 0")
    text_only_df = held_out_df.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    predictions = collect_by_id(
        identify_languages(
            text_only_df, train_language_model(docs.filter("doc_id % 5 != 0"))
        ),
        "lang",
    )
    assert len(
        predictions.items() & collect_by_id(held_out_df, "lang").items()
    ) >= 0.97 * len(predictions)


def test_every_edge_case_page_gets_a_prediction(spark, model):
    urls = [None, "", "not an address", "http://", "http://10.0.0.1:80/"]
    pages_df = add_dirty_rows_and_columns(
        make_pages_df(
            spark, [(urls[n % 5], text) for n, text in make_edge_case_texts().items()]
        ),
        "page_id",
    )
    predictions = identify_languages(
        pages_df.withColumn("host", F.lit(1)), model
    ).collect()
    assert len(predictions) == 3 * len(make_edge_case_texts())
    assert all(
        row.lang in SYLLABLES and 1 / 3 <= row.confidence <= 1 for row in predictions
    )
    assert identify_languages(pages_df.limit(0), model).collect() == []
    untrained_model = train_language_model(make_documents_df(spark, {}, lang=str))
    assert {
        (row.lang, row.confidence)
        for row in identify_languages(pages_df, untrained_model).collect()
    } == {(None, None)}


def test_extracts_visible_text_and_declared_language_from_html():
    html = pa.array(
        [
            '<HTML xml:lang="DE-at"><script>a="</p>x"</script><!-- <b>y</b> --><nav>menu</nav>caf&eacute; <b>ok',
            "<meta http-equiv=Content-Language content='fr'><footer>only this</footer>",
            '<html data-slang="no">a < b',
        ]
    )
    assert [
        " ".join(text.split()) for text in extract_visible_text(html).to_pylist()
    ] == ["café ok", "only this", "a < b"]
    assert extract_declared_language(html).to_pylist() == ["de", "fr", None]


def test_parses_urls_into_host_registered_domain_and_tld(spark):
    expected = {
        "HTTPS://user@Shop.Example.co.uk.:8080/a?b@c": (
            "shop.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "example.org:81/x": ("example.org", "example.org", "org"),
        "http://a.b.example.museum": ("a.b.example.museum", "example.museum", ""),
        "http://10.0.0.1/": ("10.0.0.1", "10.0.0.1", ""),
        "/relative": (None, None, ""),
    }
    host = extract_host(F.col("url"))
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        collect_by_id(
            urls_df.select(
                "url", host, extract_registered_domain(host), extract_tld(host)
            )
        )
        == expected
    )
