"""The pages and URLs in this file are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

from copydesk.llm import markup
from copydesk.llm.language import fit_text_model, identify_languages
from tests.llm.support import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELLED_SCHEMA = "lang string, text string"
SENTENCES = {
    "de": "der schnelle fuchs springt über den faulen hund und läuft nach hause",
    "en": "the quick fox jumps over the lazy dog and then walks all the way home",
    "fr": "le renard rapide saute par-dessus le chien paresseux et rentre à la maison",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_text_model(
        create_df(
            spark, [*SENTENCES.items(), (None, "x"), ("en", None)] * 20, LABELLED_SCHEMA
        )
    )


def html(body, declared_lang=None):
    attribute = f' lang="{declared_lang}"' if declared_lang else ""
    return f"<html{attribute}><body><p>{body}</p></body></html>"


def test_identifies_language_from_each_available_signal(spark, model):
    background_rows = [
        (100, f"https://www.{lang}-site.com/{n}", html(text, lang))
        for lang, text in SENTENCES.items()
        for n in range(15 if lang == "en" else 10)
    ]
    cases = {
        "the text beats tag and host": (
            "http://www.en-site.com",
            html(SENTENCES["de"], "en"),
            "de",
        ),
        "the tag": ("http://new.org/", html("", "FR-ca"), "fr"),
        "the host": ("HTTP://user@WWW.DE-SITE.COM:80/x", html(""), "de"),
        "the domain": ("http://shop.fr-site.com/", None, "fr"),
        "the suffix": ("http://neu.at/", "", "de"),
        "the commonest language": (None, None, "en"),
        "the end of a long page": (None, "<b>" * 30_000 + SENTENCES["fr"], "fr"),
    }
    rows = [(n, url, page) for n, (url, page, _) in enumerate(cases.values())]
    pages = create_df(
        spark, [*background_rows, *rows, rows[0], (None, "", "<")], PAGES_SCHEMA
    )
    predictions = identify_languages(pages.withColumn("host", lit(1)), model).collect()
    assert len(predictions) == len(background_rows) + len(rows) + 2
    assert all(1 / 3 <= row.confidence <= 1 for row in predictions)
    lang_by_page = {row.page_id: row.lang for row in predictions}
    assert {name: lang_by_page[n] for n, name in enumerate(cases)} == {
        name: lang for name, (_, _, lang) in cases.items()
    }


def test_extracts_visible_text_declared_language_and_domain(spark):
    page = lit(
        '<meta content="pt-BR" http-equiv="Content-Language"><script>var t="</p>";</script>'
        "<nav>menu</nav><!-- ad --><p>1 < 2&nbsp;ok</p>"
    )
    parsed_df = spark.range(1).select(
        markup.visible_text(page),
        markup.declared_language(page),
        markup.domain(markup.host(lit("https://a.b.Shop.co.uk/x?y=@z"))),
        markup.domain(lit("localhost")),
    )
    assert tuple(parsed_df.first()) == ("1 < 2 ok", "pt", "shop.co.uk", "localhost")


def test_empty_input_returns_undetermined_model_and_no_predictions(spark):
    empty_model = fit_text_model(create_df(spark, [], LABELLED_SCHEMA))
    assert empty_model.languages == ("und",)
    assert (
        identify_languages(create_df(spark, [], PAGES_SCHEMA), empty_model).collect()
        == []
    )
