import random
import re
import string
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, repeat, size

from copydesk.functions import text
from copydesk.functions.arrays import count_term_frequencies
from copydesk.functions.constants import drop_words, keep_words, lookup
from copydesk.functions.language import detect_language
from copydesk.operators.cleaning import TextCleaner
from copydesk.operators.lemmas import build_inflection_table, build_inflection_map
from copydesk.operators.transliteration import fold_texts, build_fold_map
from copydesk.queries import text as queries
from copydesk.sources.words import load_lemmas
from tests.support import assert_rows_equal, connect_duckdb, collect_sorted_rows

ASCII_FOLDINGS = {
    "é": "e",
    "ß": "ss",
    "½": "1/2",
    "€": "EUR",
    "́": "",
    "’": "'",
    "𝐀": "A",
}


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"id int, text {data_type}")
    return [row[1] for row in sorted(df.select("id", expression).collect())]


@pytest.fixture(scope="module")
def noise():
    """Generate random test strings from the full ASCII range plus Unicode edge cases."""
    alphabet = [*map(chr, range(128)), *ASCII_FOLDINGS, "🙂", "ж", "\xa0", " ", "\x85"]
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)]


def test_fold_normalize_and_tokenize_match_python_reference(spark, noise):
    folded = [
        re.sub(r"[^\0-\x7f]", lambda m: ASCII_FOLDINGS.get(m[0], " "), value)
        for value in noise
    ]
    translation_table = str.maketrans(
        string.punctuation, " " * len(string.punctuation), string.digits
    )
    normalized = [value.lower().translate(translation_table) for value in folded]

    assert (
        evaluate(spark, text.fold_to_ascii(col("text"), ASCII_FOLDINGS), noise)
        == folded
    )
    assert (
        evaluate(spark, text.normalize(col("text"), ASCII_FOLDINGS), noise)
        == normalized
    )
    assert (
        evaluate(spark, text.normalize(col("text"), ASCII_FOLDINGS), normalized)
        == normalized
    )
    tokens = [value.split() for value in normalized]
    assert evaluate(spark, text.tokenize(col("text"), ASCII_FOLDINGS), noise) == tokens


def test_ascii_folding_counts_code_points(spark):
    texts_df = spark.createDataFrame([("é🙂éж",), ("",)], "text string")
    assert_rows_equal(
        fold_texts(texts_df, ASCII_FOLDINGS), [("e e ", 2, 2), ("", 0, 0)]
    )


def test_split_terms_splits_on_any_ascii_whitespace(spark):
    values = [" a  b ", "a\tb\r\nc\n", "É\xa0x y", "", None]
    expected = [["a", "b"], ["a", "b", "c"], ["É\xa0x", "y"], [], []]
    assert evaluate(spark, text.split_terms("text"), values) == expected


def test_cleaner_does_not_truncate_long_text(spark, cleaner):
    df = spark.range(1).select(repeat(lit("The goals é "), 200_000).alias("text"))
    assert cleaner.clean(df).select(size("terms")).first()[0] == 400_000


@pytest.mark.parametrize(
    ("raw", "verdict"),
    [
        ("THE end of THE day", ("en", 2)),
        ("the the the FÜR und", ("de", 2)),
        ("the und", ("de", 1)),
        ("it's 2the3", ("en", 3)),
        ("fur theé", ("und", 0)),
        (None, ("und", 0)),
    ],
)
def test_detects_language_with_most_distinct_stop_words(spark, cleaner, raw, verdict):
    assert evaluate(spark, detect_language(col("text"), cleaner.stop_words), [raw]) == [
        verdict
    ]


def test_cleaner_handles_empty_word_tables(spark):
    df = spark.createDataFrame([("The café",)], "text string")
    empty_cleaner = TextCleaner({})
    assert empty_cleaner.clean(df).isEmpty()
    assert empty_cleaner.with_terms(
        df, empty_cleaner.tokens(col("text"))
    ).first().terms == ["the", "caf"]


def test_word_filters_and_lookups_handle_special_characters(spark):
    words = ["it's", 'a"b', "\\", "${x}", "🙂", ""]
    tokens = [[*words, "other"]]
    assert evaluate(spark, keep_words(col("text"), words), tokens, "array<string>") == [
        words
    ]
    assert evaluate(spark, drop_words(col("text"), words), tokens, "array<string>") == [
        ["other"]
    ]
    word_index = lookup({word: n for n, word in enumerate(words)}, col("text"), "int")
    assert evaluate(spark, word_index, [*words, "other", None]) == [
        *range(6),
        None,
        None,
    ]


def test_term_frequencies_are_counted_per_row(spark):
    arrays = [list("abracadabra"), ["x"], []]
    frequencies = evaluate(
        spark, count_term_frequencies("text"), arrays, "array<string>"
    )
    assert [dict(pairs) for pairs in frequencies] == [
        Counter(array) for array in arrays
    ]


LEXICON = "party match wolf mouse news new ax axe axis bus woman glass glasses datum a".split()
LEMMA_EXCEPTIONS = [
    ("mice", "mouse"),
    ("news", "news"),
    ("axes", "axis"),
    ("axes", "axe"),
    ("geese", "goose"),
    ("parties", "unlisted"),
]


def test_lemma_rules():
    lemmas = build_inflection_map(LEXICON, LEMMA_EXCEPTIONS)
    tokens = (
        "matches wolves mice news axes buses women glasses geese parties womens running"
    )
    expected = "match wolf mouse news axe bus woman glass geese parties womens running"
    assert [lemmas.get(token, token) for token in tokens.split()] == expected.split()


def test_inflection_table_matches_in_memory_map(spark, data_dir):
    lexicon_df = spark.createDataFrame([(noun,) for noun in LEXICON], "lemma string")
    exceptions_df = spark.createDataFrame(
        LEMMA_EXCEPTIONS, "word_form string, lemma string"
    )
    assert dict(
        collect_sorted_rows(build_inflection_table(lexicon_df, exceptions_df))
    ) == build_inflection_map(LEXICON, LEMMA_EXCEPTIONS)

    fallback_df = load_lemmas(spark, data_dir, max_nouns=10)
    assert isinstance(fallback_df, DataFrame)
    assert dict(collect_sorted_rows(fallback_df)) == load_lemmas(spark, data_dir)


@pytest.mark.parametrize("joined", [False, True])
def test_cleaner_save_load_round_trip(spark, cleaner, tmp_path, joined):
    if joined:
        lemmas_df = spark.createDataFrame(
            list(cleaner.lemmas.items()), "token string, lemma string"
        )
        entries = [
            (word, lang) for lang, words in cleaner.stop_words.items() for word in words
        ]
        stop_words_df = spark.createDataFrame(entries, "token string, lang string")
        cleaner = replace(cleaner, stop_words=stop_words_df, lemmas=lemmas_df)
    cleaner.save(spark, str(tmp_path))
    texts = ["The mice, the MICE’s B2B parties", "der und", "of the", None, "The mice"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")

    cleaned_df = TextCleaner.load(spark, str(tmp_path)).clean_or_null(df)
    expected_terms = [["mouse", "mouse", "bb", "party"], None, [], None, ["mouse"]]
    assert_rows_equal(cleaned_df, list(enumerate(expected_terms)))


@pytest.mark.parametrize(
    "query", [queries.detect_language, queries.preprocess_text, queries.corpus_funnel]
)
def test_stop_word_join_matches_in_memory_lookup(
    spark, small_data_dir, monkeypatch, query
):
    expected_df = query(spark, small_data_dir)
    monkeypatch.setattr("copydesk.sources.words.MAX_WORDS", 10)
    assert_rows_equal(query(spark, small_data_dir), expected_df)


def test_any_script_is_romanized(spark):
    texts_df = spark.createDataFrame(
        [("Москва, Αθήνα, 北京, 서울, €5 cafe\u0301 ﬂ🙂",)], "text string"
    )
    row = fold_texts(texts_df, build_fold_map(texts_df)).first()
    assert row.folded_text == "Moskva, Athena, bei jing , seoul, EURO 5 cafe fl "
    assert row.n_unlisted == 1


def test_transliteration_is_phonetic_and_context_sensitive(spark):
    expected = {
        "Әлем": "Alem",
        "عمان": "aman",
        "Ялта Чехов Шолохов Жуков": "Yalta Chekhov Sholokhov Zhukov",
        "きょう がっこう コーヒー": "kyou gakkou kohi",
        "नमस्ते": "namaste",
        "ສະບາຍດີ": "soaboaanyodoii",
        "ලංකා": "lamka",
        "བོད": "boda",
        "ខ្មែរ": "khamaero",
        "Škoda": "Skoda",
    }
    texts_df = spark.createDataFrame(
        [(text, text) for text in expected], "source string, text string"
    )
    folded_df = fold_texts(texts_df, build_fold_map(texts_df)).select(
        "source", "folded_text", "n_unlisted"
    )
    assert_rows_equal(
        folded_df, [(text, romanized, 0) for text, romanized in expected.items()]
    )


def test_transliterated_world_articles_have_few_unmapped_characters(
    spark, small_data_dir
):
    pdf = queries.transliterate_world_articles(spark, small_data_dir).toPandas()
    assert pdf.article_id.is_unique and pdf.folded_text.map(str.isascii).all()
    assert pdf.n_unlisted.sum() < 0.01 * pdf.n_folded.sum()


def test_fold_map_for_basic_multilingual_plane_is_ascii(spark):
    chars = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x10000)]))
    fold_map = build_fold_map(spark.createDataFrame([(chars,)], "text string"))
    assert len(fold_map) > 30_000
    assert all(folded.isascii() for folded in fold_map.values())
    assert all(
        folded.strip() and "~" not in folded
        for char, folded in fold_map.items()
        if char.isalpha()
    )


def test_transliterated_archive_is_ascii_and_drops_no_letters(spark, data_dir):
    source_sql = (
        "SELECT DISTINCT article_id, concat(headline, body_text) FROM news_articles"
    )
    originals = dict(connect_duckdb(data_dir).sql(source_sql).fetchall())
    rows = queries.transliterate_any_script(spark, data_dir).collect()

    assert sorted(row.article_id for row in rows) == sorted(originals)
    for row in rows:
        assert row.folded_text.isascii()
        n_letters = sum(map(str.isalpha, originals[row.article_id]))
        assert sum(map(str.isalpha, row.folded_text)) >= n_letters


def test_ngram_language_detector_is_accurate_on_holdout(spark, data_dir):
    pdf = queries.detect_language_ngrams(spark, data_dir).toPandas()
    holdout_pdf = pdf[pdf.side == "holdout"]
    assert 0.05 < len(holdout_pdf) / len(pdf) < 0.15
    assert (holdout_pdf.lang == holdout_pdf.predicted_lang).mean() >= 0.95
