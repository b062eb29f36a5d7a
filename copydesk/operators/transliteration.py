"""ASCII folding for any script, with mappings built from the symbols found in a corpus."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, length

from copydesk.functions.constants import lookup
from copydesk.functions.text import CODE_POINT, fold_to_ascii, non_ascii_symbols
from copydesk.operators.sizing import collect_bounded

# Context-dependent letters are transliterated as a unit: a kana with its adjacent small kana and
# marks, or an Indic, Tibetan or Khmer letter with its vowel sign.
SYLLABLE_PATTERN = (
    r"[っッｯ]?[ぁ-ゖァ-ヺｦ-ﾝ][\u3099\u309Aﾞﾟ]?[ぁぃぅぇぉゃゅょァィゥェォャュョｧ-ｮ]?[ーｰ]?"
    r"|[\u0900-\u0DFF\u0F40-\u0F6C\u1780-\u17B3&&\p{L}][\u093C\u09BC\u0A3C]?"
    r"[\u0900-\u0DFF\u0F71-\u0F84\u17B6-\u17D3&&\p{M}]"
    rf"|{CODE_POINT}"
)
# Upper bound on the number of distinct matches of SYLLABLE_PATTERN.
_MAX_SYLLABLES = 2_500_000
_SYMBOLS_PER_CALL = 1000

# Overrides for letters that lose their sound when diacritics are stripped or have no ASCII base.
_CYRILLIC_TO_ASCII = {
    "ё": "yo",
    "ж": "zh",
    "й": "y",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ю": "yu",
    "я": "ya",
    "є": "ye",
    "ї": "yi",
    "ђ": "dj",
    "ћ": "c",
    "џ": "dzh",
    "ә": "a",
    "ғ": "gh",
    "қ": "q",
    "ң": "ng",
    "ө": "o",
    "ұ": "u",
    "ү": "u",
    "һ": "h",
}
_DIACRITIC_DIGRAPHS = {"č": "ch", "ġ": "gh", "ḵ": "kh", "š": "sh", "ś": "sh", "ž": "zh"}
_FALLBACK_REPLACEMENTS = {
    "ə": "e",
    "ǝ": "e",
    "ɔ": "o",
    "ɣ": "gh",
    "ʃ": "sh",
    "ʒ": "zh",
    "ʿ": "a",
    "ʾ": "'",
    "ʔ": "'",
}
_UNICODE_NAME_PATTERN = re.compile(
    r".* (?:LETTER|SYLLABLE|SYLLABICS|VOWEL SIGN|SEMIVOWEL SIGN|VOWEL) "
    r"(?:.* (?=\w+YANNA$))?-?([A-Z]+?)(?:YANNA)?\b"
)


def build_fold_map(texts: DataFrame) -> dict[str, str]:
    """Map the non-ASCII symbols and ``SYLLABLE_PATTERN`` matches in ``text`` to ASCII.

    Only distinct syllables are collected to the driver. They are romanized with Spark's bundled
    ICU library, falling back to their Unicode names, and omitted if neither works. The result can
    be passed to ``TextCleaner`` as ``folds``.
    """
    spark = texts.sparkSession
    syllables_df = texts.select(
        explode(non_ascii_symbols(col("text"), SYLLABLE_PATTERN))
    ).distinct()
    syllables = collect_bounded(syllables_df, _MAX_SYLLABLES, "syllables")[
        0
    ].to_pylist()
    symbols = sorted({*syllables, *"".join(syllables)})

    normalized = [unicodedata.normalize("NFKC", symbol) for symbol in symbols]
    latin_forms = _apply_icu_transforms(
        spark,
        "Any-Latin; si-si_Latn",
        _apply_replacements(normalized, _CYRILLIC_TO_ASCII),
    )
    digraph_forms = [
        latin if latin == original else replaced
        for original, latin, replaced in zip(
            normalized,
            latin_forms,
            _apply_replacements(latin_forms, _DIACRITIC_DIGRAPHS),
        )
    ]
    ascii_forms = _apply_icu_transforms(
        spark, "Latin-ASCII", _apply_replacements(digraph_forms, _FALLBACK_REPLACEMENTS)
    )
    fold_map = {
        symbol: _fold_to_ascii(symbol, romanized)
        for symbol, romanized in zip(symbols, ascii_forms)
    }
    return {symbol: folded for symbol, folded in fold_map.items() if folded is not None}


def _apply_replacements(
    symbols: Sequence[str], replacements: Mapping[str, str]
) -> list[str]:
    uppercase_map = {
        letter.upper(): spelling.capitalize()
        for letter, spelling in replacements.items()
    }
    table = str.maketrans({**uppercase_map, **replacements})
    return [symbol.translate(table) for symbol in symbols]


def _apply_icu_transforms(
    spark: SparkSession, transforms: str, symbols: Sequence[str]
) -> list[str]:
    """Transliterate symbols in batches, one per line since ICU transforms are context-sensitive."""
    icu = spark._jvm.com.ibm.icu.text.Transliterator.getInstance(transforms)
    offsets = range(0, len(symbols), _SYMBOLS_PER_CALL)
    batches = (
        "\n".join(symbols[offset : offset + _SYMBOLS_PER_CALL]) for offset in offsets
    )
    return [line for batch in batches for line in icu.transliterate(batch).split("\n")]


def _fold_to_ascii(symbol: str, romanized: str) -> str | None:
    """Convert the non-ASCII characters that remain after ICU transliteration.

    Marks may be dropped, but returns ``None`` if a letter would be lost.
    """
    folded = ""
    for character in romanized.replace("~", "") if symbol[0].isalpha() else romanized:
        name = unicodedata.name(character, "")
        category = unicodedata.category(character)
        if character.isascii():
            folded += character
        elif category == "Nd":
            folded += str(unicodedata.digit(character))
        elif category == "Sc":
            folded += name.removesuffix(" SIGN") + " "
        elif category[0] in "LM" and (name_match := _UNICODE_NAME_PATTERN.match(name)):
            # A vowel sign replaces the inherent vowel of the preceding consonant.
            spelling = (
                name_match[1].capitalize()
                if category == "Lu"
                else name_match[1].lower()
            )
            folded = (
                folded.rstrip("aeiou") if category[0] == "M" else folded
            ) + spelling
        elif category[0] != "M" and category != "Cf":
            return None
    if symbol[0].isalpha() and not folded.strip():
        return None
    # CJK text has no spaces, so add one to keep a whole sentence from becoming a single token.
    return folded + " " if unicodedata.name(symbol[0], "").startswith("CJK") else folded


def fold_texts(texts: DataFrame, fold_map: Mapping[str, str]) -> DataFrame:
    """Replace ``text`` with ``folded_text`` and count mapped and unmapped non-ASCII code points."""
    pattern = SYLLABLE_PATTERN if any(len(key) > 1 for key in fold_map) else CODE_POINT
    mapped_symbols = F.filter(
        "_symbols", lambda symbol: lookup(fold_map, symbol).isNotNull()
    )
    return (
        texts.withColumn("_symbols", non_ascii_symbols(col("text"), pattern))
        .withColumn("folded_text", fold_to_ascii(col("text"), fold_map, pattern))
        .withColumn("n_folded", length(array_join(mapped_symbols, "")).cast("bigint"))
        .withColumn("n_unlisted", length(array_join("_symbols", "")) - col("n_folded"))
        .drop("text", "_symbols")
    )
