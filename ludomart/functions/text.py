"""Text cleaning and name normalization."""

import re
import unicodedata
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

# Printable ASCII words separated by single spaces.
_NORMALIZED_TEXT_PATTERN = r"\A(?>[!-~]+)(?: [!-~]+)*+\z"

# Maps Latin, Greek, Cyrillic and kana letters with diacritics to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for block in (range(0xC0, 0x500), range(0x1E00, 0x2000), range(0x3040, 0x3100))
    for letter in map(chr, block)
    if letter.isalpha() and not unicodedata.is_normalized("NFD", letter)
}


def tidy(text: Column) -> Column:
    """Trim spaces, then collapse each run of ASCII whitespace into a single space.

    Only spaces are trimmed, so a leading tab becomes a space. Nearly all values are already
    normalized, and detecting those is much cheaper than rewriting them.
    """
    collapsed = regexp_replace(trim(text), r"[\t-\r ]+", " ")
    return when(text.rlike(_NORMALIZED_TEXT_PATTERN), text).otherwise(collapsed)


def equals_any_ignore_case(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text equals any of `words`, ignoring case and surrounding spaces."""
    return text.rlike(rf"(?i)\A *(?:{'|'.join(map(re.escape, words))}) *\z")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def fold_code(text: Column | str) -> Column:
    """Normalize a code by keeping only ASCII letters and digits, then lowercasing it."""
    return ascii_lower(regexp_replace(text, "[^A-Za-z0-9]+", ""))


def fold_name(text: Column | str) -> Column:
    """Normalize like `fold_code`, but keep non-ASCII characters other than the no-break space."""
    return ascii_lower(regexp_replace(text, r"[\x00-/:-@\[-`{-\x7F\xA0]+", ""))


def plain_words(text: Column) -> Column:
    """Normalize text to lowercase, single-spaced words without accents or punctuation."""
    without_marks = regexp_replace(text, r"\p{M}++", "")
    unaccented = translate(
        without_marks,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    text = when(length(text) == octet_length(text), text).otherwise(unaccented)
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{N}]++", " "))
