"""Case conversion using one-to-one character mappings.

Spark's ``upper`` and ``lower`` can expand one letter into two ('ß' becomes 'SS'), so capitalizing a word a second
time changes it again. Translating single characters keeps staging idempotent.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    regexp_extract_all,
    substr,
    substring,
    transform,
    translate,
    when,
)

_CASED_CODE_POINTS = range(0x20000)
_WORD_WITH_SEPARATOR_PATTERN = r"[\p{L}\p{Nd}]*+[^\p{L}\p{Nd}]*+"
_CAPITALIZED_WORD_PATTERN = r"^[A-Z][a-z]*+\z"


@cache
def _build_case_mapping(change: Callable[[str], str]) -> tuple[str, str]:
    """Return the characters that ``change`` maps to a single different character, and their replacements."""
    pairs = ((char, change(char)) for char in map(chr, _CASED_CODE_POINTS))
    mapping = {
        char: replacement
        for char, replacement in pairs
        if replacement != char and len(replacement) == 1
    }
    return "".join(mapping), "".join(mapping.values())


def upper_case(text: Column | str) -> Column:
    """Upper-case every letter that has a single-character upper-case form."""
    return translate(text, *_build_case_mapping(str.upper))


def lower_case(text: Column | str) -> Column:
    """Lower-case every letter that has a single-character lower-case form."""
    return translate(text, *_build_case_mapping(str.lower))


def capitalize_words(column: str) -> Column:
    """Capitalize each run of letters and digits: 'paid-up' becomes 'Paid-Up', whereas ``initcap`` returns 'Paid-up'.

    Most values are already a single capitalized word and take a fast path that skips tokenization.
    """

    def capitalize(word: Column) -> Column:
        return concat(
            upper_case(substring(word, 1, 1)), lower_case(substr(word, lit(2)))
        )

    text = col(column)
    words = regexp_extract_all(text, lit(_WORD_WITH_SEPARATOR_PATTERN), 0)
    return when(text.rlike(_CAPITALIZED_WORD_PATTERN), text).otherwise(
        array_join(transform(words, capitalize), "")
    )
