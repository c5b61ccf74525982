"""Text expressions for whitespace tokenization, preserving case and punctuation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName, as_column

# Unicode whitespace and the separators U+001C to U+001F, for use inside a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# The only uppercase letters outside A-Z that lowercase into a-z.
_SPECIAL_LOWERCASE_MAP = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i",
    "\N{KELVIN SIGN}": "k",
}


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into an ordered array of words; return null for null input."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), "")


def is_not_blank(text: ColumnOrName) -> Column:
    """Return true if the text is not blank, short-circuiting at the first non-whitespace character."""
    return as_column(text).rlike(f"[^{WHITE_SPACE}]")


def alphabet_bucket(word: ColumnOrName, last_letters: str = "ir") -> Column:
    """Return the bucket index for a word's lowercased first character, compared by code point.

    Each of ``last_letters`` is an inclusive upper bound: by default digits and a-i map to 0, j-r to 1, and all
    later characters to 2. Only letters that lowercase into a-z can change bucket, so only those are lowercased.
    """
    code_point = F.ascii(word)
    lowercased = F.when(
        code_point.between(ord("A"), ord("Z")), code_point + (ord("a") - ord("A"))
    )
    for upper, lower in _SPECIAL_LOWERCASE_MAP.items():
        lowercased = lowercased.when(code_point == ord(upper), ord(lower))
    return sum(
        (
            (lowercased.otherwise(code_point) > ord(letter)).cast("int")
            for letter in last_letters
        ),
        F.lit(0),
    )
