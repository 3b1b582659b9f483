"""Trimming, unquoting and empty-string checks with Unicode whitespace support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    when,
)

# Characters with the Unicode White_Space property. Spark's default trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Regex character class matching any Unicode letter or digit, or an underscore.
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Greedily matches balanced outer quotes around either a single quote character or the value.
_QUOTED = r'(?s)\A("*)(?:"|(.*))\1\z'


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def unquote(field: Column | str) -> Column:
    """Trim a raw field, then remove all matching pairs of outer double quotes.

    Not idempotent: whitespace inside the quotes is preserved, so apply exactly once per field.
    """
    text = _to_column(field)
    # Fast path: nearly every field has exactly one pair of quotes, which needs no regex.
    has_one_quote_pair = (
        text.startswith('"') & text.endswith('"') & ~text.startswith('""')
    )
    inner = substring(text, 2, length(text) - 2)
    return when(has_one_quote_pair, inner).otherwise(
        regexp_extract(strip(text), _QUOTED, 2)
    )


def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Supports Parquet predicate pushdown."""
    return _to_column(text).isNotNull() & (_to_column(text) != "")


def has_text(text: Column | str) -> Column:
    """Check that the text contains a non-whitespace character. Never returns null."""
    return coalesce(strip(text) != "", lit(False))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty text with `default`."""
    return coalesce(null_if_empty(text), lit(default))


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text
