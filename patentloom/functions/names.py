"""Normalisation of person names, company names and countries."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    regexp_replace,
    try_element_at,
    upper,
    when,
)

from patentloom.functions.text import (
    WORD_CHARACTER,
    is_filled,
    default_if_empty,
    squeeze,
    strip,
)

UNKNOWN_COUNTRY = "Unknown"
UNKNOWN_COMPANY = "Unknown Company"

# Maps upper-case country name variants to their country code.
COUNTRY_ALIASES = {"U.S.": "US", "USA": "US", "UNITED STATES": "US"}

# Legal forms to remove from company names.
LEGAL_FORM_ABBREVIATIONS = ("ltd", "inc", "corp", "llc")
LEGAL_FORM_WORDS = ("corporation", "limited")

# Name substrings that identify a university or a government body.
UNIVERSITY_KEYWORDS = ("univ", "college", "institute")
GOVERNMENT_KEYWORDS = ("gov", "national", "department")

# Java lookbehinds use whole code points only if the pattern contains one above U+FFFF, hence the
# letter U+10000. An abbreviation's trailing dot matches only if a word character directly follows.
_LEGAL_FORM = (
    rf"(?iu)(?<!{WORD_CHARACTER}|{chr(0x10000)})"
    rf"(?:(?:{'|'.join(LEGAL_FORM_ABBREVIATIONS)})\.(?={WORD_CHARACTER})"
    rf"|(?:{'|'.join(LEGAL_FORM_ABBREVIATIONS + LEGAL_FORM_WORDS)})(?!{WORD_CHARACTER}))"
)


def format_person_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space, returning an empty string if both are missing."""
    return strip(concat_ws(" ", first_name, last_name))


def company_name(name: Column | str) -> Column:
    """Remove legal forms from a company name so that 'Acme Ltd' and 'Acme LLC' match."""
    return default_if_empty(
        squeeze(regexp_replace(name, _LEGAL_FORM, "")), UNKNOWN_COMPANY
    )


def standard_country(
    place: Column | str, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Trim and upper-case a country and resolve aliases, returning 'Unknown' if null or empty."""
    code = upper(strip(place))
    alias_map = create_map(*[lit(text) for pair in aliases.items() for text in pair])
    resolved = coalesce(try_element_at(alias_map, code), code) if aliases else code
    return when(is_filled(place), resolved).otherwise(UNKNOWN_COUNTRY)


def is_university(name: Column) -> Column:
    return name.rlike("(?i)" + "|".join(UNIVERSITY_KEYWORDS))


def is_government(name: Column) -> Column:
    return name.rlike("(?i)" + "|".join(GOVERNMENT_KEYWORDS))


def owner_type(name: Column) -> Column:
    """Classify an owner by name. University keywords take precedence over government keywords."""
    return (
        when(is_university(name), "University")
        .when(is_government(name), "Government")
        .otherwise("Corporate")
    )
