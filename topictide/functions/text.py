"""Column expressions for cleaning, truncating and tokenizing text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    instr,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    substring,
    when,
)

# Prefixes and substrings that identify quoted lines and their attribution lines.
QUOTE_PREFIXES = (">", "|", "In article", "Quoted from")
QUOTE_PHRASES = ("writes in", "writes:", "wrote:", "says:", "said:")

# Unicode whitespace (the highest code point is U+3000), plus the separators U+001C to U+001F.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Possessive quantifiers prevent backtracking, so long whitespace runs match in linear time.
_INDENT = r"[\p{IsWhite_Space}\x1C-\x1F&&[^\n]]*+"
_BEFORE_LAST_DIVIDER = rf"(?s)\A.+(?=\n{_INDENT}-*+{_INDENT}(?:\n|\z))"


def truncate_text(text: Column, limit: int | None) -> Column:
    """Truncate to `limit` code points, ignoring word boundaries. None disables truncation."""
    return text if limit is None else substring(text, 1, limit)


def flatten_newlines(text: Column) -> Column:
    """Replace each line feed with a space, preserving carriage returns and repeated spaces."""
    return replace(text, lit("\n"), lit(" "))


def strip_header(text: Column) -> Column:
    """Return the text after the first blank line, or an empty string if there is no blank line."""
    separator_pos = instr(text, "\n\n")
    return when(separator_pos > 0, substr(text, separator_pos + 2)).when(
        separator_pos == 0, ""
    )


def strip_signature(text: Column) -> Column:
    """Remove the last blank or hyphen-only line, if any, and everything after it."""
    body = regexp_substr(btrim(text, lit(_WHITE_SPACE)), lit(_BEFORE_LAST_DIVIDER))
    return coalesce(body, text)


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines and their attribution lines."""

    def is_unquoted(line: Column) -> Column:
        quote_conditions = [
            *map(line.startswith, QUOTE_PREFIXES),
            *map(line.contains, QUOTE_PHRASES),
        ]
        return ~reduce(or_, quote_conditions)

    return array_join(F.filter(split(text, "\n"), is_unquoted), "\n")


def strip_boilerplate(text: Column) -> Column:
    """Remove the header, signature and quoted lines from a post. Nulls are preserved."""
    return strip_quotes(strip_signature(strip_header(text)))


def terms(text: Column) -> Column:
    """Tokenize text into lowercase runs of consecutive letters, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
