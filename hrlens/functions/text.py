"""Text expressions: person names and the cleaning of raw extract values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole values that mean "missing" in raw CSV extracts (matched exactly, before trimming).
MISSING_TOKENS = ["NULL", "null", "", "NA", "N/A", "NaN", "nan"]

# Values that still mean "missing" once whitespace and quotes are removed.
LEFTOVER_MISSING = ["None", "<NA>"]

# White space characters trimmed from both ends of a value: the ASCII controls
# tab, line feed, vertical tab, form feed, carriage return, the file/group/record/
# unit separators, space, next line, no-break space and the Unicode space
# separators, line and paragraph separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction such as .4) and an optional exponent. Nothing may follow, not even a line feed.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a NULL part counts as empty text, nothing trimmed."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def nullify_token(value: Column, tokens: list[str] | None = None) -> Column:
    """NULL when the whole value is one of the missing-data tokens; case and spaces matter."""
    return F.when(~value.isin(tokens if tokens is not None else MISSING_TOKENS), value)


def clean_string(value: Column) -> Column:
    """Trims white space of any kind, deletes every double quote, then maps None/<NA> to NULL."""
    stripped = F.replace(F.trim(value, F.lit(WHITE_SPACE)), F.lit('"'), F.lit(""))
    return F.when(~stripped.isin(LEFTOVER_MISSING), stripped)


def parse_number(text: Column) -> Column:
    """Removes '$' and ',' and reads the rest as a double; anything not a plain number is NULL."""
    bare = F.translate(text, "$,", "")
    return F.when(bare.rlike(NUMBER_PATTERN), bare.try_cast("double"))
