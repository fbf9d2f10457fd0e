"""String expressions for markup and page text, all evaluated inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsmill.functions.columns import as_column

# Characters with Unicode's White_Space property. By default Spark's trim() strips only spaces and
# Python's str.strip() also strips U+001C to U+001F, so this list is passed to both explicitly.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ASCII_WHITE_SPACE = "\t\n\v\f\r "
HTML_WHITE_SPACE = "\t\n\f\r "


def trim_white_space(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(characters))


def normalize_text_white_space(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def normalize_markup_white_space(html: Column | str) -> Column:
    """Collapse each run of HTML whitespace to a single space and trim, producing one line."""
    return trim_white_space(F.regexp_replace(html, f"[{HTML_WHITE_SPACE}]+", " "))


def without_comments(html: Column | str) -> Column:
    """Remove every ``<!-- ... -->`` span regardless of context, keeping unclosed comments.

    The second regex alternative consumes and restores an unclosed comment along with the rest of
    the page, so a page with many of them is scanned once rather than once per ``<!--``.
    """
    return F.regexp_replace(html, r"(?s)<!--(?:.*?-->|(?<=(<!--))(.*))", "$1$2")


def truncate_bytes(text: Column | str, max_bytes: int) -> Column:
    """Truncate text to at most ``max_bytes`` of UTF-8 without splitting a code point."""
    # The last character starting within max_bytes + 1 bytes is the first to exceed the limit.
    oversized_prefix = F.substring(
        as_column(text).cast("binary"), 1, max_bytes + 1
    ).cast("string")
    truncated = F.left(oversized_prefix, F.length(oversized_prefix) - 1)
    return F.when(F.octet_length(text) > max_bytes, truncated).otherwise(
        as_column(text)
    )


def byte_length(value: Column | str) -> Column:
    """Return the size of a string or binary value in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
