"""Column expressions for parsing archive record headers and the HTTP messages in records."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsmill.functions.columns import as_column, let
from newsmill.functions.text import ASCII_WHITE_SPACE, trim_white_space

# Delimiters between the HTTP headers and body. The second is used only if the first is absent.
HEADER_TERMINATORS = ("\r\n\r\n", "\n\n")
# HTTP status codes treated as redirects.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)

_CONTENT_LENGTH_PATTERN = "[0-9]{1,18}"


def header_value(lines: Column | str, name: str) -> Column:
    """Return the value of the last ``name: value`` line in an array, or ``''``. Case-sensitive."""
    matches = F.filter(
        lines, lambda line: line.contains(name) & (_header_name(line) == name)
    )
    last_match = F.try_element_at(matches, F.lit(-1))
    return trim_white_space(
        F.coalesce(F.regexp_extract(last_match, "(?s):(.*)", 1), F.lit(""))
    )


def header_map(lines: Column | str) -> Column:
    """Parse header lines into a map, keeping each name's last value. Skip lines with no colon."""

    def deduplicate_by_name(entries: Column) -> Column:
        def has_later_duplicate(entry: Column, index: Column) -> Column:
            return F.array_contains(
                F.slice(entries["name"], index + 2, F.size(entries)), entry["name"]
            )

        return F.filter(
            entries, lambda entry, index: ~has_later_duplicate(entry, index)
        )

    def parse_line(line: Column) -> Column:
        value = trim_white_space(F.substr(line, F.instr(line, ":") + 1))
        return F.struct(_header_name(line).alias("name"), value.alias("value"))

    entries = F.transform(F.filter(lines, lambda line: line.contains(":")), parse_line)
    return F.map_from_entries(let(entries, deduplicate_by_name))


def body_offset(content: Column | str) -> Column:
    """Return the byte offset of the HTTP body, or null if the headers are unterminated."""
    # instr() returns a character position, so take the byte length of substring_index() instead.
    message = as_column(content).cast("string")
    offsets = [
        F.when(
            message.contains(sep),
            F.octet_length(F.substring_index(message, sep, 1)) + len(sep),
        )
        for sep in HEADER_TERMINATORS
    ]
    return F.coalesce(*offsets)


def has_body(content: Column | str) -> Column:
    """Check whether the HTTP headers are terminated, meaning a (possibly empty) body follows."""
    message = as_column(content).cast("string")
    has_crlf_terminator, has_lf_terminator = (
        message.contains(sep) for sep in HEADER_TERMINATORS
    )
    return message.isNotNull() & (has_crlf_terminator | has_lf_terminator)


def http_body(content: Column | str) -> Column:
    """Decode the HTTP body as UTF-8, ignoring the declared charset. Return null if absent."""
    return _decode_utf8(F.substr(content, body_offset(content) + 1))


def http_head(content: Column | str) -> Column:
    """Return the HTTP status line and headers, or null if the headers are unterminated."""
    return _decode_utf8(F.substring(content, 1, body_offset(content)))


def http_status(head: Column | str) -> Column:
    """Return the HTTP status code, or 0 if there is no status line."""
    status_code = F.regexp_extract(head, r"\AHTTP/[^ \n]* (\d{3})", 1)
    return F.coalesce(status_code.try_cast("int"), F.lit(0))


def media_type(head: Column | str) -> Column:
    """Return the lowercased ``Content-Type`` without its parameters, or ``''`` if absent."""
    content_type = F.substring_index(_http_header(head, "Content-Type"), ";", 1)
    return F.lower(trim_white_space(content_type, ASCII_WHITE_SPACE))


def redirect_target(head: Column | str) -> Column:
    """Return the ``Location`` of an HTTP redirect, or null if the response does not redirect."""
    location = trim_white_space(_http_header(head, "Location"), ASCII_WHITE_SPACE)
    return F.when(
        http_status(head).isin(*REDIRECT_STATUSES), F.nullif(location, F.lit(""))
    )


def parse_content_length(content_length: Column | str) -> Column:
    """A ``Content-Length`` as a number, or null unless it is 1 to 18 digits and above zero."""
    digits = F.regexp_extract(content_length, rf"\A{_CONTENT_LENGTH_PATTERN}\z", 0)
    return F.nullifzero(digits.try_cast("long"))


def parse_content_length_value(content_length: str | None) -> int | None:
    """Parse a single value like :func:`parse_content_length`, for use during transfers."""
    match = re.fullmatch(_CONTENT_LENGTH_PATTERN, content_length or "")
    return (int(match[0]) or None) if match else None


def _header_name(line: Column) -> Column:
    return F.when(line.contains(":"), trim_white_space(F.substring_index(line, ":", 1)))


def _http_header(head: Column | str, name: str) -> Column:
    return F.regexp_extract(head, f"(?imd)^{name}:(.*)", 1)


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))
