"""Column expressions for archive names, file names and hostnames."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsmill.functions.columns import as_column

# News archive file name: a 14-digit timestamp starting with year and month, then a serial number.
ARCHIVE_NAME_PATTERN = r"CC-NEWS-(\d{4})(\d{2})\d{8}-\d{5}\.warc\.gz"

# File systems limit names to 255 bytes. The remainder is reserved for suffixes added by jobs.
_MAX_FILE_NAME_LENGTH = 235
_MAX_SPLIT_NAME_LENGTH = 12 * _MAX_FILE_NAME_LENGTH
_SEGMENT_SEPARATOR = "+/+"
# Use a lower limit because Spark escapes partition values again.
_MAX_PARTITION_NAME_LENGTH = 120


def is_archive_path(path: Column | str) -> Column:
    """Check whether a path contains a news archive name."""
    return as_column(path).rlike(ARCHIVE_NAME_PATTERN)


def extract_archive_year(path: Column | str) -> Column:
    """Return the year from the first archive name in a path, or null if there is none."""
    return F.regexp_extract(path, ARCHIVE_NAME_PATTERN, 1).try_cast("int")


def extract_archive_month(path: Column | str) -> Column:
    """Return the month from the first archive name in a path, or null if there is none."""
    return F.regexp_extract(path, ARCHIVE_NAME_PATTERN, 2).try_cast("int")


def output_name(archive_name: Column | str) -> Column:
    """Build the cleaned-page file name by replacing the first ``.warc.gz`` with ``.wrc.gz``."""
    return F.array_join(F.split(archive_name, r"\.warc\.gz", 2), ".wrc.gz")


def month_path(name: Column) -> Column:
    """Build ``<year>/<MM>/<name>`` from the row's ``crawl_year`` and ``crawl_month``."""
    return F.format_string("%04d/%02d/%s", "crawl_year", "crawl_month", name)


def encode_file_name(name: Column | str) -> Column:
    """Encode any string as a safe relative path that :func:`decode_file_name` can decode.

    Ordinary names are unchanged. Others are URL-encoded to prevent path traversal, hidden files
    and glob expansion. Encoded names that are too long are split across nested directories. Only
    strings many times longer than the file name limit are hashed, which is irreversible.
    """
    encoded = _url_encode_name(name)
    split_path = F.regexp_replace(
        encoded, rf"(?<=.)(?=(?:.{{{_MAX_FILE_NAME_LENGTH}}})+$)", _SEGMENT_SEPARATOR
    )
    return (
        F.when(F.length(encoded) <= _MAX_FILE_NAME_LENGTH, encoded)
        .when(F.length(encoded) <= _MAX_SPLIT_NAME_LENGTH, split_path)
        .otherwise(_hashed_name(name))
    )


def partition_name(name: Column | str) -> Column:
    """Encode a string as a short, unique partition directory name.

    Long names are hashed, so the rows must also store the original string.
    """
    encoded = _url_encode_name(name)
    is_within_limit = F.length(encoded) <= _MAX_PARTITION_NAME_LENGTH
    return F.when(is_within_limit, encoded).otherwise(_hashed_name(name))


def decode_file_name(path: Column | str) -> Column:
    """Reverse :func:`encode_file_name` for each segment of a path."""
    # Strip the "~" prefix added to segments that were empty or began with "." or "_".
    unprefixed = F.regexp_replace(
        F.replace(path, F.lit(_SEGMENT_SEPARATOR)), r"(?<![^/])~(?![^._/])", ""
    )
    return F.coalesce(
        F.try_url_decode(F.regexp_replace(unprefixed, r"\+", "%2B")), path
    )


def replace_suffix(path: Column | str, old: str, new: str) -> Column:
    """Replace suffix ``old`` with ``new``, adding ``~`` to avoid collisions if ``old`` is absent."""
    path = as_column(path)
    stem = F.when(path.endswith(old), F.left(path, F.length(path) - len(old)))
    return F.concat(stem.otherwise(F.concat(path, F.lit("~"))), F.lit(new))


def url_host(url: Column | str) -> Column:
    """Return a URL's lowercased host without the port, or ``''`` for null or relative URLs."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1)), F.lit(""))


def _url_encode_name(name: Column | str) -> Column:
    encoded = F.regexp_replace(
        F.regexp_replace(F.url_encode(name), r"\+", "%20"), r"\*", "%2A"
    )
    return F.regexp_replace(encoded, r"^(?=[._]|$)", "~")


def _hashed_name(name: Column | str) -> Column:
    return F.concat_ws(
        "~", F.substring(_url_encode_name(name), 1, 55), F.sha2(name, 256)
    )
