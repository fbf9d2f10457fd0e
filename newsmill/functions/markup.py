"""Column expressions that parse HTML pages. All return null for null input.

Spark has no HTML parser, so parsing runs in Python. Each page is parsed in a single pass
regardless of the number of rules, and duplicate pages in a batch are parsed only once. Comment
removal and whitespace normalization run on the same Arrow batch, since the JVM's regular
expressions would take as long as the parsing itself.
"""

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from newsmill.functions._html_reader import ElementView, MarkupView, TextView
from newsmill.functions.text import HTML_WHITE_SPACE, WHITE_SPACE
from newsmill.rules import NO_RULES, CleanRules
from newsmill.tasks import apply_arrow_udf

_TEXT, _NAMES = pa.string(), pa.list_(pa.string())
_ELEMENT_TYPE = pa.struct(
    {"name": _TEXT, "attributes": _NAMES, "classes": _NAMES, "occurrences": pa.int64()}
)


def prune_markup(html: Column | str, rules: CleanRules = NO_RULES) -> Column:
    """Apply the removal rules and return the page as well-formed HTML."""
    return _ParseSpec(MarkupView, (rules,)).of(html)


def clean_markup(html: Column | str, rules: CleanRules) -> Column:
    """Remove comments and boilerplate, returning well-formed HTML on a single line."""
    return _ParseSpec(
        MarkupView, (rules,), uncomment=True, collapse=HTML_WHITE_SPACE
    ).of(html)


def page_text(html: Column | str, separator: str = "") -> Column:
    """Join the page's text nodes in document order, excluding scripts and styles."""
    return _ParseSpec(TextView, (NO_RULES, separator)).of(html)


def full_text(html: Column | str) -> Column:
    """Return :func:`page_text` with whitespace collapsed and trimmed."""
    return _ParseSpec(TextView, (NO_RULES,), collapse=WHITE_SPACE).of(html)


def extract_clean_text(html: Column | str, rules: CleanRules) -> Column:
    """Return the :func:`full_text` of the cleaned page without serializing intermediate HTML."""
    return _ParseSpec(TextView, (rules,), uncomment=True, collapse=WHITE_SPACE).of(html)


def page_elements(html: Column | str, uncomment: bool = False) -> Column:
    """Return an array of ``name, attributes, classes, occurrences`` structs, one per element kind.

    Attribute names and class tokens are lowercased and deduplicated. Implied elements are
    included. If ``uncomment`` is set, comments are stripped first, as they are during cleaning.
    """
    return _ParseSpec(
        ElementView, (NO_RULES,), uncomment, result_type=pa.list_(_ELEMENT_TYPE)
    ).of(html)


@dataclass(frozen=True)
class _ParseSpec:
    """Configuration for parsing a column of HTML pages.

    Attributes:
        view_class: View that produces the result for each page.
        view_arguments: Constructor arguments for the view.
        uncomment: Whether to strip comments before parsing.
        collapse: Characters whose runs collapse to one space in the result, which is then trimmed.
        result_type: Arrow type of the view's result.
    """

    view_class: type
    view_arguments: tuple
    uncomment: bool = False
    collapse: str = ""
    result_type: pa.DataType = _TEXT

    def of(self, html: Column | str) -> Column:
        def parse_pages(pages: pa.Array) -> pa.Array:
            encoded = pages.dictionary_encode()
            return self._read(encoded.dictionary).take(encoded.indices)

        return apply_arrow_udf(html, parse_pages, self.result_type)

    def _read(self, pages: pa.Array) -> pa.Array:
        if self.uncomment:
            pages = pc.replace_substring_regex(pages, "(?s)<!--.*?-->", "")
        view = _get_cached_view(self.view_class, self.view_arguments)
        results = pa.array(
            [view.read(page.as_py()) for page in pages], self.result_type
        )
        if not self.collapse:
            return results
        # Single spaces are already normalized, so skipping them saves one replacement per word.
        whitespace_pattern = (
            f"[{self.collapse}]{{2,}}|[{self.collapse.replace(' ', '')}]"
        )
        return pc.utf8_trim(
            pc.replace_substring_regex(results, whitespace_pattern, " "), WHITE_SPACE
        )


@lru_cache(maxsize=4)
def _get_cached_view(view_class: type, arguments: tuple):
    """Return a view cached per Python worker, so its tag cache is reused across batches."""
    return view_class(*arguments)
