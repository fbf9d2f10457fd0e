"""Boilerplate removal for DataFrames with an ``html`` column. No operator here shuffles.

Each step is exposed separately for testing individual rules. To apply several, combine them in
one :class:`~newsmill.rules.CleanRules` for :func:`clean_html`, which parses each page only once.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from newsmill.functions.markup import clean_markup, prune_markup
from newsmill.functions.text import normalize_markup_white_space, without_comments
from newsmill.rules import NO_RULES, CleanRules


def clean_html(pages: DataFrame, rules: CleanRules) -> DataFrame:
    """Strip comments, apply the removal rules and emit well-formed, single-line HTML."""
    return pages.withColumn("html", clean_markup("html", rules))


def strip_comments(pages: DataFrame) -> DataFrame:
    """Remove comments from the unparsed markup, including inside scripts and attributes."""
    return pages.withColumn("html", without_comments("html"))


def collapse_whitespace(pages: DataFrame) -> DataFrame:
    """Collapse whitespace so that the unparsed markup is a single line."""
    return pages.withColumn("html", normalize_markup_white_space("html"))


def normalize_html(pages: DataFrame) -> DataFrame:
    """Convert markup to a well-formed document without removing anything."""
    return _prune_html(pages, NO_RULES)


def drop_tags(pages: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Remove elements with the given tags and their subtrees, preserving tail text."""
    return _prune_html(pages, CleanRules(tags=tuple(tags)))


def drop_classes(pages: DataFrame, classes: Iterable[str]) -> DataFrame:
    """Remove elements that have any of the given classes, except ``body``."""
    return _prune_html(pages, CleanRules(classes=tuple(classes)))


def drop_class_keywords(pages: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Remove elements with a class matching a keyword (``^x``, ``x$``, ``x``), except ``body``."""
    return _prune_html(pages, CleanRules(class_keywords=tuple(keywords)))


def strip_attributes(
    pages: DataFrame, names: Iterable[str] = (), prefixes: Iterable[str] = ()
) -> DataFrame:
    """Remove attributes by exact name or prefix, preserving the order of the rest."""
    return _prune_html(
        pages, CleanRules(attributes=tuple(names), attribute_prefixes=tuple(prefixes))
    )


def _prune_html(pages: DataFrame, rules: CleanRules) -> DataFrame:
    return pages.withColumn("html", prune_markup("html", rules))
