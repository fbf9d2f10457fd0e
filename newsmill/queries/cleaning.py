"""Queries that clean raw pages with the ``default`` rules and report on the rules' effects."""

from pyspark.sql import DataFrame, SparkSession

from newsmill.operators import cleaning, cleaning_reports
from newsmill.sources.tables import load_for_parsing, load_rules, load_table


def strip_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove HTML comments from the raw pages."""
    return cleaning.strip_comments(load_table(spark, tables_dir, "raw_pages"))


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse whitespace so that each raw page is a single line."""
    return cleaning.collapse_whitespace(load_table(spark, tables_dir, "raw_pages"))


def normalize_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the raw pages into well-formed HTML documents."""
    return cleaning.normalize_html(_load_raw_pages(spark, tables_dir))


def drop_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove scripts, menus, forms and the other configured elements from the raw pages."""
    return cleaning.drop_tags(
        _load_raw_pages(spark, tables_dir), load_rules(spark, tables_dir).tags
    )


def drop_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove elements that have a configured class from the raw pages."""
    classes = load_rules(spark, tables_dir).classes
    return cleaning.drop_classes(_load_raw_pages(spark, tables_dir), classes)


def drop_class_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove advertising and sharing blocks, matched by class keyword, from the raw pages."""
    keywords = load_rules(spark, tables_dir).class_keywords
    return cleaning.drop_class_keywords(_load_raw_pages(spark, tables_dir), keywords)


def strip_attribute_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove data, event and microdata attributes from the raw pages."""
    prefixes = load_rules(spark, tables_dir).attribute_prefixes
    return cleaning.strip_attributes(
        _load_raw_pages(spark, tables_dir), prefixes=prefixes
    )


def strip_attribute_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the configured layout and link attributes from the raw pages."""
    names = load_rules(spark, tables_dir).attributes
    return cleaning.strip_attributes(_load_raw_pages(spark, tables_dir), names=names)


def clean_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all boilerplate from the raw pages."""
    return cleaning.clean_html(
        _load_raw_pages(spark, tables_dir), load_rules(spark, tables_dir)
    )


def rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the matches for each rule in each rule set, to identify unused rules."""
    rule_table = load_table(spark, tables_dir, "clean_rules")
    return cleaning_reports.count_rule_hits(
        _load_raw_pages(spark, tables_dir), rule_table
    )


def removed_class_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the class names that trigger removal, to spot false positives such as ``address``."""
    rules = load_rules(spark, tables_dir)
    return cleaning_reports.count_removed_class_tokens(
        _load_raw_pages(spark, tables_dir), rules
    )


def compare_rule_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pages whose text would change under the ``trial`` rules."""
    default_rules = load_rules(spark, tables_dir)
    trial_rules = load_rules(spark, tables_dir, "trial")
    return cleaning_reports.compare_rule_sets(
        _load_raw_pages(spark, tables_dir), default_rules, trial_rules
    )


def cleaning_yield_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much markup cleaning removes and how much text remains per host."""
    rules = load_rules(spark, tables_dir)
    return cleaning_reports.cleaning_yield_by_host(
        _load_raw_pages(spark, tables_dir), rules
    )


def overcleaned_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pages that retain under 20% of their text, e.g. when a rule matches a wrapper element."""
    rules = load_rules(spark, tables_dir)
    return cleaning_reports.find_overcleaned_pages(
        _load_raw_pages(spark, tables_dir), rules
    )


def surviving_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the elements and attributes remaining in stored pages, as candidates for new rules."""
    return cleaning_reports.count_remaining_markup(
        load_for_parsing(spark, tables_dir, "stored_pages")
    )


def frequent_class_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the class names used on at least 1% of stored pages, as candidates for new rules."""
    pages = load_for_parsing(spark, tables_dir, "stored_pages")
    return cleaning_reports.find_frequent_class_tokens(pages)


def _load_raw_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_for_parsing(spark, tables_dir, "raw_pages")
