"""Reports for tuning the cleaning rules: match counts, content loss and remaining markup."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from newsmill.functions.markup import (
    clean_markup,
    extract_clean_text,
    full_text,
    page_elements,
)
from newsmill.functions.names import url_host
from newsmill.functions.prompts import MAX_MODEL_TEXT_BYTES
from newsmill.functions.text import byte_length, truncate_bytes
from newsmill.operators.texts import deduplicate_pages, extract_full_texts
from newsmill.rules import NO_RULES, RULE_KINDS, CleanRules, collect_rules

PERCENTILES = (10, 25, 50, 75, 90, 99)


def count_rule_hits(raw_pages: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Evaluate each rule independently and count its ``matches`` and matching ``pages``.

    Rules are deduplicated by search string (``needle``), so a rule shared by several rule sets is
    evaluated once. The matching search strings are listed per element and then counted.
    """
    rules = [
        {**rule.asDict(), "needle": _get_search_string(rule)}
        for rule in collect_rules(rule_table)
    ]
    search_strings = {
        kind: sorted(
            {rule["needle"] for rule in rules if rule["rule_kind"] == kind} - {None}
        )
        for kind in RULE_KINDS
    }
    hits = (
        _extract_raw_elements(raw_pages)
        .withColumn("classes", _get_non_exempt_classes(NO_RULES))
        .withColumns(_match_search_strings(search_strings))
        .unpivot(["page_id", "occurrences"], list(RULE_KINDS), "rule_kind", "found")
        .withColumn("needle", F.explode("found"))
    )
    join_keys = ["rule_kind", "needle"]
    counts = _count_elements(hits, *join_keys).withColumnRenamed(
        "occurrences", "matches"
    )
    columns = ["rule_set", "rule_kind", "rule_value"]
    schema = pa.schema(dict.fromkeys([*columns, "needle"], pa.string()))
    rules_df = raw_pages.sparkSession.createDataFrame(
        pa.Table.from_pylist(rules, schema)
    )
    report = rules_df.join(counts, join_keys, "left")
    return report.select(*columns, "matches", "pages").fillna(0)


def count_removed_class_tokens(raw_pages: DataFrame, rules: CleanRules) -> DataFrame:
    """Count the ``elements`` and ``pages`` for each class ``token`` that triggers removal."""
    tokens = _extract_raw_elements(raw_pages).withColumn(
        "token", F.explode(_get_non_exempt_classes(rules))
    )
    removed = tokens.filter(F.col("token").rlike(rules.class_pattern()))
    return _count_elements(removed, "token").withColumnRenamed(
        "occurrences", "elements"
    )


def compare_rule_sets(
    raw_pages: DataFrame, default: CleanRules, trial: CleanRules
) -> DataFrame:
    """Return pages whose text changes under ``trial``, flagging those whose model input changes."""
    rule_sets = {"default": default, "trial": trial}
    texts = raw_pages.withColumns(
        {name: extract_clean_text("html", rules) for name, rules in rule_sets.items()}
    )
    default_input, trial_input = (
        truncate_bytes(name, MAX_MODEL_TEXT_BYTES) for name in rule_sets
    )
    return texts.filter(F.col("default") != F.col("trial")).select(
        "page_id",
        "url",
        byte_length("default").alias("default_bytes"),
        byte_length("trial").alias("trial_bytes"),
        (default_input != trial_input).alias("needs_rescoring"),
    )


def cleaning_yield_by_host(raw_pages: DataFrame, rules: CleanRules) -> DataFrame:
    """Sum the bytes of raw markup, cleaned markup and remaining text per host."""
    cleaned_columns = {
        "cleaned": clean_markup("html", rules),
        "text": extract_clean_text("html", rules),
    }
    return (
        raw_pages.filter(F.isnotnull("html"))
        .withColumns(cleaned_columns)
        .groupBy(url_host("url").alias("host"))
        .agg(
            F.count("*").alias("pages"),
            F.sum(byte_length("html")).alias("raw_bytes"),
            F.sum(byte_length("cleaned")).alias("clean_bytes"),
            F.sum(byte_length("text")).alias("text_bytes"),
        )
        .withColumn("kept_share", F.try_divide("clean_bytes", "raw_bytes"))
    )


def find_overcleaned_pages(
    raw_pages: DataFrame, rules: CleanRules, shrink_factor: int = 5
) -> DataFrame:
    """Return the pages whose text shrinks by more than ``shrink_factor`` during cleaning."""
    sizes = raw_pages.select(
        "page_id",
        "url",
        byte_length(full_text("html")).alias("before_bytes"),
        byte_length(extract_clean_text("html", rules)).alias("after_bytes"),
    )
    return sizes.filter(shrink_factor * F.col("after_bytes") < F.col("before_bytes"))


def count_remaining_markup(pages: DataFrame) -> DataFrame:
    """Count elements and attributes in stored pages. Element totals use attribute name ``''``."""
    element_attributes = _extract_stored_elements(pages).withColumns(
        {
            "element_name": F.lower("name"),
            "attribute_name": F.explode(
                F.array_prepend(F.transform("attributes", F.lower), "")
            ),
        }
    )
    return _count_elements(element_attributes, "element_name", "attribute_name")


def find_frequent_class_tokens(pages: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return exact counts of the class tokens on at least ``min_percent`` of stored pages."""
    html_pages = pages.filter(F.isnotnull("html"))
    classes = F.transform(
        page_elements("html"),
        lambda element: _get_non_exempt_classes(NO_RULES, element),
    )
    tokens = html_pages.select(
        "page_id", F.array_distinct(F.flatten(classes)).alias("tokens")
    )
    total_pages = html_pages.agg(F.count_distinct("page_id")).scalar()
    return (
        deduplicate_pages(tokens)
        .select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") * 100 >= total_pages * min_percent)
    )


def page_size_percentiles(pages: DataFrame) -> DataFrame:
    """Compute approximate percentiles of markup and full text size, with 0.01% rank error."""
    sizes = extract_full_texts(pages.filter(F.isnotnull("html"))).select(
        "page_id", byte_length("html").alias("html"), byte_length("text").alias("text")
    )
    percentiles = F.percentile_approx(
        "bytes", [pct / 100 for pct in PERCENTILES], 10_000
    )
    by_pct = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "percentiles"))
    return (
        deduplicate_pages(sizes)
        .unpivot([], ["html", "text"], "size_of", "bytes")
        .groupBy("size_of")
        .agg(F.count("*").alias("pages"), percentiles.alias("percentiles"))
        .select("size_of", "pages", by_pct.alias("pct", "size_bytes"))
        .select("size_of", "pct", "pages", "size_bytes")
    )


def _extract_raw_elements(raw_pages: DataFrame) -> DataFrame:
    """Extract the elements the rules are evaluated on, one row per page and distinct element."""
    parsed = raw_pages.select(
        "page_id", page_elements("html", uncomment=True).alias("elements")
    )
    return parsed.select("page_id", F.inline("elements"))


def _extract_stored_elements(pages: DataFrame) -> DataFrame:
    parsed = pages.select("page_id", page_elements("html").alias("elements"))
    return deduplicate_pages(parsed).select("page_id", F.inline("elements"))


def _count_elements(elements: DataFrame, *keys: str) -> DataFrame:
    return elements.groupBy(*keys).agg(
        F.sum("occurrences").alias("occurrences"),
        F.count_distinct("page_id").alias("pages"),
    )


def _get_non_exempt_classes(rules: CleanRules, element: Column | None = None) -> Column:
    """Return an element's class tokens, or an empty array if it is exempt from class rules."""
    element = F.struct("name", "classes") if element is None else element
    is_exempt = element["name"].isin([tag.lower() for tag in rules.class_exempt_tags])
    return F.when(is_exempt, F.array()).otherwise(element["classes"])


def _get_search_string(rule: Row) -> str | None:
    """Return a rule's search string. A keyword anchor becomes a leading or trailing space."""
    value = rule.rule_value
    if rule.rule_kind != "class_keyword":
        return value.lower()
    if " " in value:
        return None
    if value.startswith("^"):
        return f" {value[1:]}"
    return f"{value[:-1]} " if value.endswith("$") else value


def _match_search_strings(search_strings: dict[str, list[str]]) -> dict[str, Column]:
    """Build an array column per rule kind, with one search string per match on an element."""
    keywords = F.lit(search_strings["class_keyword"]).cast("array<string>")
    prefixes = F.lit(search_strings["attribute_prefix"]).cast("array<string>")
    padded_classes = F.concat_ws(" ", F.lit(""), "classes", F.lit(""))
    keyword_matches = F.filter(
        keywords, lambda keyword: padded_classes.contains(keyword)
    )
    prefix_matches = F.transform(
        "attributes",
        lambda name: F.filter(prefixes, lambda prefix: name.startswith(prefix)),
    )
    return {
        "tag": F.when(F.col("name").isin(search_strings["tag"]), F.array("name")),
        "class": F.filter("classes", lambda token: token.isin(search_strings["class"])),
        "class_keyword": F.when(F.size("classes") > 0, keyword_matches),
        "attribute_prefix": F.flatten(prefix_matches),
        "attribute": F.filter(
            "attributes", lambda name: name.isin(search_strings["attribute"])
        ),
    }
