"""Check every built-in query against SQL or plain Python on sample, edge-case and empty tables."""

import json
import re

import pytest

from newsmill.queries import archives, cleaning, duckdb_sql, labels, records, texts
from tests.brute_force import files
from tests.brute_force.crawl import LABELS, group_by_key, host, size
from tests.comparing import assert_matches_sql, assert_same_rows, rows

QUERIES_WITH_SQL = [
    archives.pending_archives,
    archives.month_progress,
    records.parse_headers,
    records.select_responses,
    records.archive_census,
    cleaning.strip_comments,
    cleaning.collapse_whitespace,
    texts.normalize_text,
    labels.check_replies,
    labels.attach_answers,
    labels.merge_labels,
    labels.write_labelled,
    labels.label_shares_by_host,
    labels.label_agreement,
]
QUERIES_WITH_BRUTE_FORCE = [
    archives.ledger_audit,
    records.http_bodies,
    records.clean_records,
    records.response_profile,
    records.resolve_redirects,
    cleaning.normalize_html,
    cleaning.drop_tags,
    cleaning.drop_classes,
    cleaning.drop_class_keywords,
    cleaning.strip_attribute_prefixes,
    cleaning.strip_attribute_names,
    cleaning.clean_html,
    cleaning.rule_hits,
    cleaning.removed_class_tokens,
    cleaning.compare_rule_sets,
    cleaning.cleaning_yield_by_host,
    cleaning.overcleaned_pages,
    cleaning.surviving_markup,
    cleaning.frequent_class_tokens,
    texts.truncate_text,
    texts.extract_text,
    texts.model_texts,
    texts.boilerplate_free_text,
    texts.build_prompts,
    labels.check_replies,
    labels.rescore_unlabelled,
    labels.relabel_changed_pages,
    labels.export_articles,
    labels.validation_funnel,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, crawl, query):
    result_df = query(spark, crawl.tables_dir)
    assert_matches_sql(result_df, duckdb_sql(query.__name__), crawl.tables_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force(spark, crawl, query):
    assert_same_rows(query(spark, crawl.tables_dir), getattr(crawl, query.__name__)())


def test_inference_batches_contain_each_text_once_in_file_order(spark, crawl):
    actual = rows(texts.inference_batches(spark, crawl.tables_dir))
    assert [(row[:2], row[2]) for row in actual] == sorted(crawl.batches.items())
    for _, _, page_ids, text_bytes, request in actual:
        expected_texts = [crawl.texts[page_id] for page_id in page_ids]
        assert json.loads(request) == {"texts": expected_texts}
        assert text_bytes == sum(map(size, expected_texts))


def test_approx_crawl_coverage_is_close_to_exact_counts(spark, crawl):
    record_headers = [
        files.parse_header_lines(lines)
        for _, _, lines, _ in crawl.table("warc_records")
    ]
    urls_by_period = group_by_key(
        (
            month if re.fullmatch(r"\d{4}-\d\d", month) else "undated",
            headers["WARC-Target-URI"],
        )
        for headers in record_headers
        if headers.get("WARC-Type") == "response" and headers.get("WARC-Target-URI")
        for month in [headers.get("WARC-Date", "")[:7]]
    )
    urls_by_period["all"] = [url for group in urls_by_period.values() for url in group]
    actual = rows(records.approx_crawl_coverage(spark, crawl.tables_dir))
    assert [row[:2] for row in actual] == sorted(
        (key, len(group)) for key, group in urls_by_period.items()
    )
    for period, _, distinct_urls, distinct_hosts in actual:
        assert distinct_urls == pytest.approx(
            len(set(urls_by_period[period])), rel=0.02
        )
        assert distinct_hosts == pytest.approx(
            len(set(map(host, urls_by_period[period])) - {""}), rel=0.02
        )


def test_page_size_percentiles_are_within_rank_tolerance(spark, crawl):
    html_pages = [row[4] for row in crawl.stored if row[4] is not None]
    sizes = {
        "html": list(map(size, html_pages)),
        "text": [size(crawl.full_text(html)) for html in html_pages],
    }
    actual = rows(texts.approx_page_sizes(spark, crawl.tables_dir))
    assert len(actual) == (12 if html_pages else 0)
    for metric, pct, count, value in actual:
        assert count == len(html_pages) and value in sizes[metric]
        assert (
            sum(other < value for other in sizes[metric]) <= count * (pct + 0.5) / 100
        )
        assert (
            sum(other <= value for other in sizes[metric]) >= count * (pct - 0.5) / 100
        )


@pytest.mark.parametrize(
    ("query", "known"),
    [
        (labels.train_page_classifier, "verdicts"),
        (labels.distil_model_labels, "labels"),
    ],
)
def test_trained_models_label_all_texts_and_agree_on_duplicates(
    spark, crawl, query, known
):
    actual, known = rows(query(spark, crawl.tables_dir)), getattr(crawl, known)
    expected = [
        (page_id, known.get(page_id), page_id % 5 == 0)
        for page_id in sorted(crawl.texts)
    ]
    assert [row[:3] for row in actual] == expected
    assert {row[3] for row in actual} <= set(LABELS)
    assert len({(crawl.texts[row[0]], row[3:]) for row in actual}) == len(
        set(crawl.texts.values())
    )
