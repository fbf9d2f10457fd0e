"""Tests that deduplication avoids shuffling retained rows and repeated copies of the same row."""

import pytest
from pyspark.sql import functions as F

from newsmill.llm import _removal
from newsmill.llm.exact_dedup import drop_exact_duplicates
from newsmill.llm.simhash import drop_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, document, generate_text


def get_shuffle_row_counts(plan):
    """Return the rows written by each shuffle that includes the text column in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    children = plan.children()
    counts = [
        count
        for n in range(children.size())
        for count in get_shuffle_row_counts(children.apply(n))
    ]
    if plan.nodeName() == "Exchange" and "text:string" in plan.schema().catalogString():
        counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
    return counts


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_shuffles_few_full_rows(corpus_of, drop):
    distinct = [document(n or None, generate_text(30, n)) for n in range(300)]
    duplicates = [document(1000 + n, generate_text(30, n)) for n in range(10, 30)]
    deduped_df = drop(corpus_of(distinct + duplicates + distinct[:2] * 2000).frame)
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        distinct, key=str
    )
    assert (
        2
        <= sum(get_shuffle_row_counts(deduped_df._jdf.queryExecution().executedPlan()))
        < 30
    )


def test_saturated_filter_does_not_affect_results(frame, monkeypatch):
    monkeypatch.setattr(_removal, "MAX_FILTER_WORDS", 1)
    documents = [document(n % 150, f"text {n}") for n in range(200)]
    documents_df = frame(DOCUMENTS_SCHEMA, documents + documents[:5])
    flagged_df = frame(DOCUMENTS_SCHEMA, documents[:120]).withColumn(
        "stays", F.col("doc_id") < 3
    )
    result_df = _removal.remove_rows(
        documents_df, flagged_df.select(_removal.row_identity(), "stays")
    )
    assert_same_rows(result_df, documents[:3] + documents[120:])
