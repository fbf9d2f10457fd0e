"""Queries on logged language model calls and the resulting labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import answers, label_reports
from newsmill.operators.texts import drop_empty_text, extract_full_texts
from newsmill.plans import exports, validate
from newsmill.plans.training import train_scorer
from newsmill.queries.pages import new_page_table
from newsmill.queries.scoring import STAND_IN
from newsmill.scorers import Scorer
from newsmill.sources.label_table import LabelTable
from newsmill.sources.results import write_result
from newsmill.sources.tables import load_for_parsing, load_rules, load_table
from newsmill.sources.wrc import format_wrc_entry
from newsmill.workspace import checkpoint, new_shared_path


def check_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each submitted batch received a valid reply."""
    batch_outcomes = answers.check_replies(*_load_items_and_replies(spark, tables_dir))
    return batch_outcomes.select("batch_id", "sent", "answered", "outcome")


def attach_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each submitted item's answer and label, storing items of failed batches as rejects."""
    item_answers = answers.resolve_item_answers(
        *_load_items_and_replies(spark, tables_dir)
    )
    return write_result(item_answers, new_shared_path(spark, "answers")).kept.drop(
        "answered_at"
    )


def merge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all replies into a label table in two incremental loads and return its labels."""
    items, replies = _load_items_and_replies(spark, tables_dir)
    label_table = LabelTable(spark, new_shared_path(spark, "labels"))
    in_first_load = F.hash("batch_id") < 0
    for load_filter in (in_first_load, ~in_first_load):
        label_table.upsert(
            answers.attach_answers(
                items.filter(load_filter), replies.filter(load_filter)
            )
        )
    return label_table.labels().select("page_id", "label", "batch_id")


def rescore_unlabelled(
    spark: SparkSession, tables_dir: str, scorer: Scorer = STAND_IN
) -> DataFrame:
    """Resume a partially failed validation and return the label of every page with text.

    ``origin`` is ``kept`` for a logged label, ``retried`` for a page whose earlier submission
    failed, and ``new`` for a page that was never submitted.
    """
    items, replies = _load_items_and_replies(spark, tables_dir)
    pages = load_table(spark, tables_dir, "stored_pages")
    label_table = LabelTable(spark, new_shared_path(spark, "labels"))
    label_table.upsert(answers.attach_answers(items, replies))
    rescored = validate.rescore_unlabelled(pages, label_table, scorer)

    logged_pages = exports.with_labels(
        pages, label_table.labels().filter(F.isnotnull("batch_id"))
    )
    existing_labels = drop_empty_text(extract_full_texts(logged_pages)).withColumn(
        "origin", F.lit("kept")
    )
    submitted_ids = (
        items.select("page_id").distinct().withColumn("origin", F.lit("retried"))
    )
    new_labels = rescored.join(submitted_ids, "page_id", "left").fillna(
        {"origin": "new"}
    )
    columns = ["page_id", "label", "origin"]
    return existing_labels.select(columns).union(new_labels.select(columns))


def relabel_changed_pages(
    spark: SparkSession, tables_dir: str, scorer: Scorer = STAND_IN
) -> DataFrame:
    """Apply the ``trial`` rules and return each labelled page's old label, new label and action.

    Only pages whose model text changes are rescored. Pages left without text lose their label.
    """
    label_table = LabelTable(spark, new_shared_path(spark, "labels"))
    label_table.upsert(
        answers.attach_answers(*_load_items_and_replies(spark, tables_dir))
    )
    pages = new_page_table(spark, tables_dir)
    rules = load_rules(spark, tables_dir, "trial")
    actions = validate.relabel_changed_pages(pages, label_table, rules, scorer).drop(
        "reason"
    )
    return actions.join(
        label_table.labels().select("page_id", "label"), "page_id", "left"
    )


def write_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the labelled pages as one text file per archive, and return each page's entry."""
    pages = load_table(spark, tables_dir, "stored_pages")
    labels = checkpoint(_load_latest_labels(spark, tables_dir))
    result = exports.export_labelled(
        pages, labels, new_shared_path(spark, "labelled"), with_pages=True
    )
    return result.pages.select(
        "page_id", "archive_name", format_wrc_entry(labelled=True).alias("entry")
    )


def export_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a table of the pages the model labelled as articles, with their full text."""
    pages = load_table(spark, tables_dir, "stored_pages")
    labels = _load_latest_labels(spark, tables_dir)
    return exports.export_articles(pages, labels, new_shared_path(spark, "articles"))


def validation_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the pages per archive that had text, were truncated, were sent and were labelled."""
    pages = load_for_parsing(spark, tables_dir, "stored_pages")
    items = load_table(spark, tables_dir, "batch_items")
    return label_reports.validation_funnel(
        pages, items, _load_latest_labels(spark, tables_dir)
    )


def label_shares_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the label distribution per host, to show which yield articles or mostly errors."""
    pages = load_table(spark, tables_dir, "stored_pages")
    return label_reports.label_shares_by_host(
        pages, _load_latest_labels(spark, tables_dir)
    )


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the agreement between model labels and human labels."""
    human_labels = answers.get_latest_verdicts(
        load_table(spark, tables_dir, "page_labels")
    )
    return label_reports.label_agreement(
        human_labels, _load_latest_labels(spark, tables_dir)
    )


def train_page_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a lightweight scorer on human labels and classify every stored page with text."""
    human_labels = answers.get_latest_verdicts(
        load_table(spark, tables_dir, "page_labels")
    )
    result = train_scorer(
        load_for_parsing(spark, tables_dir, "stored_pages"),
        human_labels.withColumnRenamed("verdict", "label"),
        new_shared_path(spark, "page-classifier"),
        balanced=True,
    )
    return result.predictions.withColumnRenamed("label", "verdict").drop("confidence")


def distil_model_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distil the language model's labels into a lightweight scorer to replace it for new pages."""
    result = train_scorer(
        load_for_parsing(spark, tables_dir, "stored_pages"),
        _load_latest_labels(spark, tables_dir),
        new_shared_path(spark, "distilled-model"),
    )
    return result.predictions.withColumnRenamed("label", "model_label")


def _load_items_and_replies(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    items = load_table(spark, tables_dir, "batch_items")
    return items, load_for_parsing(spark, tables_dir, "model_replies")


def _load_latest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.get_latest_labels(
        answers.attach_answers(*_load_items_and_replies(spark, tables_dir))
    )
