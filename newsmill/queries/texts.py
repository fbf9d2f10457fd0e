"""Queries that prepare text for the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.markup import extract_clean_text
from newsmill.operators import texts
from newsmill.operators.cleaning_reports import page_size_percentiles
from newsmill.operators.ordering import batch_texts
from newsmill.sources.tables import load_for_parsing, load_rules, load_table


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse Unicode whitespace in the documents."""
    return texts.normalize_text(load_for_parsing(spark, tables_dir, "documents"))


def truncate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncate the documents to the model's 2,000-byte limit and report the bytes removed."""
    return texts.truncate_text(load_table(spark, tables_dir, "documents"))


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the full text of every stored page."""
    extracted = texts.extract_text(load_for_parsing(spark, tables_dir, "stored_pages"))
    return texts.deduplicate_pages(extracted.select("page_id", "url", "text"))


def model_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the model input text for each stored page with text."""
    return stored_model_texts(spark, tables_dir).select(
        "page_id", "url", "text", "truncated"
    )


def boilerplate_free_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the model input text from each raw web page after removing boilerplate."""
    text = extract_clean_text("html", load_rules(spark, tables_dir)).alias("text")
    pages = load_for_parsing(spark, tables_dir, "pages").select("page_id", "url", text)
    return texts.truncate_text(texts.drop_empty_text(pages)).drop("cut_bytes")


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the classification prompt for each stored page with text."""
    return texts.build_prompts(stored_model_texts(spark, tables_dir)).select(
        "page_id", "prompt"
    )


def inference_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch each archive's model texts into JSON requests of up to four texts."""
    batches = batch_texts(stored_model_texts(spark, tables_dir))
    request = F.to_json(F.struct("texts")).alias("request")
    return batches.select("archive_name", "batch_no", "page_ids", "text_bytes", request)


def approx_page_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate HTML and text size percentiles, to plan storage and assess the model input limit."""
    return page_size_percentiles(load_for_parsing(spark, tables_dir, "stored_pages"))


def stored_model_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deduplicated stored pages that have text, replacing ``html`` with model text."""
    pages = load_for_parsing(spark, tables_dir, "stored_pages")
    return texts.deduplicate_pages(texts.extract_model_texts(pages).drop("html"))
