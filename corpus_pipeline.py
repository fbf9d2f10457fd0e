"""Build packed training sequences from a table of documents.

Run it as ``spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR``. Every stage takes
``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Each result is checkpointed as Parquet in the shared workspace, so
losing an executor recomputes at most part of one stage. Every stage reads texts of any length in
full, ignores extra columns regardless of their names, and returns no rows for an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.exact_dedup import drop_exact_duplicates
from newsmill.llm.language_id import fit_language_model, filter_by_language_score
from newsmill.llm.mixing import mix_documents
from newsmill.llm.queries import STANDARD_MIXTURE, pack_for_training, read_table
from newsmill.llm.simhash import drop_near_duplicates
from newsmill.session import build_session
from newsmill.workspace import save_intermediate, temporary_workspace

# About three times the score that a text in an unknown script gets by chance.
MIN_LANGUAGE_SCORE = 0.06


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts that match no language.

    Null texts and texts without letters are dropped. If no document has a language label, all
    other rows are kept. Duplicate rows are scored independently, and a tie between languages
    does not reject a row.
    """
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace.

    Keeps the longest text, breaking ties by the smallest ``doc_id`` (nulls last). Null, empty and
    blank texts are treated as equal, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate clusters of texts connected by a SimHash Hamming distance of at most 4.

    Keeps the smallest ``doc_id`` in each cluster (nulls last). Texts without words share
    fingerprint 0, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. Upsampled copies keep their ``doc_id``.

    Texts without words are dropped. One text per source may be truncated, so ``n_chars`` is
    recomputed. A null source forms its own group, and duplicate rows count as separate documents.
    """
    mixed_df = mix_documents(docs, STANDARD_MIXTURE)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token ids, each with its position in a 2,048-token sequence.

    A null or empty text yields only the end token, and duplicate rows are packed separately.
    :func:`newsmill.llm.packing.assemble_sequences` combines the chunks into one row per sequence.
    """
    return pack_for_training(docs)


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. An empty table gives no pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = save_intermediate(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with temporary_workspace(spark):
        run(spark, args.tables_dir).write.parquet(args.output_dir, compression="zstd")


if __name__ == "__main__":
    main()
