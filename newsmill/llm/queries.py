"""Predefined queries over a directory of corpus tables: ``(spark, tables_dir) -> DataFrame``.

The tables are ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each stored
as ``<tables_dir>/<name>.parquet``. The tokenizer file is loaded from the directory given by the
``TOKENIZER_DIR`` environment variable. Output files go to a new directory in the shared workspace.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.decontamination import Benchmark, find_contamination
from newsmill.llm.exact_dedup import find_exact_duplicates
from newsmill.llm.language_id import fit_language_model, identify_languages
from newsmill.llm.mixing import Mixture, plan_mixture
from newsmill.llm.packing import pack_documents
from newsmill.llm.quality import fit_quality_model, extract_features
from newsmill.llm.simhash import find_near_duplicates
from newsmill.llm.token_counts import count_tokens
from newsmill.llm.token_store import TokenStore, id_checksum
from newsmill.llm.tokenizer import Tokenizer
from newsmill.llm.top_k import quantize, top_k
from newsmill.llm.warc_bundles import WarcArchive
from newsmill.llm.whitening import fit_whitening, is_valid_vector
from newsmill.llm.wording import fit_ngram_model
from newsmill.workspace import new_shared_path, save_intermediate

STANDARD_MIXTURE = Mixture(weights=(5, 2, 1), share=1.0, max_epochs=3)

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       text_sha256
FROM digests
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark
    )
), windows AS (
    SELECT item_id, unnest([words[n : n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts WHERE NOT is_item
    )
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT *, ahead[:size] AS run FROM runs, (SELECT DISTINCT len(run) AS size FROM windows))
    JOIN (SELECT *, len(run) AS size FROM windows) USING (size, run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def load_standard_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the 50,257-token byte-level BPE tokenizer from ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Tokenizer.load(f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context."""
    return count_tokens(
        read_table(spark, tables_dir, "documents"), load_standard_tokenizer(), limit=512
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training for evaluation."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return pack_for_training(read_table(spark, tables_dir, "documents")).drop(
        "token_ids"
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack the given documents as in :func:`packed_pieces`, including their ``token_ids``."""
    pieces = pack_documents(documents, load_standard_tokenizer(), end_id=1, length=2048)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "window_id",
        "queue_offset",
        "token_ids",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and cluster (Hamming distance up to 4)."""
    documents = read_table(spark, tables_dir, "documents")
    clustered = find_near_duplicates(documents, shingle_words=4, max_distance=4)
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, return which of its exact duplicates is kept, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality probability and its ``predicted`` label at a 0.3 threshold.

    Documents labelled with quality 1 form the trusted set; other labels are not used. A fifth of
    all documents are ``held_out`` of training for evaluation.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = _in_fold(0, of=5)
    trusted_ids = (
        read_table(spark, tables_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    features = extract_features(
        documents, fit_ngram_model(documents, trusted_ids.filter(~held_out))
    )
    corpus = features.filter(~held_out)
    model = fit_quality_model(corpus.join(trusted_ids, "doc_id", "left_semi"), corpus)
    score = model.score("features").alias("score")
    scored = features.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    store = TokenStore(spark, new_shared_path(spark, "token-store"))
    store.write(
        read_table(spark, tables_dir, "documents"), load_standard_tokenizer(), end_id=0
    )
    checksum = id_checksum("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``STANDARD_MIXTURE``."""
    return plan_mixture(read_table(spark, tables_dir, "documents"), STANDARD_MIXTURE)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five highest-scoring neighbours of each embedding whose id is a multiple of 50.

    The score is the inner product of the embeddings, quantized to steps of 1/256.
    """
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC bundles and read back each page's record type."""
    archive = WarcArchive(spark, new_shared_path(spark, "warc-archive"))
    records = archive.write(
        read_table(spark, tables_dir, "pages"), min_revisit_bytes=0
    ).records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match.

    ``items_sha256`` is the digest of the matched item ids, sorted as strings and joined by commas.
    """
    benchmark = Benchmark.of(
        read_table(spark, tables_dir, "benchmark"), window_words=10
    )
    return find_contamination(
        read_table(spark, tables_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's ``whitened`` coordinate on the top eight principal components.

    Embeddings are quantized to steps of 1/1024 and offset by 100,000. Those with a null or
    non-finite element are dropped. ``n`` is the number of remaining embeddings, ``deviation`` is
    the row's squared distance from their mean times ``n`` squared, and ``identity_error`` measures
    how far the covariance of the whitened coordinates is from the identity matrix.
    """
    quantized = F.transform(
        quantize("embedding", 1024), lambda x: F.try_add(x, F.lit(100_000))
    )
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    vectors = save_intermediate(vectors, "vectors").filter(is_valid_vector("vector"))
    whitening = fit_whitening(vectors, components=8)
    projected = vectors.select(
        "vec_id",
        whitening.moments.deviation("vector").alias("deviation"),
        whitening.apply("vector").alias("coordinates"),
    )
    explained = F.lit(whitening.explained.tolist()).cast("array<double>")
    return projected.select(
        "*", F.posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(whitening.identity_error(vectors)).alias("identity_error"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
