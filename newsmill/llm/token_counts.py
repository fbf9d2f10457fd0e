"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm._columns import text_or_empty
from newsmill.llm.tokenizer import Tokenizer
from newsmill.partitioning import repartition_if_small
from newsmill.tasks import apply_arrow_udf


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in the full text, or 0 for null.

    An Arrow UDF tokenizes the column in batches of ``tokenizer.batch_bytes``. Longer texts are
    split across batches at token boundaries. Only the counts are returned to Spark.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.count(texts))

    return apply_arrow_udf(text, count_batch, pa.int64())


def count_tokens(documents: DataFrame, tokenizer: Tokenizer, limit: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row, in a single pass.

    Null and empty texts have 0 bytes and 0 tokens. ``over_limit`` is false at exactly ``limit``
    tokens. Duplicate rows are preserved, other columns are ignored, and an empty input gives an
    empty result.
    """
    counts = repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
