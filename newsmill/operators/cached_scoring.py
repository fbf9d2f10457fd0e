"""Score texts through an answer cache, so that each distinct prompt is sent to a model once."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.prompts import extract_label
from newsmill.operators.scoring import SCORE_COLUMNS, classify_pages
from newsmill.operators.texts import drop_empty_text
from newsmill.partitioning import look_up
from newsmill.scorers import DEFAULT_BATCH_SIZE, Scorer
from newsmill.session import get_shuffle_partitions
from newsmill.sources.answer_store import AnswerCache, hash_prompt
from newsmill.workspace import checkpoint, save_intermediate

PROMPTS_PER_CHUNK = 10_000_000


def classify_with_cache(
    texts: DataFrame,
    scorer: Scorer,
    cache: AnswerCache,
    batch_size: int = DEFAULT_BATCH_SIZE,
    prompts_per_wave: int = PROMPTS_PER_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Eagerly classify texts, calling the scorer only for cache misses.

    All rows with the same text share one answer. Failed calls are not cached, so the next run
    retries them. New answers are cached in chunks of about ``prompts_per_wave`` prompts, so an
    interruption loses at most one chunk.

    Returns:
        The rows as returned by :func:`~newsmill.operators.scoring.classify_pages`, each with its
        ``prompt_sha256``, and the same results per distinct prompt with a ``pages`` count.
        ``calls`` is 0 for cache hits.
    """
    if prompts_per_wave < 1:
        raise ValueError("prompts_per_wave must be at least 1")
    texts = save_intermediate(
        texts.withColumn("prompt_sha256", hash_prompt("text")), "prompts"
    )
    prompts = drop_empty_text(texts).select("prompt_sha256", "text")
    counts = checkpoint(
        prompts.groupBy("prompt_sha256").agg(F.count("*").alias("pages"))
    )
    cache_hits = checkpoint(cache.look_up(scorer, counts))
    cache_misses = prompts.dropDuplicates(["prompt_sha256"]).join(
        cache_hits, "prompt_sha256", "left_anti"
    )

    num_misses = counts.count() - cache_hits.count()
    num_chunks = max(1, math.ceil(num_misses / prompts_per_wave))
    num_partitions = max(
        1,
        min(
            get_shuffle_partitions(texts.sparkSession),
            num_misses // (num_chunks * batch_size),
        ),
    )
    answers = [
        cache_hits.withColumns({"calls": F.lit(0), "label": extract_label("answer")})
    ]
    for chunk_idx in range(num_chunks):
        chunk = cache_misses.filter(
            F.pmod(F.xxhash64("prompt_sha256"), F.lit(num_chunks)) == chunk_idx
        )
        chunk = chunk.repartition(num_partitions) if num_misses else chunk.limit(0)
        answers.append(checkpoint(classify_pages(chunk, scorer, batch_size)))
        cache.add(scorer, answers[-1])

    answers = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), answers
    )
    prompt_scores = answers.select("prompt_sha256", *SCORE_COLUMNS)
    scored = look_up(texts.drop("text"), prompt_scores, "prompt_sha256")
    return scored, counts.join(prompt_scores, "prompt_sha256")
