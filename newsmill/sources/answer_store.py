"""A persistent cache of each scorer's answers, keyed by prompt hash."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill import storage
from newsmill.functions.prompts import build_prompt
from newsmill.partitioning import broadcast_if_small
from newsmill.scorers import Scorer

_SCHEMA = "prompt_sha256 string, answer string, answered_at timestamp"


def hash_prompt(text: Column | str) -> Column:
    """Return the SHA-256 of a text's full prompt, so template changes invalidate the cache."""
    return F.sha2(build_prompt(text), 256).alias("prompt_sha256")


@dataclass(frozen=True)
class AnswerCache:
    """An append-only Parquet cache under ``path``, partitioned by scorer."""

    spark: SparkSession
    path: str

    def look_up(self, scorer: Scorer, prompts_df: DataFrame) -> DataFrame:
        """Return ``prompt_sha256`` and ``answer`` for each distinct hash cached for the scorer.

        If a hash has several answers, the earliest is used. Only the scorer's partition is read,
        and for a small input the hashes are broadcast to avoid shuffling it.
        """
        folder = self._folder(scorer)
        folders = [folder] if storage.table_exists(self.spark, folder) else []
        cache_df = self.spark.read.schema(_SCHEMA).parquet(*folders)
        keys_df = broadcast_if_small(prompts_df.select("prompt_sha256"))
        earliest = F.min(F.struct("answered_at", "answer"))["answer"].alias("answer")
        return (
            cache_df.join(keys_df, "prompt_sha256", "left_semi")
            .groupBy("prompt_sha256")
            .agg(earliest)
        )

    def add(self, scorer: Scorer, scored_df: DataFrame) -> None:
        """Append the ``answer`` for each ``prompt_sha256``, skipping null answers."""
        answers_df = scored_df.filter(F.isnotnull("answer")).select(
            "prompt_sha256", "answer"
        )
        timestamped_df = answers_df.withColumn("answered_at", F.current_timestamp())
        timestamped_df.hint("rebalance").write.parquet(
            self._folder(scorer), mode="append"
        )

    def _folder(self, scorer: Scorer) -> str:
        scorer_hash = hashlib.sha256(scorer.identity().encode()).hexdigest()
        return storage.qualify_path(self.spark, f"{self.path}/scorer={scorer_hash}")
