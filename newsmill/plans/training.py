"""Train a lightweight scorer on pages labelled by humans or a language model."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill import storage
from newsmill.operators.learning import fit_word_model
from newsmill.operators.texts import deduplicate_pages, extract_model_texts
from newsmill.sources.results import write_table
from newsmill.word_model import TrainedScorer
from newsmill.workspace import checkpoint

HOLDOUT_MODULUS = 5


class Training(NamedTuple):
    """The result of :func:`train_scorer`.

    Attributes:
        scorer: The saved model, ready for the validation job.
        predictions: ``page_id, label, held_out, predicted, confidence`` for each page with text.
        evaluation: The number of held-out ``pages`` and the ``recall`` per label. The ``all`` row
            holds the overall accuracy.
    """

    scorer: TrainedScorer
    predictions: DataFrame
    evaluation: DataFrame


def train_scorer(
    pages: DataFrame, labels: DataFrame, out_dir: str, balanced: bool = False
) -> Training:
    """Train a scorer to predict ``labels`` from page text, and save it with its evaluation.

    Both are written to ``out_dir``. Pages whose ID is divisible by five are held out from
    training. ``balanced`` is passed to :func:`~newsmill.operators.learning.fit_word_model`.
    """
    texts = checkpoint(
        deduplicate_pages(extract_model_texts(pages).select("page_id", "text"))
        .join(labels.select("page_id", "label"), "page_id", "left")
        .withColumn("held_out", F.col("page_id") % HOLDOUT_MODULUS == 0)
    )
    labelled = texts.filter(F.isnotnull("label"))
    model = fit_word_model(labelled.filter("not held_out"), balanced)
    scorer = model.save(storage.qualify_path(pages.sparkSession, out_dir))

    def predict(df: DataFrame) -> DataFrame:
        predictions = df.withColumn("prediction", model.prediction("text"))
        return predictions.select("page_id", "label", "held_out", "prediction.*")

    is_correct = (F.col("predicted") == F.col("label")).cast("double")
    evaluation = (
        predict(labelled.filter("held_out"))
        .withColumn("hit", is_correct)
        .rollup("label")
        .agg(F.count("*").alias("pages"), F.avg("hit").alias("recall"))
        .fillna({"label": "all"})
    )
    return Training(
        scorer, predict(texts), write_table(evaluation, f"{out_dir}/evaluation")
    )
