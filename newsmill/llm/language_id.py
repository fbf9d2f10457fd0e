"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is encoded by binding its letter
vectors: each is rotated by its distance from the end of the trigram, and the results are
multiplied. A text's profile bundles (sums) its trigram vectors, and a language's prototype bundles
the profiles of its texts. A text is assigned to the prototype with the highest cosine similarity.

Letter vectors are hashed from code points, so any script is supported. The model stores one vector
per language regardless of the amount of training text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm._columns import row_struct
from newsmill.llm._profiles import blocks, bundle
from newsmill.partitioning import repartition_if_small
from newsmill.tasks import apply_arrow_udf
from newsmill.workspace import checkpoint, ship_package

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2048

_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "trigrams": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-prototype language classifier, with one matrix row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and its cosine similarity ``score``, 0 to 1.

        Long texts are not truncated. The result is ``und`` with a score of 0 if the text is null or
        has no letters, or if the model has no languages. Ties go to the language that sorts first.
        ``trigrams`` estimates the number of distinct trigrams from the norm of the text's profile.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        prototypes = _normalize_rows(self.prototypes)

        def predict_languages(texts: pa.Array) -> pa.Array:
            label_ids = np.full(len(texts), len(prototypes))
            scores = np.zeros(len(texts))
            trigrams = np.zeros(len(texts))
            for chunk in blocks(texts) if len(prototypes) else ():
                row_ids = np.arange(chunk.stop - chunk.start)
                profiles, has_letters = bundle(
                    texts[chunk], row_ids, prototypes.shape[1]
                )
                # Round so that a score does not depend on the other texts in the batch.
                similarities = np.round(
                    _normalize_rows(profiles[has_letters]) @ prototypes.T, 9
                )
                label_ids[chunk][has_letters] = similarities.argmax(axis=1)
                scores[chunk][has_letters] = similarities.max(axis=1).clip(0, 1)
                trigrams[chunk] = np.square(profiles).mean(axis=1)
            columns = [
                pa.array(labels[label_ids], pa.string()),
                pa.array(scores),
                pa.array(trigrams),
            ]
            return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))

        return apply_arrow_udf(text, predict_languages, _PREDICTION_TYPE)


def fit_language_model(
    examples: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Fit one prototype per language from the rows with a non-null ``text`` and ``lang``.

    Each task pre-aggregates its rows, so only one vector per language and task is shuffled. The
    sums are integers and therefore independent of row order. Duplicate rows are counted each time.
    A language whose texts contain no letters is left out of the model.

    Raises:
        ValueError: If ``lang`` has more than ``MAX_LANGUAGES`` distinct values, which indicates
            that it does not hold language codes.
    """
    ship_package(examples.sparkSession)

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in blocks(batch["text"]):
                langs = batch["lang"][chunk].dictionary_encode()
                profiles, has_letters = bundle(
                    batch["text"][chunk], langs.indices.to_numpy(), dimensions
                )
                valid_langs = langs.dictionary.filter(has_letters).tolist()
                for lang, vector in zip(valid_langs, profiles[has_letters]):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.int64)
                _check_language_count(len(sums))
        for lang, vector in sums.items():
            yield pa.record_batch({"lang": [lang], "vector": [vector]})

    labelled = repartition_if_small(examples.select("lang", "text").dropna())
    partial_sums = labelled.mapInArrow(
        sum_profiles_by_language, "lang string, vector array<bigint>"
    )
    exploded = partial_sums.select(
        "lang", F.posexplode("vector").alias("dimension", "value")
    )
    sums = checkpoint(
        exploded.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    )
    _check_language_count(sums.count() // dimensions)
    table = sums.toArrow().sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = table["value"].to_numpy().reshape(-1, dimensions)
    return LanguageModel(tuple(table["lang"].unique().tolist()), prototypes)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row; see :meth:`LanguageModel.predict`.

    Duplicate rows each get a result, other columns are ignored, and empty input returns no rows.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    predictions = texts.select("doc_id", model.predict("text").alias("found"))
    return predictions.select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float,
    grace_trigrams: float = 6,
) -> DataFrame:
    """Keep the rows whose text may be in one of the model's languages, with all their columns.

    Texts without letters are dropped. The cosine similarity of an unrelated text varies around 0 by
    about ``1 / sqrt(dimensions)``, whereas that of a text in the language grows with its trigram
    count. The threshold is therefore ``min_score * (1 - grace_trigrams / trigrams)``, which rises
    from zero for a single word towards ``min_score``. If the model has no languages, every text
    that contains a letter is kept.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    scored = repartition_if_small(documents).select(
        row_struct(), model.predict("text").alias("found")
    )
    length_factor = 1 - F.try_divide(F.lit(grace_trigrams), "found.trigrams")
    meets_threshold = F.col("found.score") >= min_score * length_factor
    return scored.filter(
        (F.col("found.lang") != UNDETERMINED) & meets_threshold
    ).select("row.*")


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors.astype(float), axis=1, keepdims=True), 1
    )
