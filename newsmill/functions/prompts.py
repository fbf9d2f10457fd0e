"""Column expressions for building model prompts and parsing model responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsmill.functions.columns import let
from newsmill.prompt_format import ANSWER_CUE, PROMPT_END, PROMPT_START

# Page classification labels: a news article, an error page, or neither.
LABELS = ("article", "error", "unknown")
FALLBACK_LABEL = "unknown"

# Maximum size of the page text sent to the model, in UTF-8 bytes.
MAX_MODEL_TEXT_BYTES = 2000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_prompt(
    text: Column | str, prefix: str = PROMPT_START, suffix: str = PROMPT_END
) -> Column:
    """Build the classification prompt without escaping the text. Return null for null input."""
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def continuation(answer: Column | str) -> Column:
    """Return the generated text, stripping any echoed prompt because it contains every label."""
    return F.substring_index(answer, ANSWER_CUE, -1)


def extract_label(answer: Column | str) -> Column:
    """Return the first whole-word label in an answer, or ``unknown``. Nulls are preserved."""
    label = F.regexp_substr(
        answer, F.lit(f"(?i)(?<![a-z])(?:{'|'.join(LABELS)})(?![a-z])")
    )
    return F.when(
        F.isnotnull(answer), F.coalesce(F.lower(label), F.lit(FALLBACK_LABEL))
    )


def parse_answers(body: Column | str) -> Column:
    """Parse ``answers`` from a JSON response, or return null if malformed or not all strings.

    Spark's JSON parser ignores content after the first value. To detect it, the body is wrapped
    in an envelope ending with a checksum field, which only matches if there is no such content.
    """
    checksum = F.xxhash64(body)
    envelope = F.from_json(
        F.format_string('{"replies":[%s],"seal":%d}', body, checksum),
        "replies array<struct<answers: array<variant>>>, seal bigint",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_answers(parsed: Column) -> Column:
        answers = F.get(parsed["replies"], 0)["answers"]
        is_well_formed = (parsed["seal"] == checksum) & (F.size(parsed["replies"]) == 1)
        all_strings = F.forall(
            answers, lambda a: F.schema_of_variant(a).eqNullSafe("STRING")
        )
        return F.when(is_well_formed & all_strings, answers.cast("array<string>"))

    return let(envelope, extract_valid_answers)
