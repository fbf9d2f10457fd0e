"""Small test tables for the corpus operators. All texts and addresses are synthetic."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import tokenizers

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "offset",
    "digest",
    "rank",
    "score",
    "identity",
    "`a.b`",
]
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
)

SYLLABLES = {
    "en": "the ing and er tion st ou wh".split(),
    "fr": "eau ai é que les ou ment ç".split(),
    "ru": "ов ст но при ий да ть ра".split(),
}


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[n : n + 9]).capitalize() + "." for n in range(0, num_words, 9)
    )
    return " ".join(sentences)


def document(doc_id, text, lang="en", source="web") -> tuple:
    return (
        doc_id,
        text,
        lang,
        source,
        text and len(text) or 0,
        *["other"] * len(CONFLICTING_COLUMNS),
    )


@lru_cache
def odd_documents() -> list[tuple]:
    """Return edge cases: nulls, empty and very long texts, exact and near duplicates, and repeated rows."""
    base_text = generate_text(900, 1)
    langs = ["en", "fr", "ru"]
    sources = ["web", "web", "books", "Émile", None]
    return [
        *(
            document(
                100 + n,
                generate_text(20 + 7 * n, n, langs[n % 3]),
                langs[n % 3],
                sources[n % 5],
            )
            for n in range(30)
        ),
        document(1, None),
        document(2, "", source=None),
        document(3, " \t\r\n\x0b\x0c", lang=None),
        document(4, "12 34 !?", source="digits"),
        document(5, base_text),
        document(6, base_text.replace(" ", "\n ", 5)),
        document(-7, base_text),
        document(8, base_text.upper() + " the"),
        document(9, "the\xa0 ing 　 and\x85 <|endoftext|>  it's\n\n 😀 "),
        document(10, generate_text(200_000, 2), source="books"),
        document(11, "theing" * 3000),
        *[document(12, generate_text(50, 3), source="echo")] * 7,
        document(None, generate_text(40, 4), lang=None, source=None),
        document(2**62, generate_text(40, 4)),
    ]


@lru_cache
def library_ids(text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text with the ``tokenizers`` library."""
    return _load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids


def id_checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@lru_cache
def _load_reference_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
