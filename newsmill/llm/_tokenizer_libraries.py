"""A common interface for the ``sentencepiece`` and ``tokenizers`` backends."""

import json
import os

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from newsmill.llm._batches import to_bytes_and_offsets, list_array, sizes_to_offsets


class SentencePiece:
    """Tokenizer backend for the ``sentencepiece`` library."""

    plain_words = None

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._model.vocab_size()
        self.special_strings = []

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each full text as token IDs."""
        return self._model.encode(texts, num_threads=1)


class Tokenizers:
    """Tokenizer backend for the Hugging Face ``tokenizers`` library."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = model = tokenizers.Tokenizer.from_buffer(content)
        model.no_truncation()
        model.no_padding()
        self.size = max(model.get_vocab().values()) + 1
        self.special_strings = [
            t.content for t in model.get_added_tokens_decoder().values()
        ]
        self.plain_words = (
            PlainWordEncoder(model)
            if PlainWordEncoder.suits(json.loads(content))
            else None
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each full text as token IDs."""
        encodings = self._model.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class PlainWordEncoder:
    """A fast path for byte-level BPE, whose regex treats a space plus letters as one pre-token.

    Such words can be concatenated and passed directly to the BPE model, at a third of the cost.
    """

    # A space, then Latin, Greek or Cyrillic letters, CJK ideographs or Hangul syllables.
    PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ一-龥가-힣]+$"

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._merges = tokenizers.Tokenizer(tokenizer.model)
        self._merges.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        vocabulary = self._merges.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether a tokenizer config describes plain byte-level BPE with no extras."""
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not (config["normalizer"] or any(map(model.get, unsupported)))
            and not any(
                token["content"].strip().isalpha() for token in config["added_tokens"]
            )
        )

    def encode(self, words: pa.Array) -> pa.ListArray | None:
        """Return the token IDs of each word, or None if a token crosses a word boundary."""
        data, word_bounds = to_bytes_and_offsets(words)
        ids = np.array(
            self._merges.encode_batch_fast([data.tobytes().decode()])[0].ids, np.int32
        )
        token_bounds = sizes_to_offsets(self._token_bytes[ids])
        offsets = np.searchsorted(token_bounds[:-1], word_bounds)
        return (
            list_array(ids, offsets)
            if np.array_equal(token_bounds[offsets], word_bounds)
            else None
        )


BACKENDS_BY_SUFFIX = {".json": Tokenizers, ".model": SentencePiece}
