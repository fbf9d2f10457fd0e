"""Scorers: pluggable models that answer classification prompts."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from newsmill.prompt_format import PROMPT_END, PROMPT_START

# Number of pages per model call.
DEFAULT_BATCH_SIZE = 4

Model = Callable[[list[str]], list[str]]


class Scorer(ABC):
    """A lightweight, picklable and hashable model specification, such as a frozen dataclass."""

    @abstractmethod
    def load(self) -> Model:
        """Load the model and return a function mapping a batch of prompts to one answer each.

        This runs once per Python worker, and an error here fails the job. An error in the
        returned function only fails the current batch.
        """

    def identity(self) -> str:
        """Return the cache key for this scorer's answers: by default, its class and attributes.

        Override this if the answers depend on anything else, such as weights that can be replaced.
        """
        return f"{type(self).__module__}.{type(self).__qualname__}{sorted(vars(self).items())}"


def extract_prompt_text(prompt: str) -> str:
    """Extract the page text from a prompt, for scorers that do not need the instructions."""
    return prompt.removeprefix(PROMPT_START).removesuffix(PROMPT_END)


@dataclass(frozen=True)
class KeywordScorer(Scorer):
    """A rule-based stub that classifies pages by error phrases and text length, without a model."""

    error_phrases: tuple[str, ...] = ("not found", "access denied")
    min_article_bytes: int = 300

    def load(self) -> Model:
        phrases = [phrase.encode().lower() for phrase in self.error_phrases]

        def classify(prompt: str) -> str:
            text = extract_prompt_text(prompt).encode().lower()
            if any(phrase in text for phrase in phrases):
                return "error"
            return "article" if len(text) >= self.min_article_bytes else "unknown"

        return lambda prompts: [classify(prompt) for prompt in prompts]


@dataclass(frozen=True)
class BrittleScorer(Scorer):
    """A scorer wrapper that injects realistic model failures, for testing error handling.

    It raises ``MemoryError`` on a batch with more than ``max_batch_bytes`` of text, and silently
    drops any prompt that contains the ``unreadable`` character.
    """

    scorer: Scorer = KeywordScorer()
    max_batch_bytes: int = 5000
    unreadable: str = "\x1c"

    def load(self) -> Model:
        model = self.scorer.load()

        def predict(prompts: list[str]) -> list[str]:
            size = sum(len(extract_prompt_text(prompt).encode()) for prompt in prompts)
            if size > self.max_batch_bytes:
                raise MemoryError(f"{size} bytes of text exceed {self.max_batch_bytes}")
            return model(
                [prompt for prompt in prompts if self.unreadable not in prompt]
            )

        return predict


@dataclass(frozen=True)
class HangingScorer(Scorer):
    """A scorer wrapper that simulates a hung model, for testing timeouts.

    Once a prompt contains all the ``triggers``, that call and all later calls block forever.
    """

    scorer: Scorer = KeywordScorer()
    triggers: str = "\x1c\u200b"

    def load(self) -> Model:
        model = self.scorer.load()
        responsive = threading.Event()
        responsive.set()

        def predict(prompts: list[str]) -> list[str]:
            if any(
                all(trigger in prompt for trigger in self.triggers)
                for prompt in prompts
            ):
                responsive.clear()
            responsive.wait()
            return model(prompts)

        return predict


@dataclass(frozen=True)
class LanguageModelScorer(Scorer):
    """A pretrained causal language model, run in half precision with greedy decoding.

    The executors need ``torch``, ``transformers`` and the weights. Every Python worker loads its
    own copy, so give each task a whole GPU (``spark.task.resource.gpu.amount=1``), and set
    ``spark.python.worker.reuse=false`` so that idle workers do not hold GPU memory.

    Attributes:
        model_id: A model name on the Hugging Face hub, or a folder of weights.
        max_new_tokens: Maximum answer length in tokens.
        repetition_penalty: Discourages repeating the prompt.
        max_memory: ``(device, limit)`` pairs, such as ``((0, "14GiB"), ("cpu", "16GiB"))``.
        attention: An attention implementation, such as ``flash_attention_2``.
    """

    model_id: str = "meta-llama/Llama-3.1-8B"
    max_new_tokens: int = 5
    repetition_penalty: float = 1.2
    max_memory: tuple[tuple[int | str, str], ...] = ()
    attention: str | None = None

    def load(self) -> Model:
        try:
            import transformers
        except ImportError as error:
            raise ImportError(
                "LanguageModelScorer needs torch and transformers"
            ) from error

        generator = transformers.pipeline(
            "text-generation",
            model=self.model_id,
            torch_dtype="float16",
            device_map="auto",
            model_kwargs={
                "max_memory": dict(self.max_memory) or None,
                "attn_implementation": self.attention,
            },
        )
        tokenizer = generator.tokenizer
        # Right padding would insert pad tokens between a short prompt and its answer.
        tokenizer.padding_side = "left"
        tokenizer.pad_token = tokenizer.pad_token or tokenizer.eos_token

        def predict(prompts: list[str]) -> list[str]:
            results = generator(
                prompts,
                batch_size=len(prompts),
                do_sample=False,
                max_new_tokens=self.max_new_tokens,
                repetition_penalty=self.repetition_penalty,
                return_full_text=False,
            )
            return [candidates[0]["generated_text"] for candidates in results]

        return predict
