"""Test doubles for mirrors and models that record their calls to files."""

import io
import json
import os
import re
import time
import uuid
from dataclasses import dataclass
from http.client import HTTPResponse
from pathlib import Path
from urllib.error import HTTPError

from pyspark import TaskContext

from newsmill.scorers import KeywordScorer, Scorer, extract_prompt_text


@dataclass(frozen=True)
class CallLog:
    """A file-backed call log shared across processes."""

    folder: Path

    def add(self, call) -> None:
        self.folder.mkdir(exist_ok=True)
        temp_path = self.folder / uuid.uuid4().hex
        temp_path.write_text(json.dumps(call))
        temp_path.rename(temp_path.with_suffix(".json"))

    def calls(self) -> list:
        return sorted(
            json.loads(path.read_text()) for path in self.folder.glob("*.json")
        )


@dataclass(frozen=True)
class TruncatedResponse:
    """An HTTP response whose connection closes after ``sent`` bytes of the body."""

    body: bytes
    sent: int

    def makefile(self, mode: str) -> io.BytesIO:
        head = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(self.body)
        return io.BytesIO(head + self.body[: self.sent])


@dataclass(frozen=True)
class FakeUrlopen:
    """A fake ``urlopen``. Each URL maps to a body, an error status, or a list of these for successive calls."""

    replies: dict
    log: CallLog

    def __call__(self, request, timeout):
        reply = self.replies.get(request.full_url, 404)
        url = request.full_url
        if isinstance(reply, list):
            reply = reply[sum(call[1] == url for call in self.log.calls())]
        self.log.add([request.method, url, TaskContext.get().partitionId()])
        if isinstance(reply, int):
            raise HTTPError(url, reply, "made-up refusal", {}, None)
        connection = (
            reply
            if isinstance(reply, TruncatedResponse)
            else TruncatedResponse(reply, len(reply))
        )
        response = HTTPResponse(connection, method=request.method)
        response.begin()
        return response


@dataclass(frozen=True)
class SpyScorer(Scorer):
    """A keyword scorer that records its calls and injects faults for certain input texts.

    ``boom`` raises an error, ``skip`` is omitted from the results, ``slow`` adds a one-second delay
    and ``hang`` blocks. ``lock`` blocks while holding the GIL, and ``crash`` kills the process.
    """

    log: CallLog

    def load(self):
        def score_batch(prompts):
            texts = [extract_prompt_text(prompt) for prompt in prompts]
            self.log.add(texts)
            if "boom" in texts:
                raise RuntimeError("made-up failure")
            if "crash" in texts:
                os._exit(7)
            if "lock" in texts:
                re.fullmatch("(a+)+b", "a" * 100)
            time.sleep(3600 * ("hang" in texts) + ("slow" in texts))
            return KeywordScorer().load()([text for text in texts if text != "skip"])

        return score_batch

    def seen(self) -> list[str]:
        return sorted(text for call in self.log.calls() for text in call)
