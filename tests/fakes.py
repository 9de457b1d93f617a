"""Fake models for tests."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from tests.builders import finish, finish_with_intent, usage


@dataclass
class RecordingModel:
    """Delegates to ``ask`` and records each call in a file, since it runs in other processes."""

    folder: Path
    ask: Callable

    def __call__(self, call):
        (self.folder / f"{uuid.uuid4()}.call").write_text(json.dumps(call))
        return self.ask(call)

    def calls(self) -> list[dict]:
        return [json.loads(path.read_text()) for path in self.folder.glob("*.call")]


def parrot(call):
    """Generate sentences prefixed with their intent, or classify a sentence by that prefix."""
    yield usage()
    if call["stage"] == "gen_dataset":
        sentences = [
            f'{call["intent_type"]}, "{i}"' for i in range(int(call["generate_count"]))
        ]
        yield finish(json.dumps([{"text": sentence} for sentence in sentences]))
    else:
        yield finish_with_intent(call["text"].partition(",")[0])
