"""Chat transcripts rebuilt from an event log and rendered for training.

A log holds one conversation's events under its ``conv_id``, in the order of ``seq``:

* ``open`` begins message ``turn`` with a ``role``, empty so far
* ``delta`` appends ``text`` to it, as a streamed answer does
* ``edit`` replaces its text
* ``regenerate`` empties it, for another attempt

Events on a message that was never opened open it without a role; unknown kinds are left
out. Messages come in the order in which they were opened. The rendered text marks every
turn with control strings; the same strings inside roles and texts are escaped, so that a
model never reads them as turns, and reading the text back gives the original messages."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from routemeter.llm.batches import small_batches

START, END = "<s>", "</s>"
LEARNED_ROLE = "assistant"

#: The first character of control strings of common chat formats: <s> </s> <|...|> <<SYS>>
#: <</SYS>> [INST] [/INST].
_CONTROL = re.compile(r"\\|<(?=/?s>|\||</?SYS>>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(\\|n|)")


def escape(text: str) -> str:
    """Breaks control strings with a backslash after their first character."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) messages, and the spans a model learns to write."""
    parts, learned, at = [], [], 0
    for role, text in messages:
        head, body = START + escape(role).replace("\n", "\\n") + "\n", escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), learned


def read_back(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a rendered text."""
    turns = (turn.removeprefix(START).partition("\n") for turn in rendered.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, _, text in turns]


class Fold:
    """One conversation, as far as its events have come."""

    def __init__(self) -> None:
        self.messages: dict[int | None, tuple[str, list[str]]] = {}

    def apply(self, kind: str | None, turn: int | None, role: str | None, text: str | None) -> None:
        if kind == "open":
            self.messages[turn] = (role or "", [])
        elif kind in ("delta", "edit", "regenerate"):
            parts = self.messages.setdefault(turn, ("", []))[1]
            if kind != "delta":
                parts.clear()
            if kind != "regenerate":
                parts.append(text or "")

    def finish(self) -> list[tuple[str, str]]:
        return [(role, "".join(parts)) for role, parts in self.messages.values()]


def format_chats(events: DataFrame) -> DataFrame:
    """``conv_id``, ``rendered`` and ``learned`` (spans of assistant texts) of every
    conversation in ``events`` (conv_id, seq, kind, turn, role, text).

    Spark sorts each conversation's events; a task then holds one conversation at a time,
    whose rendered text has to fit anyway. Events alike in conv_id and seq apply in any
    order. Conversations without an id are one conversation."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done, held = None, None, [], 0
        for batch in batches:
            for conv, kind, turn, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "kind", "turn", "role", "text")), strict=True):
                if state is None or conv != now:
                    if state is not None:
                        done.append((now, *render(state.finish())))
                        held += len(done[-1][1])
                    if held > 1 << 22:
                        yield _rendered(done, batch.schema.field("conv_id").type)
                        done, held = [], 0
                    now, state = conv, Fold()
                state.apply(kind, turn, role, text)
        if state is not None:
            done.append((now, *render(state.finish())))
            yield _rendered(done, batch.schema.field("conv_id").type)

    ordered = events.select("conv_id", "seq", "kind", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "seq")
    return ordered.mapInArrow(fold, f"conv_id {events.schema['conv_id'].dataType.simpleString()}, rendered string, learned array<struct<start: long, end: long>>")


def _rendered(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    spans = [[{"start": a, "end": b} for a, b in learned] for _, _, learned in done]
    return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string()), pa.array(spans, span)], ["conv_id", "rendered", "learned"])


def chat_digests(chats: DataFrame) -> DataFrame:
    """What the rendered conversations say when read back: ``n_turns``, a hash of roles and
    texts, and the length and hash of the assistant texts under the learned spans."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for rendered, learned in zip(batch.column("rendered").to_pylist(), batch.column("learned").to_pylist(), strict=True):
                turns = read_back(rendered)
                texts = "".join(unescape(rendered[s["start"] : s["end"]]) for s in learned)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), _sha256(said), len(texts), _sha256(texts), len(rendered)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["conv_id", *names])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
