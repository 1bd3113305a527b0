"""Chat samples from event logs.

A log holds what happened in a conversation, in sequence: messages sent,
pieces of a reply as they streamed in, later edits, and replies made anew.
Folding the events in order gives the final messages; these are rendered with
marked turns and a loss mask over the assistant's texts.

Events have conv_id, seq, message (its number in the conversation), event,
role and text:

* ``message``     sets a message's role and text;
* ``delta``       adds text to the end of a message;
* ``edit``        replaces the text of a message;
* ``regenerate``  empties a message and removes all later ones.

Events are partitioned by conversation, sorted, and folded as they stream by;
a task holds one conversation's messages at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates, without their first character.
_CONTROLS = r"(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>)"
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(\\*){_CONTROLS}"), re.compile(rf"([<\[])\\(\\*){_CONTROLS}")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.S)

EVENTS = ("conv_id", "seq", "message", "event", "role", "text")
_SAMPLES = "conv_id long, formatted string, loss array<struct<start: int, end: int>>"
_LOSS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def escape(text: str) -> str:
    """Put a backslash into every control string; ``unescape`` takes it out again."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def escape_role(role: str) -> str:
    """A role on one line: line feeds as ``\\n`` and backslashes doubled, then escaped like a text."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def fold(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Final (role, text) of each message from (message, event, role, text) in sequence."""
    messages: dict[int, list] = {}
    for number, event, role, text in events:
        if event == "regenerate":
            for later in [n for n in messages if n > number]:
                del messages[later]
        message = messages.setdefault(number, [role or "", []])
        if event != "delta":
            message[1].clear()
        if event == "message":
            message[0] = role or ""
        message[1].append(text or "")
    return [(role, "".join(parts)) for _, (role, parts) in sorted(messages.items())]


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The sample's text, and the spans of code points that count towards the loss."""
    out, length, loss = [], 0, []
    for role, text in turns:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == "assistant":
            loss.append({"start": length + len(head), "end": length + len(head) + len(body)})
        out += [head, body, END, "\n"]
        length += len(head) + len(body) + len(END) + 1
    return "".join(out), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple]]]:
    current, events = None, []
    for batch in batches:
        for conv, *event in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *EVENTS[2:]))):
            if events and conv != current:
                yield current, events
                events = []
            current = conv
            events.append(tuple(event))
    if events:
        yield current, events


def _samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        ids, texts, losses = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(losses, _LOSS)], ["conv_id", "formatted", "loss"])

    for conv, events in _conversations(batches):
        rows.append((conv, *render(fold(events))))
        size += len(rows[-1][1])
        if size > 4_000_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def chat_samples(log: DataFrame) -> DataFrame:
    """One row per conversation of an event log: conv_id, formatted text, loss spans.

    Events of equal seq follow by message, event, role and text.  A null text
    or role counts as empty; rows with a null conv_id form one conversation.
    """
    order = [F.col(c) for c in EVENTS]
    return log.select(*EVENTS).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_samples, _SAMPLES)


def turn_events(conversations: DataFrame) -> DataFrame:
    """The event log of plain turns (conv_id, turn, role, text): every row is a message, whole turns in order.

    Repeated rows and repeated turn numbers stay; they follow by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return conversations.select("conv_id", number.alias("seq"), number.alias("message"), F.lit("message").alias("event"), "role", "text")


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def sample_digests(samples: DataFrame) -> DataFrame:
    """What can be read back from formatted samples, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` and ``loss_chars`` cover all text under the loss mask.
    """

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches):
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                turns, learned = parse(text), "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                rows.append((conv, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
            if rows:
                arrays = [pa.array(c, pa.string() if k in (2, 4) else pa.int64()) for k, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(arrays, [x.split()[0] for x in _DIGESTS.split(", ")])

    return samples.select("conv_id", "formatted", "loss").mapInArrow(read, _DIGESTS)
