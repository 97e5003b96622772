"""Chat transcripts as marked text with a loss flag on every segment.

A template declares how a turn is written and which roles are trained on.  A
finite-state machine over the roles checks the order of turns.  Control strings
that occur inside a text are escaped, so the marked text can always be read
back exactly and no text can pose as a marker.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame


@functools.cache
def _marked(control: tuple[str, ...], backslashes: str) -> re.Pattern:
    """Finds the first character of control strings that have such backslashes after it."""
    return re.compile("|".join(f"{re.escape(c[0])}{backslashes}(?={re.escape(c[1:])})" for c in control))


@dataclass(frozen=True)
class Template:
    """How turns are written: ``open`` role ``between`` text ``close``.

    ``trained`` are the roles whose texts carry loss.  ``order`` maps each role
    (``None``: the start) to the roles that may follow it.  ``control`` lists
    further strings that a text must not contain as they are, because
    tokenizers may read them as markers.  Each control string has two or more
    characters.
    """

    open: str = "<|im_start|>"
    between: str = "\n"
    close: str = "<|im_end|>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    order: tuple[tuple[str | None, frozenset[str]], ...] = (
        (None, frozenset({"system", "user"})),
        ("system", frozenset({"user"})),
        ("user", frozenset({"assistant"})),
        ("assistant", frozenset({"user"})),
    )
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def escape(self, text: str) -> str:
        """Put one more backslash after the first character of every control string, escaped ones included."""
        return _marked(self.control, r"\\*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Take one backslash from every escaped control string."""
        return _marked(self.control, r"\\+").sub(lambda m: m[0][:-1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as marked text in pieces, each with its loss flag."""
        # A role is written on one line, so line ends inside it are escaped as well.
        header = self.escape(role).replace("%", "%25").replace("\n", "%0A")
        return [(self.open + header + self.between, False), (self.escape(text), role in self.trained), (self.close, False)]

    def parse(self, segments: list[tuple[str, bool]]) -> tuple[str, str, str]:
        """Role, text, and text under loss, read from a turn's marked text."""
        whole = "".join(s for s, _ in segments)
        if not whole.startswith(self.open) or not whole.endswith(self.close):
            raise ValueError(f"not a turn: {whole[:80]!r}")
        header, _, body = whole[len(self.open) : -len(self.close)].partition(self.between)
        role = self.unescape(header.replace("%0A", "\n").replace("%25", "%"))
        return role, self.unescape(body), self.unescape("".join(s for s, loss in segments if loss))


def _ordered(conversations: DataFrame) -> DataFrame:
    return conversations.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Marked text of every turn, in order within its conversation.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored.  Returns conv_id, position (from 0), in_order (whether the role may
    follow the one before), and segments, an array of (text, loss).  Rows are
    taken by turn, missing turns first, equal turns by role and text; repeated
    rows are turns of their own.  A missing role or text is empty, and a missing
    conv_id is one conversation.  Turns out of order are marked, not dropped.
    Rows are streamed, so a conversation of any length needs little memory.
    """
    follows = dict(template.order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state = object(), 0, None
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if conv_id != current:
                    current, position, state = conv_id, 0, None
                role = role or ""
                rows.append((conv_id, position, role in follows.get(state, ()), [{"text": s, "loss": loss} for s, loss in template.segments(role, text or "")]))
                position, state = position + 1, role
            columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), _SEGMENTS))], ["conv_id", "position", "in_order", "segments"])

    ordered = _ordered(conversations.select("conv_id", "turn", "role", "text")).select("conv_id", "role", "text")
    return ordered.mapInArrow(write, "conv_id long, position long, in_order boolean, segments array<struct<text:string,loss:boolean>>")


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Turns read back from :func:`format_conversations`: conv_id, position, in_order, role, text, trained_text, formatted_chars."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [[(s["text"], s["loss"]) for s in turn] for turn in batch.column("segments").to_pylist()]
            parsed = [(*template.parse(turn), sum(len(s) for s, _ in turn)) for turn in turns]
            columns = list(zip(*parsed)) or [()] * 4
            kept = [batch.column(c) for c in ("conv_id", "position", "in_order")]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64())))], ["conv_id", "position", "in_order", "role", "text", "trained_text", "formatted_chars"])

    return formatted.mapInArrow(read, "conv_id long, position long, in_order boolean, role string, text string, trained_text string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`read_conversations`, whose rows must still be together and in order.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end
    per turn), loss_chars and loss_sha256 (of the texts under loss),
    formatted_chars, and n_out_of_order.  Only the running hashes of one
    conversation are held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_out_of_order"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        row = None
        for batch in batches:
            done = []
            for conv_id, in_order, role, text, trained, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "in_order", "role", "text", "trained_text", "formatted_chars"))):
                if row is None or row[0] != conv_id:
                    done += [row] if row else []
                    row = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                row[2].update(f"{role}\n{text}\n".encode())
                row[4].update(trained.encode())
                for i, n in ((1, 1), (3, len(trained)), (5, chars), (6, not in_order)):
                    row[i] += n
            yield made(done, names, types)
        yield made([row] if row else [], names, types)

    def made(rows: list[list], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
        values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in r] for r in rows]
        return pa.RecordBatch.from_arrays([pa.array([v[i] for v in values], t) for i, t in enumerate(types)], names)

    return turns.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_out_of_order long")
