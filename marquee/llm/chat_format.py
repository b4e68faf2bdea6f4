"""Chat records of any known layout as one text with a loss mask.

Records come as JSON objects in different layouts. The nested paths of a record's
fields are hashed to a fingerprint, which selects a declarative mapping to turns of
a role and a text. Fields that no layout uses do not count. The turns are written
with marks around them; control strings inside a text are escaped so that they can
be read back unchanged. The loss mask covers exactly the assistant's texts.

Defined results for odd rows: a null role or text is an empty one; a record that is
null, no JSON object or of no known layout gives null results; a record without
turns gives an empty text; repeated rows are formatted alike; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
TURNS_TYPE = "array<struct<role: string, text: string>>"
LOSS_TYPE = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns: in a list, or in one field for each turn."""

    name: str
    each: str = ""  # list of turns, with the fields ``role`` and ``text``
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)  # its names for roles
    turns: tuple[tuple[str, str], ...] = ()  # (role, field); neighbours of one role are one turn
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[frozenset[str]]:
        """Every set of field paths that such a record can have."""
        if self.each:
            yield frozenset({self.each})
            yield frozenset({self.each, f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"})
            return
        needed = {name for _, name in self.turns} - set(self.optional)
        for n in range(len(self.optional) + 1):
            for extra in itertools.combinations(self.optional, n):
                yield frozenset(needed | set(extra))


LAYOUTS = (
    Layout("messages", each="messages", role="role", text="content"),
    Layout("exchange", each="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("response", turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("completion", turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(
        "instruction",
        turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
        optional=("system", "input"),
    ),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """The nested paths of a JSON value's fields; ``[]`` stands for any element."""
    if isinstance(value, dict):
        found = set()
        for name, inner in value.items():
            path = f"{at}.{name}" if at else name
            found |= {path} | field_paths(inner, path)
        return found
    if isinstance(value, list):
        return set().union(*(field_paths(inner, f"{at}[]") for inner in value))
    return set()


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def mappings(layouts: tuple[Layout, ...]) -> tuple[set[str], dict[str, Layout]]:
    """All paths that layouts use, and the layout of each fingerprint."""
    sets = [(paths, layout) for layout in layouts for paths in layout.path_sets()]
    return set().union(*(paths for paths, _ in sets)), {fingerprint(paths): layout for paths, layout in sets}


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def to_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """Applies a layout's mapping to a record."""
    if layout.each:
        named = [(_text(turn.get(layout.role)), _text(turn.get(layout.text))) for turn in record[layout.each] or []]
        return [(layout.roles.get(role, role), text) for role, text in named]
    turns: list[tuple[str, str]] = []
    for role, name in layout.turns:
        if name in record:
            if turns and turns[-1][0] == role:
                turns[-1] = (role, "\n\n".join(filter(None, (turns[-1][1], _text(record[name])))))
            else:
                turns.append((role, _text(record[name])))
    return turns


def escape(text: str) -> str:
    """Puts a backslash into every string that could begin a control mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans of it, in code points, that bear loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    line = {"\\\\": "\\", "\\n": "\n"}
    return [
        (re.sub(r"\\\\|\\n", lambda m: line[m[0]], unescape(role)), unescape(text))
        for role, text in TURN.findall(formatted)
    ]


def format_chats(
    records: DataFrame, id_col: str = "conv_id", record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS
) -> DataFrame:
    """``id_col, layout, formatted, loss`` for every JSON record."""
    ship_package(records.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, known = mappings(layouts)
        for batch in batches:
            names, texts, losses = [], [], []
            for value in batch.column(1).to_pylist():
                try:
                    record = json.loads(value or "null")
                except ValueError:
                    record = None
                layout = known.get(fingerprint(field_paths(record) & used)) if isinstance(record, dict) else None
                text, spans = render(to_turns(record, layout)) if layout else (None, None)
                names.append(layout and layout.name), texts.append(text)
                losses.append(None if spans is None else [{"start": a, "stop": b} for a, b in spans])
            span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0), "layout": pa.array(names, pa.string()),
                "formatted": pa.array(texts, pa.string()), "loss": pa.array(losses, pa.list_(span)),
            })

    schema = T.StructType([records.select(id_col).schema[0], *T.StructType.fromDDL(
        f"layout string, formatted string, loss {LOSS_TYPE}")])
    return records.select(id_col, record_col).mapInArrow(run, schema)


def read_chats(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col, turns, loss_text`` from the formatted text and its loss mask alone."""
    ship_package(chats.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns.append(None if text is None else [{"role": r, "text": t} for r, t in parse(text)])
                learned.append(None if text is None else "".join(unescape(text[s["start"] : s["stop"]]) for s in spans))
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0), "turns": pa.array(turns, pa.list_(turn)), "loss_text": pa.array(learned, pa.string())
            })

    schema = T.StructType([chats.select(id_col).schema[0],
                           *T.StructType.fromDDL(f"turns {TURNS_TYPE}, loss_text string")])
    return chats.select(id_col, "formatted", "loss").mapInArrow(run, schema)
