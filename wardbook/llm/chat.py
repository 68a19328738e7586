"""Convert conversation event logs to training text with a loss mask.

A log has the columns ``conv_id, position, seq, kind, role, text``. ``position`` identifies a message and
orders it within the conversation, and ``seq`` orders the events. The log is partitioned by conversation,
sorted, replayed into final messages and rendered, in one shuffle and one pass.

    message     create a full or partial message       edit      replace the message text
    delta       append streamed text                   retract   delete the message
    regenerate  restart the message
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardbook.llm.corpus import store
from wardbook.operators.ordered import with_running_aggregates, sum_before

ASSISTANT = "assistant"

# Chat template control strings. An assistant turn is its text plus END; unlisted roles are rendered by name.
BEGIN, END = "<s>", "</s>"
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", END),
}
ROLE_OPEN, ROLE_CLOSE = "[ROLE]", "[/ROLE]"
CONTROL_STRINGS = (
    BEGIN,
    END,
    *ROLE_DELIMITERS["system"],
    *ROLE_DELIMITERS["user"],
    ROLE_OPEN,
    ROLE_CLOSE,
)

_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPE_PATTERN = re.compile(rf"\\|(?={_CONTROL_PATTERN.pattern}).")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENER = {opener: role for role, (opener, _) in ROLE_DELIMITERS.items()}
_RESET_EVENTS = ("message", "edit", "regenerate")
_BATCH_CHARS = 1 << 20

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, and double existing backslashes."""
    return (
        _ESCAPE_PATTERN.sub(r"\g<0>\\", text)
        if any(char in text for char in "\\<[")
        else text
    )


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def replay_events(events: Iterable[dict]) -> tuple[str, str] | None:
    """Replay a message's ordered events and return its final role and text, or ``None`` if no message remains."""
    role, fragments = "", None
    for event, _ in groupby(events):
        kind = event["kind"] or "message"
        text = event["text"] or ""
        if kind == "retract":
            fragments = None
        elif kind in _RESET_EVENTS or kind == "delta" and fragments is None:
            fragments = [text]
        elif kind == "delta":
            fragments.append(text)
        else:
            continue
        role = role if event["role"] is None else event["role"]
    return None if fragments is None else (role, "".join(fragments))


def render_messages(
    messages: Iterable[tuple[str, str]],
) -> tuple[str, list[tuple[int, int]]]:
    """Apply the chat template and return the text and its loss spans: the character ranges of assistant content."""
    fragments, spans, length = [BEGIN], [], len(BEGIN)
    for role, text in messages:
        opener, closer = ROLE_DELIMITERS.get(role) or (
            ROLE_OPEN + escape(role) + ROLE_CLOSE,
            END,
        )
        body = escape(text)
        if role == ASSISTANT:
            spans.append((length + len(opener), length + len(opener) + len(body)))
        fragments += opener, body, closer
        length += len(opener) + len(body) + len(closer)
    return "".join(fragments), spans


def parse_messages(text: str) -> Iterator[tuple[str, str]]:
    """Parse rendered text into ``(role, text)`` pairs. This is the inverse of ``render_messages``."""
    role, start = ASSISTANT, 0
    for match in _CONTROL_PATTERN.finditer(text):
        content = unescape(text[start : match.start()])
        start = match.end()
        if match[0] == ROLE_CLOSE:
            role = content
        elif match[0] in _ROLE_BY_OPENER:
            role = _ROLE_BY_OPENER[match[0]]
        elif match[0] not in (BEGIN, ROLE_OPEN):
            yield role, content
            role = ASSISTANT


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += len(row.get("text", "")) + 200
        if buffered_chars >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def with_positions(messages_df: DataFrame) -> DataFrame:
    """Add the event log ``position`` column to completed messages (``conv_id, turn, role, text``).

    Each row is a separate message, including duplicates. Rows are ordered by turn, role and text, nulls first.
    Null text is treated as empty.
    """
    df = messages_df.selectExpr("conv_id", "turn", "role", "coalesce(text, '') AS text")
    return with_running_aggregates(
        df, ["conv_id"], ["turn", "role", "text"], {"position": sum_before(F.lit(1))}
    )


def format_conversations(
    events_df: DataFrame, part_positions: int = 1_024
) -> DataFrame:
    """Render events as ``conv_id, part, text, loss_spans``. Spans are ``start, stop`` character offsets in the row's text.

    Each conversation produces one row per ``part_positions`` positions, so very long conversations are spread
    across tasks. Its rows form one training example: concatenated in ``part`` order, they give the same
    text and mask regardless of ``part_positions``. Only the first row starts with ``BEGIN``.

    Events delivered more than once are deduplicated, and ties on ``seq`` are broken by kind, role and
    text. Null text is treated as empty, a null kind defaults to ``message`` and unknown kinds are ignored.
    A message takes its last non-null role, or the empty string if it has none. Null IDs, positions and
    sequence numbers are treated as ordinary values and sort first. Extra columns are ignored.
    """
    normalized_df = events_df.selectExpr(
        *(f"bigint({name}) AS {name}" for name in ("conv_id", "position", "seq")),
        *(
            f"make_valid_utf8(string({name})) AS {name}"
            for name in ("kind", "role", "text")
        ),
        f"bigint(coalesce(position, 0)) DIV {part_positions} AS part",
    )

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, part), part_events in groupby(
            _rows(batches), itemgetter("conv_id", "part")
        ):
            text, spans = render_messages(
                filter(
                    None,
                    (
                        replay_events(events)
                        for _, events in groupby(part_events, itemgetter("position"))
                    ),
                )
            )
            yield {"conv_id": conv_id, "part": part, "text": text, "loss_spans": spans}

    sort_columns = ["conv_id", "part", "position", "seq", "kind", "role", "text"]
    sorted_df = normalized_df.repartition("conv_id", "part").sortWithinPartitions(
        *sort_columns
    )
    rendered_df = sorted_df.mapInArrow(
        lambda batches: _to_record_batches(render_parts(batches), _PART_SCHEMA),
        from_arrow_schema(_PART_SCHEMA),
    )
    return _strip_repeated_begin(store(rendered_df, "conversation-parts"))


def _strip_repeated_begin(parts_df: DataFrame) -> DataFrame:
    """Strip ``BEGIN`` from all but a conversation's first part, since a task cannot tell whether its part is first."""
    ranked_df = with_running_aggregates(
        parts_df.select("conv_id", "part"),
        ["conv_id"],
        ["part"],
        {"earlier": sum_before(F.lit(1))},
    )
    later_parts_df = ranked_df.where("earlier > 0").selectExpr(
        "struct(conv_id, part) AS later", f"{len(BEGIN)} AS surplus"
    )
    joined_df = parts_df.join(
        store(later_parts_df, "later-parts"),
        F.expr("struct(conv_id, part) = later"),
        "left",
    )
    return joined_df.fillna(0, ["surplus"]).selectExpr(
        "conv_id",
        "part",
        "substring(text, surplus + 1) AS text",
        "transform(loss_spans, s -> struct(s.start - surplus AS start, s.stop - surplus AS stop)) AS loss_spans",
    )


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and return per-conversation counts and SHA-256 digests for auditing.

    ``turns_sha256`` covers every role and text, each followed by a newline. ``loss_sha256`` covers the
    unescaped text in the loss spans. Hashing is sequential, so a conversation's parts are streamed
    through a single task, one at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = Counter(n_turns=0, loss_chars=0)
            for part in parts:
                counts["formatted_chars"] += len(part["text"])
                for role, text in parse_messages(part["text"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    counts["n_turns"] += 1
                for span in part["loss_spans"]:
                    text = unescape(part["text"][span["start"] : span["stop"]])
                    loss_hash.update(text.encode())
                    counts["loss_chars"] += len(text)
            yield {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **counts,
            }

    sorted_df = (
        formatted_df.select(*_PART_SCHEMA.names)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(compute_digests(batches), _DIGEST_SCHEMA),
        from_arrow_schema(_DIGEST_SCHEMA),
    )
