"""Split conversations into training windows that fit a token budget.

Spans of whole turns are selected using prefix sums of their token counts. Every window starts with
the conversation's system turn and repeats a limited amount of history. The loss mask covers only
the first occurrence of each assistant turn.

Turns are shuffled once. Very long conversations are first split into segments, each with a copy of
the system turn and the history it needs, so no task holds more than one segment in memory.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import attrgetter, itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.llm.chat_template import ChatTemplate
from tiffin.llm.corpus import save
from tiffin.llm.encoding import shared_encoder
from tiffin.llm.tasks import Batches, map_batches, pieces, to_utf8_bytes
from tiffin.operators.ordering import with_running_total

_WINDOWS_SCHEMA = (
    "conv_id long, first_turn long, context_turns int, n_tokens long, over_budget boolean, "
    "text string, loss_spans array<struct<start: long, end: long>>"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)
_TURN_ORDER = ["unnumbered", "turn", "role", "digest"]
# The opening, divider and closing markers count as one token each.
_MARKERS_PER_TURN = 3
_CHUNK_BYTES = 2 << 20
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's size and on the history it repeats as context."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    # Turns per segment. A new window always starts at a segment boundary.
    segment_turns: int = 1024

    def __post_init__(self):
        if self.tokens < 1 or not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "the budget must be positive and the history shorter than a segment"
            )


class _Turn(NamedTuple):
    conv_id: int | None
    segment: int
    # True if the turn was copied from an earlier segment and serves only as context.
    borrowed: bool
    role: str
    escaped: str
    n_tokens: int


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build training windows from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A window's ``text`` contains ``context_turns`` repeated turns followed by new turns.
    ``first_turn`` is the zero-based index of the first new turn in its conversation, and
    ``loss_spans`` are the code point ranges of the new assistant texts. A leading ``system`` turn
    is included in every window. Turns are never truncated: one that does not fit gets a window
    without history, flagged ``over_budget``.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last. Rows with duplicate turn numbers are all kept,
    ordered by role and text hash.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def generate_windows(batches: Batches) -> Iterator[dict]:
        counted_turns = _count_turn_tokens(batches, tokenizer_json, template)
        for _, segment in groupby(counted_turns, attrgetter("conv_id", "segment")):
            yield from _build_windows(list(segment), budget, template)

    ordered = (
        _assign_segments(turns, budget)
        .withColumn("conv_id", col("chat.conv_id"))
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", desc("borrowed"), *_TURN_ORDER)
    )
    projected = ordered.select("conv_id", "segment", "borrowed", "role", "text")
    return _map_to_rows(projected, generate_windows, _WINDOWS_SCHEMA)


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each conversation's windows and summarize them as counts and SHA-256 digests.

    ``turns_sha256`` covers each new turn's role and text, both followed by a line feed.
    ``loss_sha256`` covers the unescaped text under the loss mask. A digest must be computed
    sequentially, so a conversation's windows are streamed through a single task, one at a time.
    """

    def generate_digests(batches: Batches) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_windows in groupby(rows, itemgetter("conv_id")):
            yield {"conv_id": conv_id, **_digest(conv_windows, template)}

    ordered = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_to_rows(ordered, generate_digests, _DIGESTS_SCHEMA)


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``segment`` and copy context turns to later segments as ``borrowed``."""
    rows = turns.selectExpr(
        "struct(CAST(conv_id AS long) AS conv_id) AS chat",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).withColumn("digest", xxhash64("text"))
    segment_size = budget.segment_turns
    defaults = {"segment": lit(0), "borrowed": lit(False)}
    long_chats = save(
        rows.groupBy("chat").count().where(f"count > {segment_size}"), "long-chats"
    )
    if long_chats.isEmpty():
        return rows.withColumns(defaults)

    long_chat_turns = rows.join(long_chats, "chat").withColumn("one", lit(1))
    numbered = with_running_total(
        long_chat_turns, ["chat"], _TURN_ORDER, "one", "place"
    )
    first_segment = f"(place - 1) DIV {segment_size}"
    last_use = (
        f"IF(place = 1 AND role = 'system', count, place + {budget.history_turns})"
    )
    segments = (
        f"sequence({first_segment}, (least({last_use}, count) - 1) DIV {segment_size})"
    )
    exploded = numbered.selectExpr(
        *rows.columns, "place", f"explode({segments}) AS segment"
    )
    exploded = exploded.withColumn("borrowed", expr(f"segment > {first_segment}")).drop(
        "place"
    )
    return exploded.unionByName(
        rows.join(long_chats, "chat", "left_anti").withColumns(defaults)
    )


def _count_turn_tokens(
    batches: Batches, tokenizer_json: str, template: ChatTemplate
) -> Iterator[_Turn]:
    for chunk in pieces(batches, _CHUNK_BYTES):
        roles = chunk["role"].to_pylist()
        texts = [
            template.escape(text.decode(errors="replace"))
            for text in to_utf8_bytes(chunk["text"])
        ]
        ids = shared_encoder(tokenizer_json).encode(
            pa.array([*map(template.escape, roles), *texts])
        )
        counts = (
            ids.value_lengths().to_numpy().reshape(2, -1).sum(axis=0)
            + _MARKERS_PER_TURN
        )
        metadata = (
            chunk[name].to_pylist() for name in ("conv_id", "segment", "borrowed")
        )
        yield from map(_Turn, *metadata, roles, texts, counts.tolist())


def _build_windows(
    turns: list[_Turn], budget: WindowBudget, template: ChatTemplate
) -> Iterator[dict]:
    """Yield the windows of one segment, greedily filling each up to the token budget."""
    offsets = [0, *accumulate(turn.n_tokens for turn in turns)]
    n_borrowed = sum(turn.borrowed for turn in turns)
    has_first_turn = turns[0].segment == 0 or n_borrowed > budget.history_turns
    n_system = int(has_first_turn and turns[0].role == "system")
    capacity = budget.tokens - offsets[n_system]
    cursor = n_borrowed
    while cursor < len(turns):
        # The system turn gets a window of its own only if the conversation has no other turns.
        min_end = min(max(cursor, n_system) + 1, len(turns))
        min_offset = max(
            offsets[cursor] - budget.history_tokens, offsets[min_end] - capacity
        )
        start = max(
            min(bisect_left(offsets, min_offset), cursor),
            cursor - budget.history_turns,
            n_system,
        )
        end = max(bisect_right(offsets, offsets[start] + capacity) - 1, min_end)
        selected = turns[:n_system] + turns[start:end]
        n_tokens = sum(turn.n_tokens for turn in selected)
        n_context = len(selected) - (end - cursor)
        yield {
            "conv_id": turns[0].conv_id,
            "first_turn": turns[0].segment * budget.segment_turns + cursor - n_borrowed,
            "context_turns": n_context,
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
            **_render_window(selected, n_context, template),
        }
        cursor = end


def _render_window(turns: list[_Turn], n_context: int, template: ChatTemplate) -> dict:
    parts, spans, length = [], [], 0
    for index, turn in enumerate(turns):
        header = template.header(turn.role)
        start = length + len(header)
        if turn.role == "assistant" and index >= n_context:
            spans.append({"start": start, "end": start + len(turn.escaped)})
        parts += [header, turn.escaped, template.closing]
        length = start + len(turn.escaped) + len(template.closing)
    return {"text": "".join(parts), "loss_spans": spans}


def _digest(windows: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in template.parse(window["text"])[window["context_turns"] :]:
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = template.unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_to_rows(
    df: DataFrame, generate_rows: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def generate_batches(batches: Batches) -> Batches:
        for rows in batched(generate_rows(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(df, generate_batches, schema)
