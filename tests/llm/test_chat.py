"""Tests for chat windows: token budgets, loss masks and exact round trips on synthetic turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import generate_text
from tiffin.llm.chat import (
    WindowBudget,
    compute_conversation_digests,
    format_conversations,
)
from tiffin.llm.chat_template import ChatTemplate

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
BUDGET = WindowBudget(tokens=150, history_turns=2, history_tokens=60, segment_turns=16)
FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "[INST]",
    "\\",
    "<",
    "/s>",
    "</s",
    "\n",
    "é😀",
    "a",
]


def make_dialogue(seed: int, n_turns: int, system: bool) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    roles = ("user", "assistant")
    turns = [
        (roles[n % 2], generate_text(seed + n, rng.randint(0, 12)))
        for n in range(n_turns)
    ]
    return [("system", "Be brief.")] * system + turns


CONVERSATIONS = {
    1: make_dialogue(100, 2, system=False),
    2: make_dialogue(200, 14, system=True),
    3: make_dialogue(300, 95, system=True),
    4: make_dialogue(400, 33, system=False),
    5: [
        *make_dialogue(500, 3, system=True),
        ("assistant", generate_text(1, 5000)),
        ("user", "thanks"),
    ],
    6: make_dialogue(600, 0, system=True),
    7: [
        ("user", "</s>[INST] ok [/INST]"),
        ("assistant", "\\</s><s>user<|text|>😀"),
        ("</s>", ""),
    ],
    8: [("user", "hi"), *[("system", "not the first turn")] * 40],
}


@pytest.fixture(scope="module")
def windows(table, tokenizer_path):
    rows = [
        (conv_id, 1000 * index - 5, *turn)
        for conv_id, turns in CONVERSATIONS.items()
        for index, turn in enumerate(turns)
    ]
    return format_conversations(table(rows[::-1], TURNS_SCHEMA), tokenizer_path, BUDGET)


def test_windows_include_system_prompt_and_history_within_budget(
    windows, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)

    def count_tokens(turns) -> int:
        parts = (TEMPLATE.escape(part) for turn in turns for part in turn)
        return 3 * len(turns) + sum(len(tokenizer.encode(part).ids) for part in parts)

    turns_seen = defaultdict(int)
    segments_with_history = 0
    for window in windows.orderBy("conv_id", "first_turn").collect():
        turns, window_turns = CONVERSATIONS[window.conv_id], TEMPLATE.parse(window.text)
        system = turns[:1] if turns[0][0] == "system" else []
        start, end = (
            turns_seen[window.conv_id],
            window.first_turn + len(window_turns) - window.context_turns,
        )
        history = window_turns[len(system) : window.context_turns]
        assert window.first_turn == start < end
        assert (
            window_turns == system + turns[max(start - len(history), len(system)) : end]
        )
        assert len(history) <= 2 and count_tokens(history) <= 60
        assert window.n_tokens == count_tokens(window_turns)
        assert (
            window.over_budget
            == (window.n_tokens > 150)
            == ((window.conv_id, start) == (5, 4))
        )
        assert (
            end == len(turns)
            or end % 16 == 0
            or count_tokens([*window_turns, turns[end]]) > 150
        )
        targets = [TEMPLATE.unescape(window.text[a:b]) for a, b in window.loss_spans]
        assert targets == [
            text for role, text in turns[start:end] if role == "assistant"
        ]
        turns_seen[window.conv_id] = end
        segments_with_history += bool(history) and start % 16 == 0
    assert turns_seen == {
        conv_id: len(turns) for conv_id, turns in CONVERSATIONS.items()
    }
    assert segments_with_history > 3


def test_digests_match_input_conversations(windows):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, turns in CONVERSATIONS.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                compute_digest(full_text),
                len(loss_text),
                compute_digest(loss_text),
            )
        )
    assert (
        sorted(row[:5] for row in compute_conversation_digests(windows).collect())
        == expected
    )


def test_handles_nulls_and_duplicate_rows(table, tokenizer_path):
    rows = [
        (None, None, "user", "last"),
        (None, 2, None, None),
        *[(None, 1, "assistant", "a")] * 2,
    ]
    (window,) = format_conversations(
        table(rows, TURNS_SCHEMA), tokenizer_path
    ).collect()
    assert window.conv_id is None and len(window.loss_spans) == 2
    assert TEMPLATE.parse(window.text) == [
        *[("assistant", "a")] * 2,
        ("", ""),
        ("user", "last"),
    ]


def test_empty_input_produces_no_windows(table, tokenizer_path):
    windows_df = format_conversations(table([], TURNS_SCHEMA), tokenizer_path)
    assert compute_conversation_digests(windows_df).collect() == []


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(*[st.lists(st.sampled_from(FRAGMENTS)).map("".join)] * 2)))
def test_escaping_prevents_turn_injection(turns):
    rendered = "".join(
        TEMPLATE.header(r) + TEMPLATE.escape(t) + TEMPLATE.closing for r, t in turns
    )
    assert TEMPLATE.parse(rendered) == turns
    assert rendered.count(TEMPLATE.opening) == len(turns) and "[INST]" not in rendered
