"""Synthetic texts and documents for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "digest",
    "row",
    "size",
    "words",
    "score",
    "code",
    "origin",
    "ids",
    "start",
]
SYLLABLES = "ka lo mi ne su ra té vö zi pa qu ße do fi".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def document(
    doc_id: int | None, text: str | None, source: str | None = "a", lang="en"
) -> tuple:
    """Build a row that matches ``DOCUMENTS_SCHEMA``."""
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    document(9001, None),
    document(9002, ""),
    document(9003, " \t\n\x0b\x0c\r "),
    document(9004, "ÉA b\u00a0c \x00 \x1f 😀 İ ǅ", source=None, lang=None),
    document(None, generate_text(9005, 90)),
    document(None, generate_text(9006, 90)),
    document(9007, generate_text(9007, 90)),
    document(9007, generate_text(9007, 90)),
    document(9008, generate_text(9008, 90)),
    document(9008, generate_text(9009, 90)),
    document(9010, generate_text(9010, 30_000)),
    (None, None, None, None, None),
]
