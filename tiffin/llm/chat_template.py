"""Chat template for serializing conversation turns to a single string and parsing them back."""

import re
from dataclasses import dataclass
from functools import cached_property

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as opening marker, role, divider, text and closing marker.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every control string. This is reversible and prevents text from injecting a turn.
    ``reserved`` lists other strings a model might treat as special tokens; they are escaped too.
    """

    opening: str = "<s>"
    divider: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        markers = (self.opening, self.divider, self.closing)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "control strings need two characters or more and no backslash"
            )
        # Prevent the end of a text and the following marker from combining into another marker.
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a mark may not occur inside a mark"
            )

    def escape(self, text: str) -> str:
        """Escape all backslashes and control strings in ``text``."""
        return self._before_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` and return the original text."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def header(self, role: str) -> str:
        """Return the header that precedes a turn's escaped text."""
        return f"{self.opening}{self.escape(role)}{self.divider}"

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = formatted.split(self.closing)[:-1]
        parts = (
            turn.removeprefix(self.opening).partition(self.divider) for turn in turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, _, text in parts]

    @cached_property
    def _before_backslash(self) -> re.Pattern:
        controls = (self.opening, self.divider, self.closing, *self.reserved)
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        return re.compile("|".join([r"\\", *patterns]))
