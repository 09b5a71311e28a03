"""A grammar for chat templates, so rendered text can be validated by round-trip parsing.

    conversation = turn*
    turn         = turn_start role role_end text turn_end

Rendered roles and texts cannot contain control strings. They use numeric character references
such as ``&#60;`` as escapes. Escaping replaces the first character of a control string, which also
prevents a tokenizer from recognizing it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

_ESCAPE_PATTERN = re.compile(r"&#([0-9]{1,7});")
_ESCAPE_CHARACTERS = "&#;0123456789"
_NEVER_MATCH_PATTERN = "(?!)"


class ChatParseError(ValueError):
    """Raised when text is not a valid conversation for the given template."""


class Turn(NamedTuple):
    """The role and message text of one conversation turn."""

    role: str
    text: str


class ParsedConversation(NamedTuple):
    """Parsed turns and the (start, end) code point offsets of each turn's escaped text."""

    turns: list[Turn]
    spans: list[tuple[int, int]]


def unescape(content: str) -> str:
    """Decode the numeric character references in an escaped role or text."""
    return _ESCAPE_PATTERN.sub(
        lambda match: chr(min(int(match[1]), sys.maxunicode)), content
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The three markers that delimit a turn, plus any other control strings the model reserves."""

    turn_start: str
    role_end: str
    turn_end: str
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not (self.turn_start.strip() and self.turn_end.strip()):
            raise ValueError("a turn must start and end with a visible marker")
        if any(marker[:1] in _ESCAPE_CHARACTERS for marker in self._markers):
            raise ValueError(
                f"no marker may be empty or start with one of {_ESCAPE_CHARACTERS}"
            )

    def parse(self, formatted: str) -> ParsedConversation:
        """Parse a conversation from left to right without backtracking."""
        parsed, position = ParsedConversation([], []), 0
        while position < len(formatted):
            role_start = self._after(self.turn_start, formatted, position)
            role_stop = self._next(self._role_stops, formatted, role_start)
            text_start = self._after(self.role_end, formatted, role_stop)
            text_stop = self._next(self._text_stops, formatted, text_start)
            position = self._after(self.turn_end, formatted, text_stop)
            role = formatted[role_start:role_stop]
            text = formatted[text_start:text_stop]
            parsed.turns.append(Turn(unescape(role), unescape(text)))
            parsed.spans.append((text_start, text_stop))
        return parsed

    def render(self, turns: Sequence[Turn]) -> tuple[str, ParsedConversation]:
        """Render the turns, verify that they round-trip, and return the text and its parse result."""
        formatted = "".join(map(self._render_turn, turns))
        parsed = self.parse(formatted)
        if parsed.turns != list(turns):
            raise ChatParseError(
                "the template's markers run into each other between turns"
            )
        return formatted, parsed

    def _render_turn(self, turn: Turn) -> str:
        """Apply progressively stricter escaping until the turn round-trips. Most turns need none."""
        for role_pattern, text_pattern in self._conflicts:
            role = role_pattern.sub(_escape_character, turn.role)
            text = text_pattern.sub(_escape_character, turn.text)
            formatted = f"{self.turn_start}{role}{self.role_end}{text}{self.turn_end}"
            try:
                if self.parse(formatted).turns == [turn]:
                    return formatted
            except ChatParseError:
                continue
        raise ChatParseError("the template's markers run into each other within a turn")

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @cached_property
    def _text_stops(self) -> re.Pattern:
        control_strings = filter(None, map(str.rstrip, self._markers))
        return re.compile("|".join(map(re.escape, control_strings)))

    @cached_property
    def _role_stops(self) -> re.Pattern:
        return re.compile(f"{self._text_stops.pattern}|{re.escape(self.role_end)}")

    @cached_property
    def _conflicts(self) -> list[tuple[re.Pattern, re.Pattern]]:
        """The (role, text) patterns to escape, ordered from least to most strict."""
        first_characters = re.escape("".join(marker[0] for marker in self._markers))

        def build_escape_patterns(delimiters: re.Pattern) -> list[re.Pattern]:
            controls = f"(?={delimiters.pattern})."
            controls_and_escapes = (
                f"(?={delimiters.pattern}|{_ESCAPE_PATTERN.pattern})."
            )
            any_first_character = f"[{first_characters}]|&"
            patterns = (
                _NEVER_MATCH_PATTERN,
                controls,
                controls_and_escapes,
                any_first_character,
            )
            return [re.compile(pattern, re.DOTALL) for pattern in patterns]

        return list(
            zip(
                build_escape_patterns(self._role_stops),
                build_escape_patterns(self._text_stops),
            )
        )

    @staticmethod
    def _after(marker: str, formatted: str, position: int) -> int:
        if not formatted.startswith(marker, position):
            raise ChatParseError(f"expected {marker!r} at character {position}")
        return position + len(marker)

    @staticmethod
    def _next(delimiters: re.Pattern, formatted: str, position: int) -> int:
        match = delimiters.search(formatted, position)
        return match.start() if match else len(formatted)


def _escape_character(character: re.Match) -> str:
    return f"&#{ord(character[0])};"
