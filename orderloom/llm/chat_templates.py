"""Infer turn offsets from the output of a chat template, treating the template as a black box.

A template is any function from a list of turns to text. ``marked_turns`` is one whose output can be parsed back.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

# Two strings with no characters in common that no template should need to escape or trim.
PROBE_TEXTS = ("a", "b")

_MARKED_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): (.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Code point offsets of a turn and of its text in the rendered output. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Sample(NamedTuple):
    """Rendered text, the spans of the turns it introduces, and whether rendering the next turn rewrote it."""

    text: str
    spans: list[Span]
    rewritten: bool


Template = Callable[[Sequence[Turn]], str]


def render_incrementally(turns: Sequence[Turn], template: Template) -> Iterator[Sample]:
    """Render each prefix of a conversation and diff it against the previous one to find the span of its last turn.

    Most templates only append, or move a closing delimiter to the new end, and yield one sample. If a template
    rewrites history (e.g. by dropping the reasoning from earlier responses), each rewrite starts a new sample. Either
    way, every turn gets exactly one span, in a sample that shows it as it was rendered when it was the latest turn.
    """
    previous, spans = "", []
    for index, turn in enumerate(turns):
        current = template(turns[: index + 1])
        probe_a, probe_b = (
            template([*turns[:index], Turn(turn.role, probe_text)])
            for probe_text in PROBE_TEXTS
        )
        text_start = min(
            _common_prefix_length(probe_a, probe_b),
            _common_prefix_length(probe_a, current),
        )
        reversed_tails = [
            rendered[text_start:][::-1] for rendered in (probe_a, probe_b, current)
        ]
        text_end = len(current) - min(
            _common_prefix_length(reversed_tails[0], reversed_tails[1]),
            _common_prefix_length(reversed_tails[0], reversed_tails[2]),
        )
        start = min(_common_prefix_length(previous, current), text_start)
        if spans and start < spans[-1].text_end:
            yield Sample(previous, spans, rewritten=True)
            spans = []
        elif spans:
            spans[-1] = spans[-1]._replace(end=start)
        spans.append(Span(turn.role, start, len(current), text_start, text_end))
        previous = current
    if spans:
        yield Sample(previous, spans, rewritten=False)


def marked_turns(turns: Sequence[Turn]) -> str:
    """Render each turn as a ``### role: text</turn>`` line, escaping any delimiters in the role or text."""
    return "".join(
        f"### {_escape_role(role)}: {escape(text)}</turn>\n" for role, text in turns
    )


def parse_marked_turns(rendered: str) -> list[Turn]:
    """Parse the output of ``marked_turns`` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _MARKED_TURN.findall(rendered)
    ]


def escape(text: str) -> str:
    """Double any existing backslashes, then backslash-escape the turn delimiters."""
    return (
        text.replace("\\", "\\\\").replace("##", "#\\#").replace("</turn>", "<\\/turn>")
    )


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _escape_role(role: str) -> str:
    return escape(role).replace(":", "\\:")


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)),
        True,
        key=lambda index: not right.startswith(left[: index + 1]),
    )
