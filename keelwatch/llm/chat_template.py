"""The ChatML template, with reversible escaping and a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CONTROL_OPENER = re.compile(r"<(\\*)\|")
_ESCAPED_OPENER = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    r"""Escape special tokens: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return _CONTROL_OPENER.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return _ESCAPED_OPENER.sub(r"<\1|", text)


def render(
    messages: Iterable[tuple[str, str]], loss_roles: Iterable[str], loss_on_end: bool
) -> tuple[str, list[tuple[int, int]]]:
    """Render (role, content) messages and return the text with its loss spans, in code points."""
    parts, loss_spans, length = [], [], 0
    for role, content in messages:
        header = f"{TURN_START}{quote(role, safe='')}\n"
        body = escape(content)
        start = length + len(header)
        length = start + len(body) + len(TURN_END)
        if role in loss_roles:
            loss_spans.append((start, length - 1 if loss_on_end else start + len(body)))
        parts += header, body, TURN_END
    return "".join(parts), loss_spans


def parse(text: str) -> Iterator[tuple[str, str]]:
    """Parse rendered ChatML text into (role, content) messages."""
    for turn in text.split(TURN_END)[:-1]:
        role, _, body = turn.removeprefix(TURN_START).partition("\n")
        yield unquote(role), unescape(body)
