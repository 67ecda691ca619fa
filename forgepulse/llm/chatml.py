"""A ChatML-style chat template whose output can be parsed back losslessly."""

import re
from collections.abc import Sequence
from typing import NamedTuple

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\([\\|n])")


class Turn(NamedTuple):
    role: str
    text: str


def render(turns: Sequence[Turn]) -> str:
    """Render ``turns`` as ChatML, escaping roles and text to prevent delimiter injection."""
    return "".join(
        [
            f"{TURN_START}{_escape_role(role)}\n{escape(text)}{TURN_END}\n"
            for role, text in turns
        ]
    )


def parse(rendered: str) -> list[Turn]:
    """Parse the output of :func:`render` back into the original turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(rendered)
    ]


def escape(text: str) -> str:
    """Double every backslash and insert one into every ``<|``, the special token prefix."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Restore an escaped text or role to its original value."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")
