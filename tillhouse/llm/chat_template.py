"""A chat template that can be parsed back into its turns losslessly, whatever the texts contain.

::

    [SYS]Be brief.[/SYS]
    [INST]A question[/INST]
    [ANSWER]An answer</s>
    [ROLE]tool[TEXT]A turn of any other role[/TEXT]

A control string inside a text is escaped with a backslash after its first character, as in
``<\\/s>``. If it already has backslashes there, one more is added. All other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# Opening and closing delimiters for each role's turns.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_OF_TEXT = "[/TEXT]"
CONTROL_STRINGS = [
    "<s>",
    *(d for pair in ROLE_DELIMITERS.values() for d in pair),
    _ROLE,
    _TEXT,
    _END_OF_TEXT,
]

_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(control[1:]) for control in CONTROL_STRINGS)}))"
)
_ESCAPE_PATTERN = re.compile(rf"([<\[]){_CONTROL_LOOKAHEAD}")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\{_CONTROL_LOOKAHEAD}")


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as its opening delimiter, escaped text and closing delimiter."""
    opening, closing = ROLE_DELIMITERS.get(role) or (
        _ROLE + escape(role) + _TEXT,
        _END_OF_TEXT,
    )
    return opening, escape(text), closing + "\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    segments = _CONTROL_PATTERN.split(formatted)
    role = ""
    for delimiter, content in zip(segments[1::2], segments[2::2]):
        if delimiter == _ROLE:
            role = unescape(content)
        elif delimiter == _TEXT or delimiter in _ROLE_BY_OPENING_DELIMITER:
            yield _ROLE_BY_OPENING_DELIMITER.get(delimiter, role), unescape(content)
