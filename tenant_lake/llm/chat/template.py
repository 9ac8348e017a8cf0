"""The chat template: its markers, the escaping that keeps texts from forging them, and its reader.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]What is in [IMAGE]?[/INST][ANSWER]A cat.</s>

Any other role is spelled out, as in ``[ROLE]tool[TEXT]42[/ROLE]``. Within a text, a backslash is
doubled and a control string gets one after its first character: ``[\\INST]``. Formatted text
can be read from a string, as a training loader would, or from a column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_replace, replace

BEGIN = "<s>"
TURN_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TURN_MARKERS = ("[TEXT]", "[/ROLE]")
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}

_STRUCTURAL_MARKERS = [
    BEGIN,
    OTHER_ROLE,
    *OTHER_TURN_MARKERS,
    *sum(TURN_MARKERS.values(), ()),
]
CONTROL_STRINGS = [*_STRUCTURAL_MARKERS, *PLACEHOLDERS.values()]

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _STRUCTURAL_MARKERS))})")
_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, ["\\", *CONTROL_STRINGS])))
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_START_MARKER = {opener: role for role, (opener, _) in TURN_MARKERS.items()}


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and the unescaped content of each turn. Placeholders stay in the content."""
    pieces = _MARKER_PATTERN.split(formatted)
    for before, marker, content in zip(pieces[::2], pieces[1::2], pieces[2::2]):
        if marker in _ROLE_BY_START_MARKER:
            yield _ROLE_BY_START_MARKER[marker], unescape(content)
        elif marker == OTHER_TURN_MARKERS[0]:
            yield unescape(before), unescape(content)


def unescape_column(text: Column) -> Column:
    return regexp_replace(text, f"(?s){_UNESCAPE_PATTERN.pattern}", "$1")


def turn_count(formatted: Column) -> Column:
    openers = [*_ROLE_BY_START_MARKER, OTHER_ROLE]
    return regexp_count(formatted, lit("|".join(map(re.escape, openers))))


def transcript(formatted: Column) -> Column:
    """What :func:`read_turns` finds, as one text with a newline after each role and content."""
    spellings = {BEGIN: "", OTHER_ROLE: "", **dict.fromkeys(OTHER_TURN_MARKERS, "\n")}
    for role, (opener, closer) in TURN_MARKERS.items():
        spellings |= {opener: f"{role}\n", closer: "\n"}
    for marker, spelling in spellings.items():
        formatted = replace(formatted, lit(marker), lit(spelling))
    return unescape_column(formatted)
