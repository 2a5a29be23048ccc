"""Find record boundaries in a block of an export file without reading the preceding blocks.

A block may start inside a quoted value or an escape sequence, so it is scanned once per possible parser state.
Each state is represented by the shortest prefix that puts the parser in that state.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

# (end state or None if the text is invalid, net change in nesting depth, first split offset at each depth)
ScanResult = tuple[bytes | None, int, dict[int, int]]


@dataclass(frozen=True)
class Syntax:
    """Rules for finding record boundaries in a file format.

    `states` lists the parser states, initial state first. `separator` is where Spark's text reader may split a file.
    `depth` is the nesting depth of records. `brackets` maps a file's first character to a chunk prefix and suffix.
    """

    states: tuple[bytes, ...]
    scan: Callable[[bytes], ScanResult]
    separator: str = "\n"
    depth: int = 0
    brackets: dict[bytes, tuple[bytes, bytes]] = field(default_factory=dict)


_FIELD_START = b","
_IN_FIELD = b"x"
_IN_QUOTES = b',"'
_AT_INNER_QUOTE = b',"x"'
_QUOTED_FIELD = rb'"(?:[^"]++|"")*+"'
# A quote only opens a quoted value at the start of a field.
_SKIPPABLE_QUOTE = rb'(?<=[,\n])%s(?!\Z)|(?<![,\n])"' % _QUOTED_FIELD
_TO_RECORD_END = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _SKIPPABLE_QUOTE)
_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|%s)*+' % _SKIPPABLE_QUOTE)


def _scan_csv(text: bytes) -> ScanResult:
    if open_field := text[_TO_OPEN_QUOTE.match(text).end() :]:
        state = (
            _AT_INNER_QUOTE if re.fullmatch(_QUOTED_FIELD, open_field) else _IN_QUOTES
        )
    else:
        state = _FIELD_START if text.endswith((b",", b"\n")) else _IN_FIELD
    record_match = _TO_RECORD_END.match(text)
    return state, 0, {0: record_match.end()} if record_match else {}


def _scan_lines(text: bytes) -> ScanResult:
    return b"", 0, {0: text.index(b"\n") + 1} if b"\n" in text else {}


_BETWEEN_STRINGS = b" "
_IN_STRING = b'"'
_IN_ESCAPE = b'"\\'
_IS_SPACE = np.isin(np.arange(256), list(b" \t\r\n"))
_IS_OPEN_BRACKET = np.isin(np.arange(256), list(b"[{"))
_IS_CLOSE_BRACKET = np.isin(np.arange(256), list(b"]}"))
_IS_JSON = np.isin(np.arange(256), list(b'[]{},:" 0123456789+-.E true false null'))


def _scan_json(text: bytes) -> ScanResult:
    """Scan JSON for split points: commas followed by an array or object, which only occur between array elements."""
    masked = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    byte_values = np.frombuffer(masked, np.uint8)
    in_string = np.logical_xor.accumulate(byte_values == ord('"'))
    offsets = np.flatnonzero(~(in_string | _IS_SPACE[byte_values]))
    tokens = byte_values[offsets]
    if not _IS_JSON[tokens].all():
        return None, 0, {}
    depth_deltas = _IS_OPEN_BRACKET[tokens].astype(int) - _IS_CLOSE_BRACKET[tokens]
    commas = np.flatnonzero((tokens[:-1] == ord(",")) & (depth_deltas[1:] > 0))
    depths, first_idx = np.unique(depth_deltas.cumsum()[commas], return_index=True)
    state = (
        _BETWEEN_STRINGS
        if not in_string[-1]
        else _IN_ESCAPE if masked.endswith(b"\\") else _IN_STRING
    )
    return (
        state,
        int(depth_deltas.sum()),
        dict(zip(depths.tolist(), offsets[commas[first_idx]].tolist(), strict=True)),
    )


SYNTAXES = {
    "csv": Syntax((_FIELD_START, _IN_FIELD, _IN_QUOTES, _AT_INNER_QUOTE), _scan_csv),
    "jsonl": Syntax((b"",), _scan_lines),
    "json": Syntax(
        (_BETWEEN_STRINGS, _IN_STRING, _IN_ESCAPE),
        _scan_json,
        separator="]",
        depth=2,
        brackets={b"{": (b'{"":[null', b"]}"), b"[": (b"[[null", b"]]")},
    ),
}
