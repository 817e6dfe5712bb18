"""Codec for the topic's wire format: a line and its trailing newline as one JSON string literal."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    encode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_parse_json,
    when,
)

# Characters that have a two-character JSON escape sequence.
SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\b": r"\b",
    "\f": r"\f",
}

# Printable ASCII except the double quote and backslash. Java matches an enumerated character class
# by table lookup, which is twice as fast as testing ranges.
_PRINTABLE = map(chr, range(ord(" "), ord("~") + 1))
_PLAIN = (
    "["
    + "".join(re.escape(char) for char in _PRINTABLE if char not in SHORT_ESCAPES)
    + "]"
)
_ALL_PLAIN = rf"\A{_PLAIN}*\z"
_PLAIN_PAYLOAD = rf'\A"{_PLAIN}*\\n"\z'
# Possessive quantifiers match without recursion, so long payloads cannot overflow the stack.
_STRING_LITERAL = r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'


def encode_payload(line: Column) -> Column:
    """Encode a line as an ASCII-only payload with lowercase `\\uXXXX` escapes."""
    tokens = regexp_extract_all(line, lit(rf"(?s){_PLAIN}++|."), 0)
    escaped = array_join(transform(tokens, _escape), "")
    body = when(line.rlike(_ALL_PLAIN), line).otherwise(escaped)
    return concat(lit('"'), body, lit('\\n"'))


def _escape(piece: Column) -> Column:
    """Escape a single special character, or return a run of plain characters unchanged."""
    escaped = when(piece.rlike(_ALL_PLAIN), piece)
    for character, escape in SHORT_ESCAPES.items():
        escaped = escaped.when(piece == character, escape)
    code_units = lower(F.hex(encode(piece, "UTF-16BE")))
    return escaped.otherwise(regexp_replace(code_units, "(....)", r"\\u$1"))


def decode_payload(payload: Column) -> Column:
    """Decode a payload into a line, or return null if it is not exactly one JSON string literal.

    Nearly all payloads escape only the trailing newline, so a fast path skips JSON parsing for them.
    """
    unquoted = (
        payload.cast("binary").substr(lit(2), octet_length(payload) - 4).cast("string")
    )
    # Unlike from_json, the variant parser supports whole-stage code generation.
    parsed = regexp_replace(try_parse_json(payload).try_cast("string"), r"\n\z", "")
    return when(payload.rlike(_PLAIN_PAYLOAD), unquoted).when(
        payload.rlike(_STRING_LITERAL), parsed
    )
