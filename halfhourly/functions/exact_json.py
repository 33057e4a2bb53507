"""Executor-side fallback parser for the rare JSON that the JVM parser rejects or would round.

The parser is iterative and doesn't convert numbers, so there is no limit on nesting depth, key
length or precision. Values are represented by their offsets in the source text.
"""

import hashlib
import json
import re
import sys
from dataclasses import dataclass
from decimal import Decimal

from pyspark import cloudpickle

# Pickle this module by value so that executors can run it without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = " \t\n\r"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?"
_TOKEN_PATTERN = re.compile(
    rf"[{_WHITESPACE}]*+({_STRING_PATTERN}|[][{{}}:,]|true|false|null|{_NUMBER_PATTERN})"
)
# A token's kind is its first character, or 0 for a number or a literal.
_VALUE_START_TOKENS = '"0[{'

# Match Spark's string and number formatting so that both parsers produce the same canonical text.
_NEEDS_ESCAPE_PATTERN = re.compile(r'["\\\x00-\x1f\ud800-\udfff]')
_SHORT_ESCAPES = dict(zip('"\\\b\f\n\r\t', '"\\bfnrt', strict=True))
_MAX_PLAIN_EXPONENT = 40


@dataclass(eq=False, repr=False)
class JsonNode:
    """A JSON value's offsets in the source text, plus its ``members`` if an array or object."""

    start: int
    end: int
    members: "list[Value] | dict[str, Value] | None"


def is_json(text: str) -> bool:
    """Check whether the entire text is exactly one standard JSON value."""
    try:
        # By default, json accepts NaN and Infinity (int rejects them) and rejects very long integers.
        json.loads(text, parse_constant=int, parse_int=str)
    except ValueError:
        return False
    except RecursionError:
        return parse_json_tree(text) is not None
    return True


def parse_json_tree(text: str) -> JsonNode | None:
    """Parse JSON into a tree, or return None if invalid. Duplicate keys keep the last value."""
    stack = [JsonNode(0, len(text), [])]
    expected = _VALUE_START_TOKENS
    key = None
    pos = 0
    while token := _TOKEN_PATTERN.match(text, pos):
        start, pos = token.span(1)
        kind = text[start] if text[start] in '"[]{}:,' else "0"
        members = stack[-1].members
        if kind not in expected:
            return None
        if kind in ":,":
            expected = (
                '"'
                if kind == "," and isinstance(members, dict)
                else _VALUE_START_TOKENS
            )
        elif kind in "]}":
            stack.pop().end = pos
            expected = _expected_after_value(stack)
        elif "0" not in expected:
            key, expected = json.loads(token[1]), ":"
        else:
            node = JsonNode(start, pos, {"[": [], "{": {}}.get(kind))
            if isinstance(members, dict):
                members[key] = node
            else:
                members.append(node)
            stack += [node] * (kind in "[{")
            expected = {"[": _VALUE_START_TOKENS + "]", "{": '"}'}.get(
                kind
            ) or _expected_after_value(stack)
    return None if expected or text[pos:].strip(_WHITESPACE) else stack[0].members[0]


def canonicalise(text: str, node: JsonNode) -> str:
    """Serialise a node with sorted keys, no whitespace, and normalised strings and numbers."""
    parts, stack = [], [node]
    while stack:
        if isinstance(item := stack.pop(), str):
            parts.append(item)
        elif item.members is None:
            parts.append(_canonicalise_scalar(text[item.start : item.end]))
        else:
            parts.append(text[item.start])
            stack.append(text[item.end - 1])
            for index, (label, member) in reversed(
                [*enumerate(_sort_and_label_members(item.members))]
            ):
                stack += [member, f",{label}" if index else label]
    return "".join(parts)


def content_hash(payload: bytes) -> str:
    """Return the SHA-256 of the canonical JSON, or of the raw bytes if they aren't valid JSON."""
    text, root = _read(payload)
    return hashlib.sha256(
        canonicalise(text, root).encode() if root else payload
    ).hexdigest()


def record_texts(
    payload: bytes, path: str, lone_record: bool, verbatim: bool
) -> list[str]:
    """Return the JSON text of each record at a dotted path, either verbatim or canonicalised."""
    text, root = _read(payload)
    is_single_object, records = _find_records(root, path)
    if is_single_object and not lone_record:
        return []
    return [
        (
            _escape_lone_surrogates(text[r.start : r.end])
            if verbatim
            else canonicalise(text, r)
        )
        for r in records
    ]


def record_keys(payload: bytes, path: str) -> tuple[bool, list[str]]:
    """Return whether a dotted path holds a single object, and the keys of all records there."""
    is_single_object, records = _find_records(_read(payload)[1], path)
    objects = (record.members for record in records if isinstance(record.members, dict))
    return is_single_object, [
        _escape_lone_surrogates(key) for members in objects for key in members
    ]


def _read(payload: bytes) -> tuple[str, JsonNode | None]:
    text = payload.decode(errors="surrogateescape")
    return text, parse_json_tree(text) if is_json(text) else None


def _find_records(node: JsonNode | None, path: str) -> tuple[bool, list[JsonNode]]:
    for key in path.split("."):
        node = (
            node.members.get(key) if node and isinstance(node.members, dict) else None
        )
    if node and isinstance(node.members, dict):
        return True, [node]
    return False, (node and node.members) or []


def _expected_after_value(stack: list[JsonNode]) -> str:
    return (
        "" if len(stack) == 1 else ",}" if isinstance(stack[-1].members, dict) else ",]"
    )


def _sort_and_label_members(
    members: list[JsonNode] | dict[str, JsonNode],
) -> list[tuple[str, JsonNode]]:
    if isinstance(members, list):
        return [("", member) for member in members]
    keys = sorted(members, key=lambda key: key.encode("utf-16-be", "surrogatepass"))
    return [(f"{_quote_string(key)}:", members[key]) for key in keys]


def _canonicalise_scalar(token: str) -> str:
    if token[0] == '"':
        return _quote_string(json.loads(token))
    if not (number_match := re.fullmatch(_NUMBER_PATTERN, token)):
        return token
    sign, integer_part, fraction, raw_exponent = number_match.groups("")
    trimmed_digits = (integer_part + fraction).rstrip("0")
    if not (significand := trimmed_digits.lstrip("0")):
        return "0"
    # Unlike int, Decimal converts to and from strings of any length.
    exponent = Decimal(
        int(Decimal(raw_exponent or 0)) + len(integer_part) - len(trimmed_digits)
    )
    scientific = f"{sign}{significand}e{exponent}"
    return (
        f"{Decimal(scientific):f}"
        if exponent.copy_abs() <= _MAX_PLAIN_EXPONENT
        else scientific
    )


def _quote_string(string: str) -> str:
    def escape_match(match: re.Match) -> str:
        return "\\" + _SHORT_ESCAPES.get(match[0], f"u{ord(match[0]):04X}")

    return f'"{_NEEDS_ESCAPE_PATTERN.sub(escape_match, string)}"'


def _escape_lone_surrogates(string: str) -> str:
    """Backslash-escape lone surrogates, which can't be encoded as UTF-8."""
    return string.encode(errors="backslashreplace").decode()
