"""Element-wise JSON array parsing that preserves the source text, with no size or depth limit."""

import json
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = " \t\r\n"
_WHITESPACE_PATTERN = re.compile(f"[{_WHITESPACE}]*")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def as_text(value: str) -> str | None:
    """Return the decoded content of a JSON string, None for null, or the raw text otherwise."""
    if value[0] == '"':
        return json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value


def as_kind(value: str) -> str:
    """Classify a JSON value as ``null``, ``string``, ``number`` or ``other``."""
    return {'"': "string", "n": "null"}.get(
        value[0], "other" if value[0] in "tf[{" else "number"
    )


def parse_json_list(
    body: str, member: str | None, element_type: pa.DataType, parse_leaf: Callable
) -> dict:
    """Parse ``body`` into a validity flag, a status and the array at its root or ``member``."""
    text = body.strip(_WHITESPACE)
    if not text:
        return {"is_json": False}
    try:
        children = _parse_children(text)
    except ValueError:
        return {"is_json": False}
    members = dict(children)
    array_text = members.get(member, "null") if member else text
    result = {"is_json": True, "status": as_text(members.get("status", "null"))}
    if array_text[0] == "[":
        result["written"] = [
            value for _, value in (_parse_children(array_text) if member else children)
        ]
        result["elements"] = [
            _conform_to_schema(value, element_type, parse_leaf)
            for value in result["written"]
        ]
    return result


def _conform_to_schema(value: str, shape: pa.DataType, parse_leaf: Callable):
    """Convert a JSON value to the Arrow type ``shape``. Missing or mismatched values are null."""
    if pa.types.is_string(shape):
        return parse_leaf(value)
    if value[0] != ("[" if pa.types.is_list(shape) else "{"):
        return None
    if pa.types.is_list(shape):
        return [
            _conform_to_schema(item, shape.value_type, parse_leaf)
            for _, item in _parse_children(value)
        ]
    members = dict(_parse_children(value))
    if pa.types.is_map(shape):
        return [
            (key, _conform_to_schema(item, shape.item_type, parse_leaf))
            for key, item in members.items()
        ]
    return {
        x.name: _conform_to_schema(members[x.name], x.type, parse_leaf)
        for x in shape
        if x.name in members
    }


def _parse_children(text: str) -> list[tuple[str | None, str]]:
    """Return the key and raw text of each direct child of a JSON value.

    Raises ``ValueError`` unless ``text`` is exactly one valid JSON value.
    """
    children = []
    bracket_stack = []
    key = None
    start = 0
    expected = "value"
    for token, pos, end in _tokenize(text):
        if (
            expected in ("comma", "first value", "first key")
            and [token] == bracket_stack[-1:]
        ):
            bracket_stack.pop()
        elif expected == "comma" and token == "," and bracket_stack:
            expected = "key" if bracket_stack[-1] == "}" else "value"
            continue
        elif expected.endswith("key") and token == '"':
            key = as_text(text[pos:end]) if len(bracket_stack) == 1 else key
            expected = "colon"
            continue
        elif expected == "colon" and token == ":":
            expected = "value"
            continue
        elif expected.endswith("value") and token not in ",:]}":
            start = pos if len(bracket_stack) == 1 else start
            if token in _CLOSING_BRACKETS:
                bracket_stack.append(_CLOSING_BRACKETS[token])
                expected = "first key" if token == "{" else "first value"
                continue
        else:
            raise ValueError(f"expected a {expected} at {pos}")
        expected = "comma"
        if len(bracket_stack) == 1:
            children.append((key, text[start:end]))
    if bracket_stack or expected != "comma":
        raise ValueError("the text ends early")
    return children


def _tokenize(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (token, start, end) for each delimiter, string (``"``) or other value (``v``).

    The standard decoder consumes nested values whole until one exceeds the recursion limit.
    """
    decode = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_constant
    ).raw_decode
    pos, delimiters = 0, ",:]}"
    while pos < len(text):
        token, end = text[pos], pos + 1
        if token not in delimiters and (pos or token not in _CLOSING_BRACKETS):
            try:
                token, end = token if token == '"' else "v", decode(text, pos)[1]
            except RecursionError:
                delimiters += "[{"
        yield token, pos, end
        pos = _WHITESPACE_PATTERN.match(text, end).end()


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")
