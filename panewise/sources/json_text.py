"""Parsing of bytes as exactly one standard JSON object of any size or nesting depth."""

import json
import re
from collections.abc import Iterator
from typing import Any

_MAX_INTEGER_LENGTH = len(str(-(2**63)))
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


class JsonObjectParser:
    """Python's JSON decoder without NaN and Infinity, or limits on depth and integer length."""

    def __init__(self):
        self._decoder = json.JSONDecoder(
            parse_int=_parse_integer, parse_constant=_reject_constant
        )

    def read(self, data: bytes) -> dict:
        """Parse a single JSON object.

        Raises ``UnicodeDecodeError`` for invalid UTF-8 and ``ValueError`` for other invalid input.
        """
        text = data.decode()
        try:
            value = self._decoder.decode(text)
        except RecursionError:
            value = self._read_with_stack(text)
        if type(value) is not dict:
            raise ValueError("Not an object")
        return value

    def _read_with_stack(self, text: str) -> Any:
        """Parse objects and arrays iteratively, using the decoder only for keys and scalars."""
        root: list = []
        stack, pos, after_value = [root], _WHITESPACE.match(text).end(), False

        def expect(token: str, pos: int) -> int:
            pos = _WHITESPACE.match(text, pos).end()
            if not text.startswith(token, pos):
                raise ValueError(f"Expected {token} at {pos}")
            return _WHITESPACE.match(text, pos + 1).end()

        while len(stack) > 1 or not root:
            container = stack[-1]
            if len(stack) > 1 and text.startswith(
                _CLOSING_BRACKETS[type(container)], pos
            ):
                pos, after_value = (
                    expect(_CLOSING_BRACKETS[type(stack.pop())], pos),
                    True,
                )
                continue
            pos = expect(",", pos) if after_value else pos
            if type(container) is dict:
                expect('"', pos)
                key, pos = self._decoder.raw_decode(text, pos)
                pos = expect(":", pos)
            if after_value := not text.startswith(("{", "["), pos):
                value, pos = self._decoder.raw_decode(text, pos)
            else:
                value, pos = {} if text[pos] == "{" else [], pos + 1
                stack.append(value)
            if type(container) is dict:
                container[key] = value
            else:
                container.append(value)
            pos = _WHITESPACE.match(text, pos).end()
        if pos < len(text):
            raise ValueError(f"Extra text at {pos}")
        return root[0]


def field_types(record: dict) -> Iterator[tuple[str, str]]:
    """Yield the path, such as ``$.device.tags[]``, and the type of every value in a record."""
    stack = [("$", record)]
    while stack:
        path, value = stack.pop()
        is_integer = type(value) is int and -(2**63) <= value < 2**63
        yield path, "integer" if is_integer else _TYPE_NAMES.get(type(value), "number")
        if type(value) is dict:
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif type(value) is list:
            stack += [(f"{path}[]", child) for child in value]


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes can produce, with U+FFFD."""
    return (
        text
        if text.isascii()
        else re.sub("[\ud800-\udfff]", "\N{REPLACEMENT CHARACTER}", text)
    )


def _parse_integer(digits: str) -> int | float:
    """Parse an integer, using float for long literals that are valid JSON but int() may reject."""
    return int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else float(digits)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")
