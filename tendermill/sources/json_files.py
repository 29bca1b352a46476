"""Explode delivered JSON array files into one row per element.

Files are parsed in Python because Spark's JSON functions reformat numbers, reject duplicate field
names and ignore text after the first value. All type casting happens in Spark, in ``operators.records``.
"""

import json
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, MapType

from tendermill.operators.shaping import conform_to_schema
from tendermill.schemas import INT, LONG, STRING, TIMESTAMP, struct
from tendermill.sources.documents import read_documents, register_pickle_by_value
from tendermill.sources.tables import spread

register_pickle_by_value(__name__)

# Numbers are decoded to bytes, which preserves their original formatting and distinguishes them from strings.
_JSON_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    bytes: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}

_FILE_SCHEMA = struct(file_id=LONG, dataset=STRING, written_at=TIMESTAMP)
_ENTRY_SCHEMA = struct(text=STRING, fields=MapType(STRING, STRING))
_VALUE_SCHEMA = struct(kind=STRING, text=STRING, entries=ArrayType(_ENTRY_SCHEMA))
_ELEMENT_SCHEMA = struct(
    _FILE_SCHEMA,
    file_state=STRING,
    record_no=INT,
    kind=STRING,
    text=STRING,
    fields=MapType(STRING, _VALUE_SCHEMA),
)

# Python's parser is recursive, so JSON nested beyond the recursion limit is parsed this many levels at a time.
_MAX_PARSE_DEPTH = 100
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json(text: str) -> object:
    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_constant,
    )


def _quote_deep_values(body: str) -> str:
    """Validate each value nested deeper than ``_MAX_PARSE_DEPTH`` and replace it with a list of its source text."""
    depth, offset, stack = 0, 0, [(0, [])]
    for token in _STRING_OR_BRACKET.finditer(body):
        is_opening = token[0] in "[{"
        is_closing = token[0] in "]}"
        depth -= is_closing
        if is_opening and depth > 0 and depth % _MAX_PARSE_DEPTH == 0:
            stack[-1][1].append(body[offset : token.start()])
            stack.append((offset := token.start(), []))
        elif is_closing and depth > 0 and depth % _MAX_PARSE_DEPTH == 0:
            start, parts = stack.pop()
            _parse_json("".join(parts) + body[offset : token.end()])
            offset = token.end()
            stack[-1][1].append(
                "[]" if len(stack) > 1 else json.dumps([body[start:offset]])
            )
        depth += is_opening
    if depth:
        raise ValueError("brackets do not pair up")
    return "".join(stack[0][1]) + body[offset:]


def _to_json(value: object) -> str:
    """Serialize a value back to JSON, preserving the original formatting of numbers."""
    if isinstance(value, str):
        return json.encoder.encode_basestring_ascii(value)
    if isinstance(value, list):
        return f"[{', '.join([_to_json(item) for item in value])}]"
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                [f"{_to_json(name)}: {_to_json(item)}" for name, item in value.items()]
            )
            + "}"
        )
    return value.decode() if isinstance(value, bytes) else json.dumps(value)


def _to_text(value: object) -> str | bytes | None:
    if isinstance(value, str):
        # JSON escapes can produce a lone surrogate, which UTF-8 cannot encode.
        return value.encode("utf-8", "replace")
    if isinstance(value, (list, dict)):
        return _to_json(value)
    return str(value) if isinstance(value, bool) else value


def _fields(value: object, encode: Callable[[object], object]) -> list[tuple] | None:
    return (
        [(_to_text(name), encode(item)) for name, item in value.items()]
        if isinstance(value, dict)
        else None
    )


def _encode_field(value: object) -> tuple:
    entries = (
        [(_to_text(item), _fields(item, _to_text)) for item in value]
        if isinstance(value, list)
        else None
    )
    return _JSON_TYPE_NAMES[type(value)], _to_text(value), entries


def _extract_elements(value: object) -> tuple[str, list[tuple]]:
    if not isinstance(value, list):
        return "not_array", []
    return "ok", [
        (
            _JSON_TYPE_NAMES[type(item)],
            None if isinstance(item, dict) else _to_text(item),
            _fields(item, _encode_field),
        )
        for item in value
    ]


def _split(body: str | None) -> tuple[str, list[tuple]]:
    """Return a file's state, which depends only on its syntax, and its elements."""
    if body is None:
        return "missing", []
    try:
        try:
            return _extract_elements(_parse_json(body))
        except RecursionError:
            return _extract_elements(_parse_json(_quote_deep_values(body)))
    except ValueError:
        return "malformed", []


def outline(body: str) -> tuple[str, int]:
    """Return a file's state and its number of top-level elements or members."""
    try:
        try:
            value = _parse_json(body)
        except RecursionError:
            value = _parse_json(_quote_deep_values(body))
    except ValueError:
        return "malformed", 0
    return "ok" if isinstance(value, list) else "not_array", (
        len(value) if isinstance(value, (list, dict)) else 0
    )


def _read_files(files: Iterator[tuple]) -> Iterator[tuple]:
    for *metadata, records_before, body in files:
        state, elements = _split(body)
        if not elements:
            yield *metadata, state, None, None, None, None
        for record_no, element in enumerate(elements, (records_before or 0) + 1):
            yield *metadata, state, record_no, *element


def json_elements(files: DataFrame) -> DataFrame:
    """Return one row per array element of the JSON files, or one row with a null ``record_no`` for a file with none.

    ``file_state`` is ok, missing, malformed or not_array. An object element has its top-level ``fields``, each with a
    JSON ``kind`` and ``text``; array fields also have ``entries`` with their own text and fields. Other elements have
    only a ``kind`` and ``text``. For the parts of a split file, record numbers are offset by ``records_before``.
    """
    bodies = conform_to_schema(
        files.where("file_format = 'json'"),
        struct(_FILE_SCHEMA, records_before=INT, body=STRING),
    )
    return read_documents(spread(bodies), _read_files, _ELEMENT_SCHEMA)
