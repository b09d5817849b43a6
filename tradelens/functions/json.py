"""Parse schemaless JSON while preserving types, member order and number formatting.

Supplier documents have no fixed schema: a member may be a string in one record and a number or an array in
the next. Spark's parsers are lossy on such data. ``get_json_object`` and ``from_json`` cannot distinguish the
string ``"7"`` from the number ``7``, variants reorder members, and all of them normalise ``1.50`` to ``1.5``
and accept trailing content after the closing bracket.

To avoid this, :func:`parse` first marks the scalars: the string ``"abc"`` becomes ``":abc"`` and the number
``1.50`` becomes ``"1.50:"``. ``from_json`` preserves both, and the first character of each parsed value
identifies its type. This module calls such a value a *node*. JSON null is represented by a null node.

:func:`json_value` and :func:`json_query` parse and extract in one call. For several lookups in one document,
use the accessors. They reference their argument more than once, so select the node into a column first.
"""

import re
from collections.abc import Callable
from enum import IntEnum
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.columns import ColumnOrName, as_column, evaluate_once


class JsonType(IntEnum):
    """JSON type codes used in job output."""

    NULL = 0
    STRING = 1
    NUMBER = 2
    BOOLEAN = 3
    ARRAY = 4
    OBJECT = 5


_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SCALAR = rf'(?s)"({_STRING_BODY})"?|({_NUMBER})(?!\s*:)'
_MARKED_SCALAR = rf'("):({_STRING_BODY}")|"([^":]++):"'
_SURROGATE_PAIR_OR_OTHER = r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]++"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PATH_STEP = r'\.(\w+)|\."([^"]+)"|\[(\d+)\]'


def _parse_single_value(
    text: ColumnOrName, data_type: str, sentinel: str, func: Callable[[Column], Column]
) -> Column:
    """Parse the text as ``data_type`` and apply ``func``. Return null unless it is exactly one JSON value.

    The text is wrapped in an array, followed by an unmarked sentinel. Every string and number in the input is
    marked, so the second element equals the sentinel only if there is no trailing content. An unterminated
    string consumes the appended newline, which makes it invalid.
    """
    marked = F.regexp_replace(
        F.concat(as_column(text), F.lit("\n")), _SCALAR, '"$2:$1"'
    )
    pair = F.from_json(
        F.concat(F.lit("["), marked, F.lit(f",{sentinel}]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    expected = F.from_json(F.lit(f"[{sentinel}]"), f"array<{data_type}>")[0].cast(
        "string"
    )
    return evaluate_once(
        pair,
        lambda values: F.when(
            F.get(values, 1).cast("string") == expected, func(values[0])
        ),
    )


def parse(text: ColumnOrName) -> Column:
    """Parse JSON text and return its root node, or null if the text is null or invalid."""
    return _parse_single_value(text, "string", "0", lambda node: node)


def parse_object(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map. Equivalent to ``members(parse(text))``, but saves one parsing pass."""
    return _parse_single_value(
        text, "map<string,string>", '{"":0}', lambda object_members: object_members
    )


def is_valid(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON value. Return false for null."""
    return _parse_single_value(
        text, "string", "0", lambda node: F.lit(True)
    ).isNotNull()


def get_node_type(node: Column) -> Column:
    """Return the node's :class:`JsonType` code."""
    return (
        F.when(node.isNull(), JsonType.NULL.value)
        .when(node.startswith(":"), JsonType.STRING.value)
        .when(node.startswith("["), JsonType.ARRAY.value)
        .when(node.startswith("{"), JsonType.OBJECT.value)
        .when(node.endswith(":"), JsonType.NUMBER.value)
        .otherwise(JsonType.BOOLEAN.value)
    )


def members(node: Column) -> Column:
    """Return an object as a map of key nodes to value nodes in document order, or null for other types."""
    return F.when(node.startswith("{"), F.from_json(node, "map<string,string>"))


def member(object_members: Column, name: str) -> Column:
    """Look up a node by its exact member name in a map returned by :func:`members`."""
    return F.try_element_at(object_members, F.lit(f":{name}"))


def elements(node: Column) -> Column:
    """Return an array's element nodes, or null for other types."""
    return F.when(node.startswith("["), F.from_json(node, "array<string>"))


def string(node: Column) -> Column:
    """Return a string node's unescaped value, or null for other types."""
    return F.when(node.startswith(":"), F.substr(node, F.lit(2)))


def scalar(node: Column) -> Column:
    """Return an unescaped string or the original text of a number or boolean, or null for other types."""
    return (
        F.when(node.startswith(":"), F.substr(node, F.lit(2)))
        .when(node.endswith(":"), F.substring_index(node, ":", 1))
        .when(node.isin("true", "false"), node)
    )


def _unescape_surrogates(text: Column) -> Column:
    """Decode the ``\\u`` surrogate pairs that Spark writes for emoji, which JSON does not require escaping."""

    def decode_segment(segment: Column) -> Column:
        quoted = F.concat(F.lit('"'), segment, F.lit('"'))
        return F.when(
            segment.startswith("\\uD"), F.get_json_object(quoted, "$")
        ).otherwise(segment)

    segments = F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR_OR_OTHER), 0)
    return F.when(
        text.contains("\\uD"), F.array_join(F.transform(segments, decode_segment), "")
    ).otherwise(text)


def container(node: Column) -> Column:
    """Return an array or object as compact JSON without unnecessary escapes, or null for other types."""
    unmarked = F.regexp_replace(_unescape_surrogates(node), _MARKED_SCALAR, "$1$2$3")
    return F.when(node.startswith("[") | node.startswith("{"), unmarked)


def as_text(node: Column) -> Column:
    """Return a scalar's value or a container's JSON text, or null for a null node."""
    return F.coalesce(scalar(node), container(node))


def _parse_path(path: str) -> list[str | int]:
    if not re.fullmatch(rf"\$(?:{_PATH_STEP})*", path):
        raise ValueError(f'{path!r} is not a JSON path such as $.name[0]."other name"')
    return [
        int(index) if index else unquoted or quoted
        for unquoted, quoted, index in re.findall(_PATH_STEP, path)
    ]


def _get_child(step: str | int, node: Column) -> Column:
    return (
        member(members(node), step)
        if isinstance(step, str)
        else F.get(elements(node), step)
    )


def _extract_at_path(
    text: ColumnOrName, path: str, accessor: Callable[[Column], Column]
) -> Column:
    steps = _parse_path(path)
    starts_at_member = steps and isinstance(steps[0], str)
    node = member(parse_object(text), steps.pop(0)) if starts_at_member else parse(text)
    for step in steps:
        node = evaluate_once(node, partial(_get_child, step))
    return evaluate_once(node, accessor)


def json_value(text: ColumnOrName, path: str) -> Column:
    """Extract the scalar at a path as text. Return null for invalid JSON or a missing, null or non-scalar value."""
    return _extract_at_path(text, path, scalar)


def json_query(text: ColumnOrName, path: str) -> Column:
    """Extract the array or object at a path as JSON text. Return null for anything else."""
    return _extract_at_path(text, path, container)


def json_elements(text: ColumnOrName, path: str) -> Column:
    """Extract the element nodes of the array at a path. Return null if there is no such array."""
    return _extract_at_path(text, path, elements)
