"""Serialize rows as XML strings.

Spark's ``to_xml`` leaves ``>`` unescaped and adds line breaks, so the XML is built by concatenation instead.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tradelens.functions.columns import quoted
from tradelens.functions.text import concat_non_null

# Characters to escape in element text. The ampersand must come first to avoid double escaping.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape_text(text: Column) -> Column:
    """Escape text for use as XML element content."""
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def element(name: str, content: Column) -> Column:
    """Build ``<name>content</name>``, removing spaces from the name. Return null if the content is null."""
    tag = name.replace(" ", "")
    if not re.fullmatch(r"[^\W\d][\w.-]*", tag):
        raise ValueError(f"{name!r} cannot name an XML element")
    return F.concat(F.lit(f"<{tag}>"), content, F.lit(f"</{tag}>"))


def _serialize_content(column: StructField) -> Column:
    value = F.col(quoted(column.name)).cast("string")
    return value if isinstance(column.dataType, NumericType) else escape_text(value)


def row(columns: Iterable[StructField]) -> Column:
    """Build a ``<row>`` element with one child element per non-null column."""
    return element(
        "row",
        concat_non_null(
            *[element(column.name, _serialize_content(column)) for column in columns]
        ),
    )
