"""String expressions for HTML escaping, templating, normalization and composite keys."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    octet_length,
    replace,
    trim,
)

# Replace the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def html_escape(text: Column) -> Column:
    """Replace HTML special characters in ``text`` with entities."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Substitute each ``{name}`` placeholder in ``template``, rendering nulls as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(values[name].cast("string"))
    return concat_ws("", *parts)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase ``text``, preserving accents."""
    return lower(trim(text))


def composite_key(*columns: str) -> Column:
    """Build a null-safe, collision-free composite key from string columns.

    Each value is length-prefixed, so its contents cannot be mistaken for a delimiter.
    """
    parts = []
    for column in columns:
        parts += [coalesce(octet_length(column), lit(-1)).cast("string"), col(column)]
    return concat_ws(":", *parts)
