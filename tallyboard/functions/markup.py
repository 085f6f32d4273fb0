"""Render document templates from column values."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.columns import ColumnLike, as_column

# HTML special characters and their entities. "&" must come first to avoid double escaping.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# Matches a template placeholder of the form <%=Name%>.
PLACEHOLDER_PATTERN = re.compile(r"<%=(.*?)%>", re.DOTALL)


def escape_html(text: ColumnLike) -> Column:
    """Escape a string for use as HTML element content."""
    result = as_column(text)
    for character, entity in ENTITIES.items():
        result = F.replace(result, F.lit(character), F.lit(entity))
    return result


def fill_template(template: str | None, values: Mapping[str, ColumnLike]) -> Column:
    """Replace each placeholder with the row's value, or return null if ``template`` is None.

    Unknown and null placeholders render as empty strings, and unclosed ones remain literal text.
    The result is a single concatenation, so substituted values are never expanded recursively.
    """
    if template is None:
        return F.lit(None).cast("string")
    prefix, *tokens = PLACEHOLDER_PATTERN.split(template)
    parts = [F.lit(prefix)]
    for placeholder, text_after in zip(tokens[::2], tokens[1::2], strict=True):
        if placeholder in values:
            parts.append(as_column(values[placeholder]).cast("string"))
        parts.append(F.lit(text_after))
    return F.concat_ws("", *parts)
