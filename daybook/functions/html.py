"""HTML rendering helpers. Tables are rendered row by row, so they need not fit in one value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters to escape in HTML text. The ampersand must come first to avoid double escaping.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

ROW_START = "<tr><td>"
TABLE_END = "</tbody>\n</table>"


def escape(text: Column) -> Column:
    """Escape text for use between HTML tags."""
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def table_start(headers: Sequence[str]) -> str:
    """Render a table's opening tags and header row."""
    cells = "".join(f"<th>{header}</th>" for header in headers)
    return f"<table>\n<thead><tr>{cells}</tr></thead>\n<tbody>"


def table_row(df: DataFrame, columns: Sequence[str]) -> Column:
    """Render `columns` as a table row, with escaped text, blank nulls and fixed-point decimals."""

    def render_cell(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        # Unlike a plain cast, try_cast never formats a decimal in scientific notation.
        text = escape(F.col(name)) if is_string else F.col(name).try_cast("string")
        return F.coalesce(text, F.lit(""))

    cells = F.concat_ws("</td><td>", *map(render_cell, columns))
    return F.concat(F.lit(ROW_START), cells, F.lit("</td></tr>"))


def count_markup(html: Column, markup: str) -> Column:
    """Count occurrences of the ASCII string `markup`. Escaped text never matches."""
    removed_bytes = F.octet_length(html) - F.octet_length(
        F.replace(html, F.lit(markup))
    )
    return (removed_bytes / len(markup)).cast("bigint")
