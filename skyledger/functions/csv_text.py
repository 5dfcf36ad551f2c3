"""Parse CSV stored in a string column and validate feed responses that should contain CSV."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a cell and its leading comma. An unclosed quote, as in a truncated line, extends to the end of the line.
# Possessive quantifiers avoid a backtracking stack on long cells.
CELL_PATTERN = r',((?:"(?:[^"]++|"")*+)?+[^,]*+)'
QUOTING_PATTERN = r'\A"|"("?)'

HTML_PATTERN = r"(?i)<(?:html|!doctype)"
TRIM_CHARS = " \t\r\n"
COMMENT_PREFIX = "#"
MIN_HTTP_ERROR_STATUS = 400

# Matches the starts of two non-comment lines. The search stops there, which avoids splitting the whole body.
TWO_LINES_PATTERN = rf"(?s)(?:\A|\n)(?!{COMMENT_PREFIX}).*?\n(?!{COMMENT_PREFIX})"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_cells(line: Column) -> Column:
    """Split a CSV line with RFC 4180 quoting into a variable-length array of cells."""

    def unquote(cell: Column) -> Column:
        return F.when(
            cell.startswith('"'), F.regexp_replace(cell, QUOTING_PATTERN, "$1")
        ).otherwise(cell)

    quoted_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN))
    return F.when(line.contains('"'), F.transform(quoted_cells, unquote)).otherwise(
        F.split(line, ",")
    )


def payload_lines(body: Column) -> Column:
    """Trim a response body and return its non-comment lines."""
    return F.filter(
        split_lines(_trim_body(body)), lambda line: ~line.startswith(COMMENT_PREFIX)
    )


def classify_transport_failure(status: Column) -> Column:
    """Return ``no_answer`` or ``bad_status`` for a failed HTTP request, otherwise null."""
    return F.when(status.isNull(), "no_answer").when(
        status >= MIN_HTTP_ERROR_STATUS, "bad_status"
    )


def classify_payload_failure(status: Column, body: Column) -> Column:
    """Return the failure reason for a response, or null if it is CSV.

    The reason is a :func:`classify_transport_failure` result, ``html`` or ``no_data``.
    """
    return (
        classify_transport_failure(status)
        .when(body.contains("<") & body.rlike(HTML_PATTERN), "html")
        .when(~_trim_body(body).rlike(TWO_LINES_PATTERN), "no_data")
    )


def _trim_body(body: Column) -> Column:
    return F.btrim(F.coalesce(body, F.lit("")), F.lit(TRIM_CHARS))
