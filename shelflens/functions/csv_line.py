"""Parse individual lines of a CSV delivery into fields.

``from_csv`` does not expose a line's field count, which the delivery checks need. The dialect:

* Fields are comma-delimited and not trimmed. An empty field, quoted or not, is null.
* A field that starts with a quote extends to the closing quote or end of line, and the enclosing quotes are
  stripped. Inside it, a backslash escapes a quote.
* A field with an unescaped inner quote is kept verbatim and ends at the next comma.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions import as_column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_AFTER_COMMA = r',((?:"(?:[^"]*+(?<=\\)")*+[^"]*+)?+[^,]*+)'
_ESCAPED_QUOTE = '\\"'


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces, and so is not a record."""
    return F.trim(line) == ""


def _split_quoted_line(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )


def _unquote(field: Column) -> Column:
    body = F.substr(field, F.lit(2))
    quote_pos = F.instr(F.replace(body, F.lit(_ESCAPED_QUOTE), F.lit("__")), '"')
    content = F.when(
        quote_pos == F.length(body), F.left(body, F.length(body) - 1)
    ).when(quote_pos == 0, body)
    return F.coalesce(
        F.when(
            field.startswith('"'), F.replace(content, F.lit(_ESCAPED_QUOTE), F.lit('"'))
        ),
        field,
    )


def raw_fields(line: Column | str) -> Column:
    """Split a line into an array of raw fields, preserving quotes."""
    line = as_column(line)
    return F.when(line.contains('"'), _split_quoted_line(line)).otherwise(
        F.split(line, ",")
    )


def unquoted_fields(line: Column | str) -> Column:
    """Split a line into an array of unquoted fields, keeping empty fields as empty strings."""
    line = as_column(line)
    return F.when(
        line.contains('"'), F.transform(_split_quoted_line(line), _unquote)
    ).otherwise(F.split(line, ","))


def field_values(line: Column | str) -> Column:
    """Split a line into an array of unquoted fields, converting empty fields to null."""
    return F.transform(unquoted_fields(line), lambda text: F.when(text != "", text))


def with_fields(lines: DataFrame, line: Column | str) -> DataFrame:
    """Add a ``fields`` column containing each line's :func:`unquoted_fields`.

    The explode blocks predicate pushdown. Without it, Spark would push filters below the projection and
    re-split the line for every field they reference.
    """
    return lines.withColumn("fields", unquoted_fields(line)).withColumn(
        "fields", F.explode(F.array("fields"))
    )


def value_at(position: int) -> str:
    """Return SQL for the value at a zero-based position in ``fields``; null for an empty or missing field."""
    return f"nullif(get(fields, {position}), '')"
