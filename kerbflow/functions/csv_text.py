"""CSV encoding and parsing expressions, for records too wide for one column per cell."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)


def cell(text: Column) -> Column:
    """Encode a string as a CSV cell, quoting it if needed. Null becomes an unquoted empty cell."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(coalesce(text, lit("")))


def value(text: Column) -> Column:
    """Decode a CSV cell. This is the inverse of `cell`."""
    unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    return when(text.startswith('"'), unquoted).when(text != "", text)


def records(content: Column | str) -> Column:
    """Split the content of a CSV file into records, including the header."""
    return regexp_extract_all(content, lit(r'(?:"[^"]*+"|[^"\n]++)++'), 0)


def cells(record: Column | str) -> Column:
    """Split a CSV record into cells without unquoting them."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(r'((?:"[^"]*+"|[^",]++)*+),')
    )
