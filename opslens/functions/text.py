"""Column expressions for string manipulation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    left,
    length,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    replace,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from opslens.functions.basics import ColumnOrName, as_column, fill_null


def before(text: ColumnOrName, delimiter: str, occurrence: int = 1) -> Column:
    """Return the text before the n-th delimiter, or the whole string if there are fewer."""
    return substring_index(text, delimiter, occurrence)


def after_last(text: ColumnOrName, delimiter: str) -> Column:
    """Return the text after the last delimiter, or the whole string if there is none."""
    return substring_index(text, delimiter, -1)


def through_last(text: ColumnOrName, delimiter: str) -> Column:
    """Return the text up to and including the last delimiter; empty if there is none."""
    return left(text, length(text) - length(after_last(text, delimiter)))


def before_last(text: ColumnOrName, delimiter: str) -> Column:
    """Return the text before the last delimiter; empty if there is none."""
    return left(
        text, length(text) - length(after_last(text, delimiter)) - len(delimiter)
    )


def last_quoted(text: ColumnOrName) -> Column:
    """Return the text between the last two double quotes."""
    return before(substring_index(text, '"', -2), '"')


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case the ASCII letters only, as host names and URL schemes require."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def truncate_to_bytes(text: ColumnOrName, max_bytes: int) -> Column:
    """Truncate to ``max_bytes`` UTF-8 bytes, replacing a partial character with one U+FFFD."""
    text = as_column(text)
    prefix = substring(text.cast("binary"), 1, max_bytes).cast("string")
    return when(octet_length(text) > max_bytes, make_valid_utf8(prefix)).otherwise(text)


def parse_long_or_zero(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint; return 0 for other input or on overflow."""
    text = as_column(text)
    return fill_null(when(text.rlike(r"^\d+\z"), text.try_cast("bigint")), 0)


def md5_prefix_to_long(text: ColumnOrName, hex_digits: int) -> Column:
    """Convert an MD5 hex prefix to a bigint: a pseudo-random value other tools can reproduce."""
    return conv(substring(md5(text), 1, hex_digits), 16, 10).cast("bigint")


def to_csv_line(fields: ColumnOrName) -> Column:
    """Format a string array as one RFC 4180 record. Nulls are written as empty fields."""

    def needs_quotes(text: Column) -> Column:
        return text.rlike(r'[",\r\n]')

    def quote(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(needs_quotes(field), quoted).otherwise(field)

    # Higher-order functions are interpreted, so skip the transform when no field needs quoting.
    quoted_fields = when(needs_quotes(array_join(fields, "")), transform(fields, quote))
    line = array_join(coalesce(quoted_fields, fields), ",", "")
    return when(as_column(fields) == lit([""]), '""').otherwise(line)
