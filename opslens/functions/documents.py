"""Strict parsing of JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, lit, when, xxhash64

from opslens.functions.basics import ColumnOrName, as_column, fill_null

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: ColumnOrName) -> Column:
    """Return true if the string is exactly one complete JSON object.

    ``from_json`` alone is too lenient: it returns partial results for truncated input and ignores
    trailing content. The body is therefore parsed as the first element of a two-element array,
    followed by a sentinel derived from its hash. The sentinel is parsed as the second element
    only if the body is a single complete value.
    """
    body = as_column(body)
    sentinel = xxhash64(body).cast("string")
    wrapped_json = concat(lit("["), body, lit(', {"seal": "'), sentinel, lit('"}]'))
    sentinels = from_json(wrapped_json, "array<struct<seal: string>>", _STANDARD_JSON)[
        "seal"
    ]
    return body.rlike(r"^\s*\{") & fill_null(
        F.slice(sentinels, 2, 2) == array(sentinel), False
    )


def parse_json_object(body: ColumnOrName, schema: str) -> Column:
    """Parse a complete JSON object with the given schema, returning null for any other input."""
    return when(is_json_object(body), from_json(body, schema, _STANDARD_JSON))
