"""Expressions on IPv4 addresses and DNS names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from opslens.functions.basics import ColumnOrName, as_column
from opslens.functions.text import after_last, ascii_lower

ADDRESS_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def ipv4_to_long(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to a long, returning null for any other input."""
    numeric_address = aggregate(
        split(address, r"\."),
        lit(0).cast("bigint"),
        lambda acc, octet: acc * 256 + octet.cast("bigint"),
    )
    return when(as_column(address).rlike(rf"^{_ADDRESS}\z"), numeric_address)


def prefix_length(cidr: ColumnOrName) -> Column:
    """Return the prefix length of an IPv4 CIDR block, or null for any other input."""
    is_valid_cidr = as_column(cidr).rlike(rf"^{_ADDRESS}/0*(?:3[0-2]|[12]?\d)\z")
    return when(is_valid_cidr, after_last(cidr, "/").cast("int"))


def network_prefix(address: ColumnOrName, bits: ColumnOrName) -> Column:
    """Return the leading ``bits`` bits of a numeric IPv4 address."""
    return call_function(
        "shiftright", as_column(address), ADDRESS_BITS - as_column(bits)
    )


def dns_name(name: ColumnOrName) -> Column:
    """Normalize a DNS name for comparison: lowercase ASCII letters and strip the trailing dot."""
    return regexp_replace(ascii_lower(name), r"\.\z", "")


def domain_suffixes(name: ColumnOrName) -> Column:
    """Return all suffixes of a domain name: ``a.b.c`` yields ``c``, ``b.c``, ``a.b.c``."""
    name = as_column(name)
    label_counts = sequence(lit(1), size(split(name, r"\.")))
    return transform(
        label_counts,
        lambda count: call_function("substring_index", name, lit("."), -count),
    )
