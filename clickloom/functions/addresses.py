"""Client address expressions: strict IPv4 parsing, private ranges, placeholder country."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries picked by the first octet modulo 5 in the placeholder geolocation.
OCTET_COUNTRIES = ("US", "GB", "IN", "DE", "CA")
UNKNOWN_COUNTRY = "Unknown"

_DOTTED_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"
_SIGNED_INT = r"^\s*([+-]?)[0-9]*([0-9])\s*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_number(address: str | Column = "ip_address") -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for exactly four decimal parts each 0..255, else null."""
    addr = _col(address)
    parts = F.split(addr, r"\.", -1)
    octets = [F.try_element_at(parts, F.lit(i + 1)).try_cast("int") for i in range(4)]
    in_range = octets[0].between(0, 255)
    for o in octets[1:]:
        in_range = in_range & o.between(0, 255)
    number = (
        octets[0].cast("bigint") * 16777216
        + octets[1].cast("bigint") * 65536
        + octets[2].cast("bigint") * 256
        + octets[3].cast("bigint")
    )
    return F.when(addr.rlike(_DOTTED_QUAD) & in_range, number)


# Private IPv4 blocks (10/8, 172.16/12, 192.168/16) and the loopback block (127/8) as (network, prefix length).
PRIVATE_BLOCKS = ((10 << 24, 8), ((172 << 24) | (16 << 16), 12), ((192 << 24) | (168 << 16), 16))
LOOPBACK_BLOCK = (127 << 24, 8)


def _in_block(number: Column, block: tuple[int, int]) -> Column:
    network, prefix_len = block
    return F.shiftright(number, 32 - prefix_len) == F.lit(network >> (32 - prefix_len))


def private_from_number(number: str | Column) -> Column:
    """Private-range flag of an IPv4 number column (null stays null)."""
    n = _col(number)
    hit = _in_block(n, PRIVATE_BLOCKS[0])
    for block in PRIVATE_BLOCKS[1:]:
        hit = hit | _in_block(n, block)
    return hit


def loopback_from_number(number: str | Column) -> Column:
    """Loopback flag of an IPv4 number column (null stays null)."""
    return _in_block(_col(number), LOOPBACK_BLOCK)


def is_private_ip(address: str | Column = "ip_address") -> Column:
    """10/8, 172.16/12 or 192.168/16 for a valid IPv4 address; null when not valid.

    For both flags over large tables, compute ``ipv4_number`` once as a column and
    use ``private_from_number`` / ``loopback_from_number`` on it.
    """
    return private_from_number(ipv4_number(address))


def is_loopback_ip(address: str | Column = "ip_address") -> Column:
    """127/8 for a valid IPv4 address; null when not valid."""
    return loopback_from_number(ipv4_number(address))


def country_from_octet(address: str | Column = "ip_address") -> Column:
    """Placeholder geolocation from the first of exactly four dot-separated parts.

    The first part, blanks trimmed, must be a signed integer n; the country is
    OCTET_COUNTRIES[n mod 5] with floor modulo.  Only the sign and the last digit
    decide n mod 5, so integers of any length are handled exactly.  Anything else
    gives Unknown.
    """
    addr = _col(address)
    parts = F.split(addr, r"\.", -1)
    first = F.try_element_at(parts, F.lit(1))
    ok = (F.size(parts) == 4) & first.rlike(_SIGNED_INT)
    sign = F.regexp_extract(first, _SIGNED_INT, 1)
    last_digit = F.regexp_extract(first, _SIGNED_INT, 2).cast("int")
    residue = F.when(sign == "-", F.pmod(-last_digit, F.lit(5))).otherwise(F.pmod(last_digit, F.lit(5)))
    lookup = F.element_at(F.array(*[F.lit(c) for c in OCTET_COUNTRIES]), residue + 1)
    return F.when(addr.isNotNull() & ok, lookup).otherwise(F.lit(UNKNOWN_COUNTRY))
