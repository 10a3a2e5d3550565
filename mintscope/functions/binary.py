"""Binary addresses and hashes: display text and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The all-zero 20-byte address, which contract calls use to mean "none".
ZERO_ADDRESS = bytes(20)


def bytes_text(col: Column) -> Column:
    r"""Binary value as the text ``\x`` + lowercase hex, the way a bytea column
    prints when cast to text."""
    return F.concat(F.lit("\\x"), F.lower(F.hex(col)))


def hex_to_binary(col: Column) -> Column:
    """Hex text with or without a ``0x`` prefix, any case, as bytes. Text that
    is not hex gives NULL."""
    return F.unhex(F.regexp_replace(col, r"^0[xX]", ""))


def short_address(col: Column, head: int = 3, gap: str = "..") -> Column:
    """``0x`` + the first ``head`` hex digits + ``gap`` + the last three.

    A NULL address keeps only the fixed parts (``0x..``), since the pieces are
    joined skipping NULLs.
    """
    h = F.lower(F.hex(col))
    return F.concat_ws("", F.lit("0x"), F.substring(h, 1, head), F.lit(gap),
                       F.substring(h, -3, 3))
