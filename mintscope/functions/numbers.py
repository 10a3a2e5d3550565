"""Exact arithmetic on raw token amounts and on token ids.

Raw amounts are ``decimal(38,0)``; token ids are decimal text up to 78 digits,
which no Spark number holds, so ids are split and ordered as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_TYPE = "decimal(38,0)"


def scaled_amount(raw: Column, decimals: Column) -> Column:
    """Raw integer units divided by ``10^decimals``, as a double.

    The cast comes first: decimal division keeps only six fractional places,
    which would turn one wei into zero.
    """
    return raw.cast("double") / F.pow(F.lit(10.0), decimals.cast("double"))


def exact_quotient(amount: Column, n: Column) -> Column:
    """``amount`` divided by the count ``n``, truncated toward zero, exactly.

    ``(a - a % n) / n`` is an exact decimal division; integer ``div`` would
    return a 64-bit long and wrap on large wei amounts.
    """
    a = amount.cast(RAW_TYPE)
    d = n.cast("decimal(20,0)")
    return ((a - a % d) / d).cast(RAW_TYPE)


def _digits(token_id: Column) -> Column:
    """Token id without leading zeros ('0' stays '0')."""
    return F.regexp_replace(token_id, r"^0+(?=[0-9])", "")


def digits_sort_key(token_id: Column) -> Column:
    """A struct that orders decimal-digit ids as numbers: shorter first, then
    text, then the id as given (which only differs in leading zeros)."""
    d = _digits(token_id)
    return F.struct(F.length(d).alias("len"), d.alias("digits"), token_id.alias("id"))


def registry_project(token_id: Column, digits: int = 6) -> Column:
    """``id div 10^digits`` for an id made of a project number and an
    edition number; NULL if the id is not digits or the project does not fit
    a long."""
    d = _digits(token_id)
    head = F.when(F.length(d) > digits, d.substr(F.lit(1), F.length(d) - digits)).otherwise(F.lit("0"))
    return F.when(d.rlike(r"^[0-9]+\z"), head.try_cast("bigint"))


def registry_edition(token_id: Column, digits: int = 6) -> Column:
    """``id mod 10^digits``: the edition number inside a registry project."""
    d = _digits(token_id)
    return F.when(d.rlike(r"^[0-9]+\z"), F.substring(d, -digits, digits).cast("bigint"))
