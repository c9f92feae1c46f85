"""Column expressions for the service's text conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def fold_address(value: str | Column) -> Column:
    """Compare form of an address or code: lower case, trailing blanks removed.

    The service's database compares text ignoring case and trailing blanks, so
    every join or grouping on addresses and catalogue codes goes through this.
    """
    return F.lower(F.rtrim(_col(value)))


def append_note(value: str | Column, suffix: str) -> Column:
    """Append to an audit note; a NULL note stays NULL, as string ``+`` does."""
    return F.concat(_col(value), F.lit(suffix))


def mail_domain(value: str | Column) -> Column:
    """Text after the last '@', trimmed and lower-cased; NULL without an '@'."""
    c = _col(value)
    return F.when(F.instr(c, "@") > 0,
                  F.lower(F.trim(F.substring_index(c, "@", -1))))
