"""Phone-number expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_non_empty(primary: str | Column, fallback: str | Column) -> Column:
    """``primary`` unless it is NULL or the empty string, else ``fallback``.

    Only the empty string counts as empty: a single space is a value.
    """
    p = _col(primary)
    return F.when(p.isNull() | (p == F.lit("")), _col(fallback)).otherwise(p)


def orig_number(cn: str | Column = "cn", cpn: str | Column = "cpn") -> Column:
    """Originating number: the charge number, else the calling party number."""
    return first_non_empty(cn, cpn)


def term_number(r_lrn: str | Column = "r_lrn", dn: str | Column = "dn") -> Column:
    """Terminating number: the ported line's routing number, else the dialed number."""
    return first_non_empty(r_lrn, dn)


def npanxx(number: str | Column = "term_number", as_coded: bool = False) -> Column:
    """Six-character area code and exchange of a domestic number, else ``'0'``.

    Intended form: characters 2-7 of an 11-character number that starts with
    ``1``, characters 1-6 of a 10-character number that does not.  With
    ``as_coded`` the switch job's original comparison is reproduced: any
    10-character number gives its first six characters and 11-character
    numbers never match.  Lengths count characters; digits are not checked.
    """
    n = _col(number)
    length = F.length(n)
    if as_coded:
        return F.when(length == 10, F.substring(n, 1, 6)).otherwise(F.lit("0"))
    starts_1 = F.substring(n, 1, 1) == F.lit("1")
    return (F.when((length == 11) & starts_1, F.substring(n, 2, 6))
            .when((length == 10) & ~starts_1, F.substring(n, 1, 6))
            .otherwise(F.lit("0")))


def area_of_number(number: str | Column = "term_number") -> Column:
    """First three characters, after dropping the leading ``1`` of an 11-character number."""
    n = _col(number)
    return F.when((F.length(n) == 11) & (F.substring(n, 1, 1) == F.lit("1")),
                  F.substring(n, 2, 3)).otherwise(F.substring(n, 1, 3))
