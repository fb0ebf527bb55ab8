"""Lookup-code expressions: ids to names without a join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import ROLE_NAMES, STATUS_NAMES, TYPE_NAMES


def _name_of(code: Column, names: dict[int, str]) -> Column:
    expr = None
    for key, name in names.items():
        expr = F.when(code == key, F.lit(name)) if expr is None else expr.when(code == key, F.lit(name))
    return expr


def type_name(code: str | Column = "type_id") -> Column:
    """'BUY' for 1, 'SELL' for 2, else null."""
    return _name_of(F.col(code) if isinstance(code, str) else code, TYPE_NAMES)


def status_name(code: str | Column = "status_id") -> Column:
    return _name_of(F.col(code) if isinstance(code, str) else code, STATUS_NAMES)


def role_name(code: str | Column = "role_id") -> Column:
    return _name_of(F.col(code) if isinstance(code, str) else code, ROLE_NAMES)


def valid_type(code: str = "type_id") -> Column:
    return F.col(code).isin(list(TYPE_NAMES))


def valid_status(code: str = "status_id") -> Column:
    return F.col(code).isin(list(STATUS_NAMES))


def valid_role(code: str = "role_id") -> Column:
    return F.col(code).isin(list(ROLE_NAMES))
