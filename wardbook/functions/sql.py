"""Helpers for aliasing SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, e.g. ``agg(*named(stays="count(*)"))``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
