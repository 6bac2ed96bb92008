"""Small numeric expressions that stay inside generated code."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, from_json, lit


def array_literal(value: list, data_type: str) -> Column:
    """A list of any length and nesting as one literal, where ``lit`` would make one per entry."""
    return from_json(lit(json.dumps(value)), data_type)


def total(terms: Iterable[Column]) -> Column:
    """The sum of several expressions within a row."""
    return reduce(operator.add, terms)


def widen_integer(number: Column) -> Column:
    """A whole number in a type in which its product with another is exact."""
    return number.cast("decimal(20, 0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Whole-number division that, unlike ``floor(a / b)``, is exact for all 64 bits."""
    return call_function("div", dividend, lit(divisor))


def dot_product(left: Column, right: Column, length: int) -> Column:
    """The dot product, in double precision, of two arrays of a known length."""
    return total(
        left[i].cast("double") * right[i].cast("double") for i in range(length)
    )


def sum_counts(counts: Column | str) -> Column:
    """An aggregate that adds counts up and gives 0, not null, when there are none."""
    return coalesce(F.sum(counts), lit(0))
