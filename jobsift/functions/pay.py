"""Salary text as amounts and a pay period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

# A dollar amount of up to nine digits, plain or grouped by thousands, with or without cents.
_AMOUNT = r"\$([0-9]{1,9}(?:\.[0-9]{2})?|[0-9]{1,3}(?:,[0-9]{3}){1,2}(?:\.[0-9]{2})?)"
_PAY = (rf"(?i)^{_AMOUNT}(?: to {_AMOUNT})? (hourly|daily|weekly|monthly|annually)"
        r"(?: \([^()]*\))?\z")


def _amount(text: Column) -> Column:
    return F.when(text != "", F.replace(text, F.lit(","), F.lit("")).cast("decimal(12,2)"))


def parse_pay(salary) -> dict[str, Column]:
    """``pay_low``, ``pay_high`` and ``pay_period`` of text such as '$40,000 to $48,000 annually' or
    '$16.50 hourly (to be negotiated)'. Any other text, and null, gives null in all three. Amounts
    stay in their period: nothing is converted."""
    salary = _col(salary)
    one, other = (_amount(F.regexp_extract(salary, _PAY, group)) for group in (1, 2))
    period = F.lower(F.regexp_extract(salary, _PAY, 3))
    return {"pay_low": F.least(one, other), "pay_high": F.greatest(one, other),
            "pay_period": F.when(period != "", period)}
