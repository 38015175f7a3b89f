"""Value cleaning for landed order rows.

Landed files carry numbers as CSV text (``3``, ``3.0``, ``10.5``, ``1.005``,
blank).  These expressions turn them into the staging types without ever
raising, whatever the session's ANSI setting: a value that does not parse
becomes NULL (and the staging rules flag it), so a whole file can be rejected
instead of failing a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any amount worth range-checking, with enough fraction digits
# that rounding to cents happens once on the exact text value.
_PARSE_TYPE = "decimal(38,18)"

# Staging limits: key width, name width, status width, absolute amount bound.
UNIQ_ID_WIDTH = 32
NAME_WIDTH = 100
STATUS_WIDTH = 10
AMOUNT_LIMIT = 100000000

# Names whose width staging limits.
NAME_COLUMNS = ["city_name", "first_name", "last_name", "item_name"]


def empty_as_null(c: Column) -> Column:
    """Empty text is a missing value; any other text is kept exactly."""
    return F.when(c != "", c)


def parsed_number(text: Column) -> Column:
    """Exact decimal value of a numeric text, NULL if it is not a number.

    A number too large for the type becomes the largest whole power of ten that
    fits, with its sign, so that range checks still see it.
    """
    rough = text.try_cast("double")
    beyond = text.rlike("[0-9]") & (F.abs(rough) >= F.lit(10.0**19))
    largest = F.when(rough < 0, F.lit("-1e19")).otherwise(F.lit("1e19")).cast(_PARSE_TYPE)
    return F.coalesce(text.try_cast(_PARSE_TYPE), F.when(beyond, largest))


def signed_amount(amount: Column, status: Column) -> Column:
    """Fact amount: negated when the status is exactly ``refunded``.

    Case and surrounding spaces matter, NULL status is not a refund and a NULL
    amount stays NULL.  Unary minus keeps the decimal(10,2) type.
    """
    return F.when(F.coalesce(status == "refunded", F.lit(False)), -amount).otherwise(amount)
