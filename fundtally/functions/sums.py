"""Order-independent summation of doubles.

Floating-point addition rounds at every step, so two funds with the same positions can get totals
that differ in the last digit and fail to tie. Each amount is therefore split into an integer part,
a multiple of 2^-24 and a remainder. Each component has few enough significant digits to sum exactly,
provided totals stay below 9e15 and amounts are not tiny fractions of a cent; otherwise the result is
still as accurate as an ordinary sum. Unlike a cast to decimal, this loses no precision and cannot overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

_SCALE_FACTOR = f"{2**24}D"
_PARTS = ("units", "coarse", "fine")


def _component_sums_sql(amount: str) -> tuple[str, str, str]:
    fraction = f"(({amount}) - rint({amount})) * {_SCALE_FACTOR}"
    remainder = f"({fraction} - rint({fraction})) * {_SCALE_FACTOR}"
    return f"sum(rint({amount}))", f"sum(rint({fraction}))", f"sum({remainder})"


def _combine_components(units: str, coarse: str, fine: str) -> Column:
    return expr(f"{units} + ({coarse} + {fine} / {_SCALE_FACTOR}) / {_SCALE_FACTOR}")


def stable_sum(amount: str) -> Column:
    """Aggregate function: sum the SQL expression `amount`, ignoring nulls. Returns null if there are no values."""
    return _combine_components(*_component_sums_sql(amount))


def subtotal(amount: str) -> Column:
    """Aggregate function: compute an unrounded partial sum that can be stored and passed to `sum_of_subtotals`."""
    return struct(
        *(
            expr(f"{sum_expr} AS {part}")
            for part, sum_expr in zip(_PARTS, _component_sums_sql(amount))
        )
    )


def merge_subtotals(column: str) -> Column:
    """Aggregate function: merge the partial sums in `column` into a single `subtotal`."""
    return struct(*(expr(f"sum({column}.{part}) AS {part}") for part in _PARTS))


def sum_of_subtotals(column: str) -> Column:
    """Aggregate function: total the partial sums in `column`, exactly matching `stable_sum` over the source rows."""
    return _combine_components(*(f"sum({column}.{part})" for part in _PARTS))
