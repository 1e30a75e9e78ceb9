"""Numerical solvers for rates with no closed form: bond yields and internal rates of return.

Both are solved per row for the continuously compounded rate `ln(1 + r)`, which avoids the singularity
at -100%, using a fixed number of iterations of Spark's `aggregate`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    exp,
    expm1,
    lit,
    log,
    struct,
    transform,
    try_divide,
    when,
)

FACE_VALUE = 100.0

_SECANT_STEPS = 40
_MAX_RESIDUAL = 1e-9
_BISECTION_STEPS = 64


def _iterate(
    step: Callable[[Column], Column],
    initial: Column,
    num_steps: int,
    finish: Callable | None = None,
) -> Column:
    return aggregate(
        array_repeat(lit(0), num_steps), initial, lambda state, _: step(state), finish
    )


def _log_bond_price(rate: Column, coupon: Column, years: Column) -> Column:
    annuity = coalesce(try_divide(-expm1(-years * rate), expm1(rate)), years)
    return log(coupon * annuity + FACE_VALUE * exp(-years * rate))


def yield_to_maturity(price: Column, coupon: Column, years: Column) -> Column:
    """Compute the annual yield that discounts annual coupons and the face value due in `years` to `price`.

    The log price decreases almost linearly with the rate. The secant method starts from the
    zero-coupon yield, which is a lower bound, and converges in a few iterations; the remaining
    iterations have negligible cost. Returns null if the resulting rate does not reproduce the price.
    """

    def residual(rate: Column) -> Column:
        return _log_bond_price(rate, coupon, years) - log(price)

    def make_state(rate: Column, last_rate: Column, last_error: Column) -> Column:
        return struct(
            rate.alias("rate"),
            residual(rate).alias("error"),
            last_rate.alias("last_rate"),
            last_error.alias("last_error"),
        )

    def secant_step(state: Column) -> Column:
        delta = try_divide(
            state["error"] * (state["rate"] - state["last_rate"]),
            state["last_error"] - state["error"],
        )
        not_converged = (F.abs(state["error"]) > 1e-14) & (delta != 0)
        return when(
            not_converged,
            make_state(state["rate"] + delta, state["rate"], state["error"]),
        ).otherwise(state)

    def extract_yield(final_state: Column) -> Column:
        return when(
            F.abs(final_state["error"]) < _MAX_RESIDUAL, expm1(final_state["rate"])
        )

    zero_coupon_rate = log(FACE_VALUE / price) / years
    perturbed_rate = zero_coupon_rate - 1e-4
    initial_state = make_state(
        zero_coupon_rate, perturbed_rate, residual(perturbed_rate)
    )
    return _iterate(secant_step, initial_state, _SECANT_STEPS, finish=extract_yield)


def internal_rate_of_return(periods: Column) -> Column:
    """Compute the per-period rate at which the net present value of the cash flows is zero.

    `periods` is an array of structs: a positive `paid_in` at `time` and a positive `paid_out` one
    period later. The minimum and maximum single-period returns bracket a root, which is found
    by bisection.
    """
    log_returns = transform(
        periods, lambda period: log(period["paid_out"] / period["paid_in"])
    )
    first_time = array_min(periods["time"])
    last_time = array_max(periods["time"])

    def net_present_value(rate: Column, valued_at: Column) -> Column:
        def add_period(total: Column, period: Column) -> Column:
            gain = period["paid_out"] * exp(-rate) - period["paid_in"]
            return total + gain * exp(rate * (valued_at - period["time"]))

        return aggregate(periods, lit(0.0), add_period)

    def make_interval(low: Column, high: Column) -> Column:
        middle = (low + high) / 2
        # Choose the valuation time that keeps compounding factors at most 1, avoiding overflow on long histories.
        valued_at = when(middle > 0, first_time).otherwise(last_time)
        return struct(
            low.alias("low"),
            high.alias("high"),
            middle.alias("middle"),
            valued_at.alias("valued_at"),
        )

    def bisection_step(state: Column) -> Column:
        too_low = net_present_value(state["middle"], state["valued_at"]) > 0
        return when(too_low, make_interval(state["middle"], state["high"])).otherwise(
            make_interval(state["low"], state["middle"])
        )

    return expm1(
        _iterate(
            bisection_step,
            make_interval(array_min(log_returns), array_max(log_returns)),
            _BISECTION_STEPS,
        )["middle"]
    )
