"""Exact rational arithmetic on counts.

Indexes are truncated ratios and limits are hard thresholds, so floating-point error would
misclassify some pairs (29 / 100 * 100 truncates to 28). Fractions are therefore stored as lists
of integer factors and cross-multiplied. Each row uses the cheapest arithmetic that stays exact:
64-bit integers, 38-digit decimals, or bignum multiplication and division on digit arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double represents every integer below this bound exactly.
_MAX_EXACT_DOUBLE = 2**53
# These bounds leave a margin for rounding error in the doubles they are compared with.
_DECIMAL_SAFE_LIMIT = "9E37D"
_BIGINT_SAFE_LIMIT = "9E18D"
# Five digits in this base can represent the product of any four 64-bit factors.
_BASE = 10**18
_ONE_DIGITS = "array(0L, 0L, 0L, 0L, 1L)"
_MAX_BIGINT_DIGITS = "array(0L, 0L, 0L, {}L, {}L)".format(*divmod(2**63 - 1, _BASE))

INDEX_OVERFLOW = "INDEX_OVERFLOW: damaged counts give an index beyond 64 bits"


def _product_sql(factors: Sequence[str], data_type: str) -> str:
    return (
        "(" + " * ".join(f"CAST({factor} AS {data_type})" for factor in factors) + ")"
    )


def _fold_digits_sql(digits: str, partial: str, digit_op: str, carry_op: str) -> str:
    """Build SQL that folds over digits, applying `digit_op` and `carry_op` to each `partial` result."""
    merge = (
        f"named_struct('done', array_append(s.done, BIGINT(({partial}) {digit_op})),"
    )
    merge += f" 'carry', BIGINT(({partial}) {carry_op}))"
    initial = "named_struct('done', CAST(array() AS ARRAY<BIGINT>), 'carry', 0L)"
    return f"aggregate({digits}, {initial}, (s, d) -> {merge}).done"


def _fold_factors_sql(
    initial: str, factors: Sequence[str], merge: str, finish: str = "n"
) -> str:
    factors_sql = ", ".join(f"BIGINT({factor})" for factor in factors)
    return (
        f"aggregate(array({factors_sql}), {initial}, (n, f) -> {merge}, n -> {finish})"
    )


def _bignum_product_sql(factors: Sequence[str]) -> str:
    """Build SQL for a product's digits, most significant first so arrays compare numerically."""
    partial = "CAST(d AS DECIMAL(18)) * f + s.carry"
    multiply_sql = _fold_digits_sql("reverse(n)", partial, f"% {_BASE}", f"DIV {_BASE}")
    return _fold_factors_sql(_ONE_DIGITS, factors, f"reverse({multiply_sql})")


def _bignum_quotient_sql(numerator: Sequence[str], denominator: Sequence[str]) -> str:
    divide_sql = _fold_digits_sql(
        "n", f"CAST(s.carry AS DECIMAL(19)) * {_BASE} + d", "DIV f", "% f"
    )
    to_bigint_sql = f"IF(n <= {_MAX_BIGINT_DIGITS}, n[3] * {_BASE} + n[4], raise_error('{INDEX_OVERFLOW}'))"
    return _fold_factors_sql(
        _bignum_product_sql(numerator), denominator, divide_sql, to_bigint_sql
    )


def _apply_exact_operator(
    left: Sequence[str], operator: str, right: Sequence[str]
) -> Column:
    """Apply `<=` or `DIV` to two products of factors."""
    left_double = _product_sql(left, "DOUBLE")
    right_double = _product_sql(right, "DOUBLE")
    magnitude = f"greatest({left_double}, {right_double})"
    fits_decimal = f"{magnitude} < {_DECIMAL_SAFE_LIMIT}"
    if operator == "DIV":
        # Spark's decimal DIV wraps around when the quotient overflows 64 bits.
        fits_decimal += f" AND {left_double} < {_BIGINT_SAFE_LIMIT} * {right_double}"
        bignum_sql = _bignum_quotient_sql(left, right)
    else:
        bignum_sql = (
            f"{_bignum_product_sql(left)} {operator} {_bignum_product_sql(right)}"
        )
    return F.expr(
        f"CASE WHEN {magnitude} < {_MAX_EXACT_DOUBLE}"
        f" THEN BIGINT({left_double}) {operator} BIGINT({right_double})"
        f" WHEN {fits_decimal}"
        f" THEN {_product_sql(left, 'DECIMAL(38,0)')} {operator} {_product_sql(right, 'DECIMAL(38,0)')}"
        f" ELSE {bignum_sql} END"
    )


@dataclass(frozen=True)
class Ratio:
    """A fraction of SQL integer factors: non-negative in the numerator, positive in the denominator."""

    numerator: tuple[str, ...]
    denominator: tuple[str, ...]

    def __mul__(self, other: Ratio) -> Ratio:
        return Ratio(
            self.numerator + other.numerator, self.denominator + other.denominator
        )

    def as_double(self) -> Column:
        """Return an approximate value for display. Use the exact methods below for comparisons."""
        numerator = _product_sql(self.numerator, "DOUBLE")
        denominator = _product_sql(self.denominator, "DOUBLE")
        return F.expr(f"{numerator} / {denominator}")

    def is_zero(self) -> Column:
        return F.expr(" OR ".join(f"{factor} = 0" for factor in self.numerator))

    def at_most(self, limit: int) -> Column:
        return _apply_exact_operator(
            self.numerator, "<=", (f"{limit:d}", *self.denominator)
        )

    def index_of(self, observed: str) -> Column:
        """Return `observed` as a truncated percentage of this ratio, which must be non-zero.

        The job fails with `INDEX_OVERFLOW` if the percentage overflows 64 bits.
        """
        return _apply_exact_operator(
            ("100", observed, *self.denominator), "DIV", self.numerator
        )
