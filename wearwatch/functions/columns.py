"""Column expressions shared by the operators.

The helpers take column names or SQL strings, because parsing one expression is much faster than building a tree of
Column objects when it is repeated for dozens of channels.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from wearwatch.policy import (
    CAUTION_THRESHOLD,
    CRITICAL_THRESHOLD,
    DECISION_THRESHOLD,
    FAILURE_HORIZON,
    RANK_DECIMALS,
)


def double_sql(value: float | None) -> str:
    """Format a number as a full-precision SQL double."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def finite_columns(names: Iterable[str]) -> list[str]:
    """Return select expressions that replace non-finite values with null and preserve the column names."""
    return [f"{finite_sql(name)} AS {name}" for name in names]


def dispersion_sql(aggregate: str, value: str = "value") -> str:
    """Return SQL for a variance or standard deviation that is exactly 0 for constant input.

    Merging partial aggregates can otherwise leave a small rounding error.
    """
    return f"{aggregate}({value}) * int(max({value}) > min({value}))"


def array_of(expressions: Iterable[str], element_type: str = "double") -> Column:
    """Build an array from SQL expressions that stays typed even when empty, e.g. when every sensor is dropped."""
    return expr(f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)")


def name_array(names: Iterable[str]) -> Column:
    """Build an array of channel or feature names for lookup by index."""
    return array_of((f"'{name}'" for name in names), "string")


def fast_round(value: str, decimals: int) -> Column:
    """Round half away from zero in floating point, which is many times faster than the decimal-based `round`.

    The scale is increased by a few ULPs so that ties round away from zero instead of to even as in `rint`. This also
    covers values that summation error has left just below a tie.
    """
    scale = 10.0**decimals
    return expr(
        f"rint({value} * {double_sql(scale)} * {double_sql(1 + 2.0**-50)}) / {double_sql(scale)}"
    )


def desc_with_tolerance(value: str) -> Column:
    """Return a descending sort order that treats values differing only by floating-point error as ties."""
    return fast_round(value, RANK_DECIMALS).desc()


def status_label(
    failure_col: str = "failure", horizon: int = FAILURE_HORIZON
) -> Column:
    """Map the failure label to a human-readable status, or null for values other than 0 and 1."""
    return expr(
        f"CASE {failure_col} WHEN 0 THEN 'Healthy (RUL > {horizon})' WHEN 1 THEN 'Imminent Failure (RUL <= {horizon})' END"
    ).alias("status")


def risk_band(
    probability_col: str = "probability",
    caution: float = CAUTION_THRESHOLD,
    critical: float = CRITICAL_THRESHOLD,
) -> Column:
    """Map the probability to a maintenance risk band: nominal, caution or critical. Nulls stay null."""
    value = col(probability_col)
    band = (
        when(value < caution, "nominal")
        .when(value < critical, "caution")
        .when(value >= critical, "critical")
    )
    return band.alias("band")


def risk_percent(probability_col: str = "probability") -> Column:
    """Convert the probability to a percentage."""
    return (col(probability_col) * 100).alias("percent")


def predicted_class(
    probability_col: str = "probability", threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability is strictly above the threshold and 0 otherwise. Nulls stay null."""
    return (col(probability_col) > threshold).cast("int").alias("prediction")
