"""Linear regression of review score on delivery time and lateness."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tallymart.functions.labels import DELIVERY_LIMIT_DAYS
from tallymart.plans.star import Star
from tallymart.sources.literals import create_literal_df

TERMS = {
    "intercept": "1",
    "delivery_days": "delivery_days",
    "very_slow": f"int(delivery_days > {DELIVERY_LIMIT_DAYS})",
    "late": "is_late",
}


def fit_score_coefficients(star: Star) -> DataFrame:
    """Return the least-squares coefficient of each term, or all nulls if the fit is not unique.

    One aggregation reduces the reviews to the normal equations, a 4 by 5 augmented integer matrix.
    Solving them with exact fractions distinguishes a singular system from an ill-conditioned one.
    """
    grouped_reviews = (
        star.reviews("dim_order", "fact_orders")
        .filter("delivery_days IS NOT NULL")
        .groupBy("delivery_days", "is_late")
        .agg(
            F.expr("count(*)::decimal(19) AS n"),
            F.expr("sum(review_score)::decimal(19) AS points"),
        )
    )
    product_exprs = [
        [*(f"n * {row} * {column}" for column in TERMS.values()), f"points * {row}"]
        for row in TERMS.values()
    ]
    sums = grouped_reviews.agg(
        *(
            array(*(F.expr(f"coalesce(sum({expr}), 0)") for expr in row))
            for row in product_exprs
        )
    ).first()
    coefficients = _solve_normal_equations(
        [[Fraction(value) for value in row] for row in sums]
    ) or [None] * len(TERMS)
    rows = [
        (term, coefficient, int(sums[0][0]))
        for term, coefficient in zip(TERMS, coefficients, strict=True)
    ]
    return create_literal_df(
        grouped_reviews.sparkSession,
        rows,
        "term string, coefficient double, reviews long",
    )


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[float] | None:
    """Solve by Gauss-Jordan elimination. Return None on a zero pivot, which in normal equations implies collinearity."""
    for i in range(len(matrix)):
        pivot_row = matrix[i]
        if not pivot_row[i]:
            return None
        pivot_row = [value / pivot_row[i] for value in pivot_row]
        matrix = [
            [
                value - row[i] * pivot_value
                for value, pivot_value in zip(row, pivot_row, strict=True)
            ]
            for row in matrix
        ]
        matrix[i] = pivot_row
    return [float(row[-1]) for row in matrix]
