"""Solve large sparse linear systems with all vectors stored in DataFrames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.joins import JoinSide

# State update for one iteration. With system matrix A, ``push`` is A times the search direction (``step``),
# and ``response`` is A times the preconditioned residual.
_STEP = "residual / scale + momentum * step"
_PUSH = "response + momentum * push"
_RESIDUAL_EXPR = f"residual - length * ({_PUSH})"
_UPDATE_EXPRS = (
    f"value + length * ({_STEP}) AS value",
    f"{_RESIDUAL_EXPR} AS residual",
    f"{_STEP} AS step",
    f"{_PUSH} AS push",
)


class SolverError(RuntimeError):
    """Raised when the solver fails to converge."""


def solve(
    unknowns: DataFrame, entries: DataFrame, tolerance: float, max_passes: int = 500
) -> DataFrame:
    """Solve the positive definite system (D + B^T W B) x = b and return the ``value`` of each ``unknown``.

    Ridge regression produces systems of this form. Uses Jacobi-preconditioned conjugate gradients, in the variant
    that needs one pass per iteration (Chronopoulos and Gear, "s-step iterative methods for symmetric linear
    systems", 1989). Each pass reports three scalar metrics and collects no rows to the driver.

    Args:
        unknowns: One row per ``unknown``, with its ``diagonal`` in D and its ``target`` in b.
        entries: B in sparse coordinate format (``row``, ``unknown``, ``entry``), with the row's ``weight`` in W.
            Read on every pass, so checkpoint it if it is expensive to compute.
        tolerance: Convergence threshold for the largest absolute preconditioned residual, which is the most
            that any unknown would change if solved for on its own.
    """

    def with_products(state: DataFrame, products: DataFrame) -> DataFrame:
        grouped = state.unionByName(products, allowMissingColumns=True).groupBy(
            "unknown"
        )
        passthrough_exprs = (
            f"max({name}) AS {name}" for name in state.columns if name != "unknown"
        )
        return grouped.agg(
            *map(F.expr, [*passthrough_exprs, "coalesce(sum(product), 0) AS product"])
        )

    weighted_squares = entries.selectExpr(
        "unknown", "weight * entry * entry AS product"
    )
    state = with_products(
        unknowns.select("unknown", "diagonal", "target"), weighted_squares
    ).selectExpr(
        "unknown",
        "diagonal",
        "diagonal + product AS scale",
        "0D AS value",
        "target AS residual",
        "0D step",
        "0D push",
    )
    current = JoinSide(state.selectExpr("*", "0D AS response"))
    step_size = momentum = residual_norm_sq = 0.0
    for _ in range(max_passes):
        # Apply the previous pass's update inline so that each pass materialises its state only once.
        step_params = {"length": F.lit(step_size), "momentum": F.lit(momentum)}
        updated_state = current.rows.withColumns(step_params).selectExpr(
            "unknown", "diagonal", "scale", *_UPDATE_EXPRS
        )
        row_sum = F.sum(F.expr(f"entry * ({_RESIDUAL_EXPR}) / scale")).over(
            Window.partitionBy("row")
        )
        products = current.join_to_skewed(
            entries, "unknown", ["row"], "inner"
        ).withColumns(step_params)
        products = products.select(
            "unknown", (F.expr("weight * entry") * row_sum).alias("product")
        )
        matvec_expr = "diagonal * residual / scale + product AS response"
        current = JoinSide(
            with_products(updated_state, products).selectExpr(
                *updated_state.columns, matvec_expr
            ),
            fit=F.expr("sum(residual * residual / scale)"),
            curvature=F.expr("sum(response * residual / scale)"),
            error=F.expr("coalesce(max(abs(residual / scale)), 0)"),
        )
        metrics = current.measured
        if metrics["error"] <= tolerance:
            return current.rows.select("unknown", "value")
        momentum = metrics["fit"] / residual_norm_sq if residual_norm_sq else 0.0
        curvature = metrics["curvature"] - (
            momentum * metrics["fit"] / step_size if residual_norm_sq else 0.0
        )
        if not curvature > 0:
            raise SolverError("The system is not positive definite")
        step_size = metrics["fit"] / curvature
        residual_norm_sq = metrics["fit"]
    raise SolverError(
        f"The error is still {metrics['error']:.3g} after {max_passes} passes"
    )
