"""Per-model least-squares regression of latency on token counts."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.operators.usage import deduplicate_calls

# Short aliases for the two predictors and the response variable.
VARIABLES = {"a": "input_tokens", "b": "output_tokens", "y": "latency_ms"}
FIT_COLUMNS = ("base_ms", "ms_per_input_token", "ms_per_output_token", "rmse_ms")

_VARIABLE_PAIRS = tuple(combinations_with_replacement(VARIABLES, 2))


def fit_latency(usage_df: DataFrame) -> DataFrame:
    """Return each model's intercept, slopes and RMSE, fitted on successful calls, or nulls if the fit is not unique.

    A single aggregation reduces each model's calls to ten integer sums. The solver uses exact arithmetic on
    these sums, so it can distinguish perfectly collinear token counts from nearly collinear ones.
    """
    valid_df = usage_df.filter("status_code = 200").dropna(
        subset=["model_name", *VARIABLES.values()]
    )
    calls_df = deduplicate_calls(
        valid_df,
        "model_name",
        *(f"{column} AS {name}" for name, column in VARIABLES.items()),
    )
    sums = calls_df.groupBy("model_name").agg(
        F.expr("count(*) AS n"),
        *(F.expr(f"sum(cast({u} AS DECIMAL(19))) AS {u}") for u in VARIABLES),
        *(
            F.expr(f"sum(cast({u} AS DECIMAL(19)) * {v}) AS {u}{v}")
            for u, v in _VARIABLE_PAIRS
        ),
    )
    solve_udf = F.arrow_udf(
        _solve_least_squares_batch, ", ".join(f"{name} double" for name in FIT_COLUMNS)
    )
    fitted_df = sums.withColumn(
        "fit", solve_udf(F.expr("struct(* EXCEPT (model_name))"))
    )
    return fitted_df.selectExpr("model_name", "n AS n_calls", "fit.*")


def _solve_least_squares_batch(sums: pa.Array) -> pa.Array:
    fits = [
        _solve_least_squares({name: int(total) for name, total in row.items()})
        for row in sums.to_pylist()
    ]
    return pa.array(fits, pa.struct([(name, pa.float64()) for name in FIT_COLUMNS]))


def _solve_least_squares(sums: dict[str, int]) -> tuple[float | None, ...]:
    """Solve the centered normal equations with Cramer's rule, deferring division by the determinant to the end."""
    n = sums["n"]
    aa, ab, ay, bb, by, yy = (
        n * sums[u + v] - sums[u] * sums[v] for u, v in _VARIABLE_PAIRS
    )
    determinant = aa * bb - ab * ab
    if determinant == 0:
        return (None,) * len(FIT_COLUMNS)
    slope_a = ay * bb - by * ab
    slope_b = by * aa - ay * ab
    intercept = (
        sums["y"] * determinant - slope_a * sums["a"] - slope_b * sums["b"]
    ) / (n * determinant)
    mean_squared_error = (yy * determinant - slope_a * ay - slope_b * by) / (
        n * n * determinant
    )
    return (
        intercept,
        slope_a / determinant,
        slope_b / determinant,
        math.sqrt(mean_squared_error),
    )
