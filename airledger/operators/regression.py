"""Per-group least squares computed from Spark aggregates, without collecting any group."""

from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pandas_udf, struct

_FIT_SCHEMA = "intercept double, slope_1 double, slope_2 double, r_squared double"


def fit_two_predictor_ols(
    df: DataFrame, group: str, chunk: str, y: str, x1: str, x2: str
) -> DataFrame:
    """Fit an OLS regression of `y` on `x1` and `x2` for each `group`.

    Returns samples, intercept, slope_1, slope_2 and r_squared. Inputs must be non-null integers.
    All arithmetic is exact, so a fit is null if and only if it has no unique solution. Products are
    summed as 64-bit integers within each `chunk` (e.g. a day) and as wide decimals across chunks.
    """
    terms = {"n": "1L", "y": y, "u": x1, "v": x2}
    sum_exprs = {
        a + b: f"sum(CAST({terms[a]} AS bigint) * {terms[b]}) AS {a + b}"
        for a, b in combinations_with_replacement(terms, 2)
    }
    sums = (
        df.groupBy(group, chunk)
        .agg(*map(expr, sum_exprs.values()))
        .groupBy(group)
        .agg(
            *(
                expr(f"sum(CAST({name} AS decimal(28, 0))) AS {name}")
                for name in sum_exprs
            )
        )
    )

    def solve_ols(nn, ny, nu, nv, yy, yu, yv, uu, uv, vv):
        # Centred sums of products, each multiplied by the number of samples.
        yy = nn * yy - ny * ny
        yu = nn * yu - ny * nu
        yv = nn * yv - ny * nv
        uu = nn * uu - nu * nu
        uv = nn * uv - nu * nv
        vv = nn * vv - nv * nv
        determinant = uu * vv - uv * uv
        if determinant == 0:
            return [None] * 4
        slope_1 = Fraction(yu * vv - yv * uv, determinant)
        slope_2 = Fraction(yv * uu - yu * uv, determinant)
        intercept = (ny - slope_1 * nu - slope_2 * nv) / nn
        r_squared = float((slope_1 * yu + slope_2 * yv) / yy) if yy else None
        return [float(intercept), float(slope_1), float(slope_2), r_squared]

    @pandas_udf(_FIT_SCHEMA)
    def fit_udf(batch: pd.DataFrame) -> pd.DataFrame:
        fits = [solve_ols(*map(int, row)) for row in batch.itertuples(index=False)]
        return pd.DataFrame(
            fits, columns=["intercept", "slope_1", "slope_2", "r_squared"]
        )

    samples = col("nn").cast("bigint").alias("samples")
    return sums.select(group, samples, fit_udf(struct(*sum_exprs)).alias("fit")).select(
        group, "samples", "fit.*"
    )


def fit_controlled_slope(
    df: DataFrame, group: str, cluster: str, weight: str, y: str, x: str, control: str
) -> DataFrame:
    """Fit the weighted `slope` of `y` on `x` per `group`, with an intercept and a `control` term.

    `standard_error` is cluster-robust by `cluster`, and `clusters` is the cluster count. The error
    has a small-sample correction and is null if there are too few clusters or rows to estimate it.
    The slope is null only if `x` is constant or collinear with `control`.
    Rows are aggregated per cluster in a single pass and the residuals are derived from those sums,
    so the window processes only one row per cluster.
    """
    terms = {"n": "1d", "x": x, "z": control, "y": y}
    pairs = [a + b for a, b in combinations_with_replacement(terms, 2)]
    cluster_sums = df.groupBy(group, cluster).agg(
        *(
            expr(f"sum({weight} * {terms[a]} * {terms[b]}) AS {a + b}")
            for a, b in pairs
        ),
        count("*").alias("samples"),
    )
    group_sum_exprs = (
        f"sum({pair}) OVER (PARTITION BY {group}) AS all_{pair}" for pair in pairs
    )
    centred_sum_exprs = (
        f"all_{a + b} - all_n{a} * all_n{b} / all_nn AS c{a + b}"
        for a, b in pairs
        if a != "n"
    )
    # Residuals of x on the control and of the full model, as linear combinations of the terms.
    x_residual = {"n": "(link * all_nz - all_nx) / all_nn", "x": "1", "z": "-link"}
    y_residual = {
        "n": "(slope * all_nx + side * all_nz - all_ny) / all_nn",
        "x": "-slope",
        "z": "-side",
        "y": "1",
    }
    score = " + ".join(
        f"({x_residual[a]}) * ({y_residual[b]}) * {a + b if a + b in pairs else b + a}"
        for a in x_residual
        for b in y_residual
    )
    correction = """if(count(*) > 1 AND sum(samples) > 3,
        count(*) / (count(*) - 1) * (sum(samples) - 1) / (sum(samples) - 3), NULL)"""
    return (
        cluster_sums.selectExpr("*", *group_sum_exprs)
        .selectExpr("*", *centred_sum_exprs)
        .selectExpr("*", "coalesce(try_divide(cxz, czz), 0) AS link")
        .selectExpr(
            "*",
            "if(cxx - link * cxz > 1e-9 * all_xx, cxx - link * cxz, NULL) AS spread",
        )
        .selectExpr("*", "(cxy - link * czy) / spread AS slope")
        .selectExpr("*", "coalesce(try_divide(czy - slope * cxz, czz), 0) AS side")
        .groupBy(group)
        .agg(
            count("*").alias("clusters"),
            F.max("slope").alias("slope"),
            expr(
                f"sqrt({correction} * sum(pow({score}, 2))) / max(spread) AS standard_error"
            ),
        )
    )
