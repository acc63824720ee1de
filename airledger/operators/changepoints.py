"""Changepoint detection across many daily count series, using moving sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

# Days before and after a candidate shift. Whole weeks cancel weekly seasonality. Long spans give
# sparse series enough events, and a long span followed by a short one detects temporary dips.
WINDOW_SPANS = ((28, 28), (91, 91), (182, 182), (364, 364), (364, 28), (364, 91))


def detect_level_shifts(
    counts: DataFrame,
    series_cols: Sequence[str],
    spans: Sequence[tuple[int, int]] = WINDOW_SPANS,
    min_score: float = 5.0,
    min_change: float = 0.2,
) -> DataFrame:
    """Detect level shifts in each series, given as `day` and `count` with no missing days.

    For each day and pair of spans, a Poisson likelihood ratio compares the window before that day
    with the window starting on it. The `score` is in standard deviations, scaled by the series'
    week-over-week dispersion. A shift must also be at least `min_change` of the higher level,
    since seasonality alone is significant in a high-volume series, and must have the highest score
    among shifts in the same direction within its spans.

    Returns one row per shift with status 'break', day, days_before, days_after, score and the daily
    means `before` and `after`. A series with no shifts gets one status-only row: 'steady' if a 50%
    drop at its midpoint would be expected to be detected, and 'too_thin' otherwise.
    """
    series_window = Window.partitionBy(*series_cols)
    day_window = series_window.orderBy("day")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = col("until")
    prior_total = col("until") - col("count")
    comparison_fields = ("days_before", "days_after", "before", "after")

    def build_comparison(days_before: int, days_after: int) -> Column:
        mean_before = (
            prior_total - lag(prior_total, days_before).over(day_window)
        ) / days_before
        mean_after = (
            lead(running_total, days_after - 1).over(day_window) - prior_total
        ) / days_after
        values = lit(days_before), lit(days_after), mean_before, mean_after
        return struct(
            *(value.alias(name) for name, value in zip(comparison_fields, values))
        )

    dispersion = try_divide(
        F.sum(expr("7 * pow(week.after - week.before, 2)")).over(series_window),
        F.sum(expr("week.after + week.before")).over(series_window),
    )
    series_mean = avg("count").over(series_window)
    max_span = least(count("*").over(series_window) / 2, lit(max(map(min, spans))))
    is_significant = (col("score") >= min_score) & expr(
        f"abs(after - before) >= {min_change} * greatest(before, after)"
    )
    # Keep one placeholder row per series, in addition to its candidates, to report its status.
    candidates = (
        counts.withColumn("until", F.sum("count").over(cumulative_window))
        .withColumns(
            {
                "week": build_comparison(7, 7),
                "views": array(*(build_comparison(*pair) for pair in spans)),
            }
        )
        .withColumn("noise", greatest(dispersion, lit(1.0)))
        .withColumn(
            "judged",
            _z_score(max_span, max_span, series_mean * 4 / 3, series_mean * 2 / 3)
            >= min_score,
        )
        .withColumn("opens", row_number().over(day_window) == 1)
        .select("*", posexplode("views").alias("place", "view"))
        .selectExpr(
            *series_cols,
            "day",
            "noise",
            "judged",
            "opens AND place = 0 AS spare",
            "view.*",
        )
        .withColumn("score", _z_score(*map(col, comparison_fields)))
        .filter(col("spare") | is_significant)
    )

    rank_key = struct("score", -unix_date("day"), "days_before", "days_after")
    direction_window = Window.partitionBy(*series_cols, expr("after < before")).orderBy(
        unix_date("day")
    )
    local_maxima = (
        when(
            expr(f"days_before = {before} AND days_after = {after}"),
            F.max(rank_key).over(direction_window.rangeBetween(-before, after)),
        )
        for before, after in spans
    )
    is_break = ~col("spare")
    is_reported = when(is_break, rank_key == coalesce(*local_maxima)).otherwise(
        count("*").over(series_window) == 1
    )
    status = when(is_break, "break").when(col("judged"), "steady").otherwise("too_thin")
    shift_cols = (
        when(is_break, col(name)).alias(name)
        for name in ("day", *comparison_fields, "score")
    )
    reported_df = candidates.withColumn("shown", is_reported).filter("shown")
    return reported_df.select(*series_cols, status.alias("status"), *shift_cols)


def _z_score(
    days_before: Column, days_after: Column, mean_before: Column, mean_after: Column
) -> Column:
    """Return the absolute z-score between two daily means, given the series' dispersion in `noise`."""
    pooled_mean = (days_before * mean_before + days_after * mean_after) / (
        days_before + days_after
    )
    before_term, after_term = (
        when(mean > 0, 2 * days * mean * log(mean / pooled_mean)).otherwise(mean)
        for days, mean in ((days_before, mean_before), (days_after, mean_after))
    )
    return sqrt(F.abs(before_term + after_term) / col("noise"))
