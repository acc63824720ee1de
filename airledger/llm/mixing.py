"""Mix sources to target weights by Poisson resampling, using only Spark SQL functions.

A source whose target share of the mix exceeds its share of the corpus has a sampling rate above 1.
Each document's copy count is drawn from a Poisson distribution with its source's rate, so
upsampling and downsampling are a single step and no source is ever collected or ranked.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from airledger.llm.frames import (
    bisect_right_expr,
    unused_column_name,
    materialize_and_release_shuffles,
    hash_to_unit_interval,
)

# Counts further from the mean than this many standard deviations, plus the same number of copies,
# have a probability below the 53-bit resolution of a uniform sample.
_POISSON_TAIL_STDDEVS = 12
_MAX_CDF_ENTRIES = 1 << 20


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each source's size, target_share of the mix, and the sampling `rate` to reach it.

    `weights` gives the targets on any scale; unlisted sources get weight 0. By default a source's
    weight is its size raised to `exponent`, which upweights small sources. The mix is `epochs`
    times the size of the corpus. `size` measures a document and defaults to its UTF-8 byte length
    plus one for the end token. A null source is treated like any other source, and a source of
    size 0 gets rate 0.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs must not be negative")
    size = zeroifnull(octet_length("text")) + 1 if size is None else zeroifnull(size)
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        weight = coalesce(*weight_exprs, lit(0.0))
    sources = materialize_and_release_shuffles(
        docs.groupBy("source")
        .agg(F.sum(size).alias("size"))
        .withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target_share = col("weight") / (total_weight or 1.0)
    rate = zeroifnull(
        try_divide(target_share * epochs * float(total_size or 0), "size")
    )
    return sources.select(
        "source", "size", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at their source's rate and shuffle all copies into a global random order.

    `rates` has one (source, rate) row per source, as returned by `compute_sampling_rates`. The
    result adds rate, n_copies, copy (zero-based) and shuffle_key, and is sorted by shuffle_key.
    Copies keep their doc_id.

    Sampling uses a hash of the seed, doc_id and full text, including nulls. The result is therefore
    deterministic across retries and repartitioning, and duplicate rows get the same copy count.
    Documents whose source has no rate are dropped, and empty input gives an empty result.
    """
    cdf_col = unused_column_name(docs, "law")
    cdfs = materialize_and_release_shuffles(
        _build_poisson_cdfs(rates).select(struct("*").alias(cdf_col))
    )
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    hash_col = unused_column_name(docs, "drawn")
    cdf_index = bisect_right_expr(
        col(cdf_col).cumulative, hash_to_unit_interval(col(hash_col)), _MAX_CDF_ENTRIES
    )
    copy_indices = when(col("n_copies") > 0, sequence(lit(0), col("n_copies") - 1))
    return (
        docs.withColumn(hash_col, sample_hash)
        .join(cdfs, col("source").eqNullSafe(col(cdf_col).source))
        .withColumns(
            {"rate": col(cdf_col).rate, "n_copies": col(cdf_col).fewest + cdf_index}
        )
        .withColumn("copy", explode(copy_indices))
        .withColumn("shuffle_key", xxhash64(hash_col, "copy"))
        .drop(cdf_col, hash_col)
        # Duplicate rows share a shuffle_key; the second sort key lets range partitions split them.
        .orderBy("shuffle_key", spark_partition_id())
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF table per source, starting at the minimum count `fewest`.

    Each table has about 24 * sqrt(rate) entries. They are computed from P(k) / P(k - 1) = rate / k
    and then normalised, because exp(-rate) underflows for large rates.
    """
    rate = col("rate")
    half_width = _POISSON_TAIL_STDDEVS * (sqrt(rate) + 1)
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    cumulative_window = Window.partitionBy("source").orderBy("k")
    log_ratio = when(col("k") > 0, log(rate / col("k"))).otherwise(0.0)
    return (
        rates.filter(rate > 0)
        .select("source", rate.cast("double"), explode(counts).alias("k"))
        .withColumn("mass", exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn("below", F.sum("mass").over(cumulative_window))
        .groupBy("source", "rate")
        .agg(
            F.min("k").alias("fewest"), sort_array(collect_list("below")).alias("below")
        )
        .withColumn(
            "cumulative", transform("below", lambda x: x / element_at("below", -1))
        )
        .drop("below")
    )
