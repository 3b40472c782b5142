"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

A source that should make up ``weight`` of the mix has a sampling rate of ``weight * budget / size``.
Each of its documents is emitted a Poisson-distributed number of times with that mean. The count is
drawn by inverse transform sampling on a hash of the document, so it needs no coordination between
tasks, tolerates skewed sources and is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from linkrank.functions.columns import fill_null
from linkrank.functions.numeric import fast_uniform
from linkrank.llm.corpus import text_or_empty
from linkrank.operators.skew import Salting
from linkrank.scratch import stage, stage_with_metrics

# Counts further than this many (standard deviations + 1) from the mean are less likely than 2^-52.
POISSON_TAIL_STDDEVS = 10


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    size: Column | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Compute each source's sampling rate, returning ``source, n_docs, size, weight, rate``.

    Args:
        weights: Target weights by source, normalized to sum to 1 over sources of non-zero size.
            Unlisted sources get weight 0. A null source is keyed by the empty string.
        temperature: Without ``weights``, weights are proportional to ``size ** (1 / temperature)``:
            1 keeps the original distribution, and higher values flatten it.
        size: The size of a document, by default in characters. Null and negative count as 0.
        budget: The expected total size of the mix, by default that of ``docs``.
    """
    amounts = [*(weights or {}).values(), budget or 0]
    if temperature <= 0 or not all(0 <= amount < math.inf for amount in amounts):
        raise ValueError(
            "weights and budget must be finite and not negative, temperature positive"
        )
    size = length(text_or_empty()) if size is None else size
    sources = docs.groupBy(_source_or_empty()).agg(
        F.count("*").alias("n_docs"), F.sum(greatest(size, lit(0))).alias("size")
    )
    if weights is None:
        raw_weight = F.pow("size", 1 / temperature)
    else:
        weight_map = map_from_arrays(
            lit(list(weights)).cast("array<string>"),
            lit([float(weight) for weight in weights.values()]).cast("array<double>"),
        )
        raw_weight = try_element_at(weight_map, col("source"))
    sources = sources.withColumn(
        "weight", fill_null(when(col("size") > 0, raw_weight), 0.0)
    )
    sources, totals = stage_with_metrics(
        sources, size=F.sum("size"), weight=F.sum("weight")
    )

    budget = (totals["size"] or 0) if budget is None else budget
    sources = sources.withColumn("weight", col("weight") / (totals["weight"] or 1.0))
    return sources.withColumn(
        "rate", fill_null(try_divide(col("weight") * budget, "size"), 0.0)
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the rates from ``compute_sampling_rates`` and shuffle them globally.

    The result has the columns of ``docs``, whatever their names. Its rows and their order depend
    on the seed and the documents, not on partitioning. Null ids and null or empty texts are sampled
    like any others, and rows with the same id and text get the same count. A source with a missing
    or zero rate yields no rows, and empty input gives an empty result.
    """
    cdfs = stage(_build_poisson_cdfs(rates))
    rows = docs.select(
        _source_or_empty(),
        xxhash64("doc_id", "text").alias("identity"),
        struct("*").alias("row"),
    )
    salting = Salting.from_sizes(rates, ["source"], col("n_docs"))
    rows = salting.split(rows, "identity", spark_partition_id())
    rows = rows.join(salting.replicate(cdfs), salting.join_keys)

    draws = rows.withColumn("uniform", fast_uniform("identity", seed=seed))
    n_copies = col("fewest") + F.size(
        F.filter("at_most", lambda prob: prob <= col("uniform"))
    )
    copies = draws.withColumn("copy", explode(sequence(lit(0), n_copies))).where(
        "copy > 0"
    )
    sort_key = xxhash64(lit(seed), "identity", "copy").alias("place")
    return copies.select("row", sort_key).orderBy("place").select("row.*")


def _source_or_empty() -> Column:
    return fill_null(col("source").cast("string"), "").alias("source")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF, ``at_most``, at counts ``fewest``, ``fewest + 1``, etc.

    Each probability mass is the previous one times ``rate / count``. The masses are accumulated in
    log space from the lowest count and normalized, which avoids underflow in ``exp(-rate)``.
    """
    rate, count = col("rate"), col("count")
    margin = POISSON_TAIL_STDDEVS * (sqrt(rate) + 1)
    support = sequence(greatest(floor(rate - margin), lit(0)), ceil(rate + margin))
    by_source = Window.partitionBy("source")
    running_window = by_source.orderBy("count")
    log_ratio = when(count > 0, log(rate / count)).otherwise(0.0)
    return (
        rates.where(rate > 0)
        .withColumn("count", explode(support))
        .withColumn("mass", exp(F.sum(log_ratio).over(running_window)))
        .withColumn(
            "at_most",
            F.sum("mass").over(running_window) / F.sum("mass").over(by_source),
        )
        .groupBy("source")
        .agg(
            F.min(count).alias("fewest"),
            sort_array(collect_list("at_most")).alias("at_most"),
        )
    )
