"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is the average number of times each of its documents must appear for the
source to reach its target weight. Each document's copy count is drawn from a Poisson distribution
with that mean, using inverse transform sampling on a hash of its id. The count is independent of
other rows, deterministic across runs and retries, and never decreases as the rate increases.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, lit, xxhash64

from shelfline.functions.sorted_arrays import count_leading
from shelfline.llm.frames import (
    null_safe_join_key,
    uniform_hash,
    unwrap_rows,
    wrap_rows,
)
from shelfline.operators.joins import Lookup
from shelfline.session import task_count
from shelfline.sources.scratch import materialize

# Beyond this many standard deviations, the Poisson tail mass is below the sampling precision.
_POISSON_TAIL_STDDEVS = 10
_TARGET_PARTITION_BYTES = 128 << 20


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return one row per ``source`` with its ``n_docs``, ``size``, ``target_weight`` and ``rate``.

    A document's size is its UTF-8 byte length plus one, so null and empty texts still count. The
    target size of the mix is ``epochs`` times the corpus size. ``weights`` are normalized to sum
    to 1 over the sources present, and unlisted sources get 0. If ``weights`` is omitted, each
    source's weight is proportional to its size raised to the power ``smoothing``. A null source is
    treated like any other.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("epochs and weights must be finite and not negative")
    source_sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        count("*").alias("n_docs"),
        expr("sum(ifnull(octet_length(text), 0) + 1L) AS size"),
    )
    if weights is None:
        weighted_sources = source_sizes.withColumn("weight", F.pow("size", smoothing))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        weighted_sources = source_sizes.join(
            weights_df, expr("source <=> name"), "left"
        ).fillna(0.0, "weight")
    weighted_sources = materialize(weighted_sources)
    total_size, total_weight = weighted_sources.agg(
        F.sum("size"), F.sum("weight")
    ).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_size or 0)) / col("size")
    return weighted_sources.select(
        *source_sizes.columns, target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents according to a :func:`plan_mix` plan and shuffle them globally.

    Adds ``copy`` (zero-based), ``n_copies``, the source's ``rate`` and ``target_weight``, and a
    ``shuffle_key`` in [0, 1) that orders rows across and within partitions. Copies of a document
    are shuffled independently, and large sources are spread as evenly as small ones.

    Rows that share an id use the same random draw; rows with a null id are sampled by their text
    hash. Sources missing from the plan are dropped. Long texts are sampled like any other and are
    never truncated. Empty input produces empty output.
    """
    poisson_table_udf = arrow_udf(
        _build_poisson_tables, "lowest long, cdf array<double>"
    )
    poisson_tables = plan.where("rate > 0").select(
        null_safe_join_key("source").alias("key"),
        "*",
        poisson_table_udf("rate").alias("law"),
    )
    sampling_key = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias(
        "identity"
    )
    rows = wrap_rows(docs, null_safe_join_key("source").alias("key"), sampling_key)
    distribution = col("law")
    uniform_draw = uniform_hash(lit(seed), "identity")
    copies = (
        Lookup(poisson_tables, ["key"], "n_docs")
        .join(rows)
        .withColumn(
            "n_copies",
            distribution.lowest
            + count_leading(
                distribution.cdf, lambda cdf_value: cdf_value <= uniform_draw
            ),
        )
        .withColumn(
            "copy", expr("explode(if(n_copies > 0, sequence(0L, n_copies - 1), NULL))")
        )
        .withColumn("shuffle_key", uniform_hash(lit(seed), "identity", "copy"))
    )
    output_columns = ["copy", "n_copies", "rate", "target_weight", "shuffle_key"]
    expected_bytes = plan.agg(expr("sum(size * rate)")).first()[0] or 0
    num_partitions = max(
        task_count(docs.sparkSession),
        math.ceil(expected_bytes / _TARGET_PARTITION_BYTES),
    )
    # The keys are uniform, so equal-width range partitions avoid the sampling pass of orderBy.
    shuffled = (
        copies.select("row", *output_columns)
        .repartitionById(
            num_partitions, (col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    return unwrap_rows(shuffled, {name: col(name) for name in output_columns})


def poisson_cdf(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the Poisson CDF starting at that count."""
    half_width = _POISSON_TAIL_STDDEVS * (math.sqrt(mean) + 1)
    min_count = max(math.floor(mean - half_width), 0)
    log_ratios = np.log(mean / np.arange(min_count + 1, math.ceil(mean + half_width)))
    log_mass = np.append(0, log_ratios).cumsum()
    cumulative_mass = np.exp(log_mass - log_mass.max()).cumsum()
    return min_count, cumulative_mass / cumulative_mass[-1]


def _build_poisson_tables(means: pa.Array) -> pa.Array:
    table_type = pa.struct([("lowest", pa.int64()), ("cdf", pa.list_(pa.float64()))])
    return pa.array([poisson_cdf(mean) for mean in means.to_pylist()], table_type)
