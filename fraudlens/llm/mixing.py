"""Mix sources to target weights using hash-threshold sampling, without sorting any documents.

Each source is repeated for as many full epochs as fit in its target size, and documents whose hash
is below the source's threshold are sampled once more. The threshold comes from a histogram of word
counts by hash bucket, in which only the bucket containing the target is refined. The sample for a
smaller budget is therefore always a subset of the sample for a larger one. All steps use built-in
Spark expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numeric import map_to_number, deterministic_random_bits, total
from fraudlens.llm.frames import alias_columns
from fraudlens.llm.words import word_count
from fraudlens.operators.joins import lookup_join
from fraudlens.operators.ordering import with_rank
from fraudlens.runtime import unique_column_name, union_all
from fraudlens.sources.scratch import materialise

_RANDOM_BITS = 60
_BUCKET_BITS = 12

Weights = Mapping[str, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        return sources.withColumn(
            "weight", F.coalesce(map_to_number(weights, "source"), F.lit(0.0))
        )
    ranked = with_rank(sources, "rank", [F.col("source").isNull(), "source_key"])
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return materialise(ranked.withColumn("weight", round_robin_weight), "weights")


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap to the rest."""
    budget = budget_share * sources.agg(total("source_size")).first()[0]
    cap = float(max_epochs) * F.col("source_size")
    weight = F.col("weight")
    budget_per_weight = 0.0
    while True:
        is_capped = budget_per_weight * weight >= cap
        totals = sources.agg(
            total(F.when(is_capped, cap)), total(F.when(~is_capped, weight))
        )
        capped_size, uncapped_weight = totals.first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= budget_per_weight
        ):
            return sources.withColumn(
                "target", F.least(budget_per_weight * weight, cap)
            )
        budget_per_weight = (budget - capped_size) / uncapped_weight


def _refine_boundary_buckets(
    doc_hashes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each source's `bucket` and keep the first whose cumulative size exceeds `missing`."""
    boundary_docs = lookup_join(
        doc_hashes, pending, "source_key", spread_by=["draw"]
    ).filter(F.shiftright("draw", shift + _BUCKET_BITS) == F.col("bucket"))
    sub_bucket = F.shiftright("draw", shift).alias("bucket")
    histogram = boundary_docs.groupBy("source_key", "missing", sub_bucket).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("bucket")
    ) - F.col("size")
    refined = histogram.withColumn("missing", F.col("missing") - preceding_size)
    return refined.filter("0 <= missing AND missing < size")


def _compute_sampling_thresholds(
    doc_hashes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute the hash threshold per source that brings the sampled size closest to `missing`."""
    pending = sources.filter("missing > 0").withColumn("bucket", F.lit(0))
    resolved = []
    for shift in reversed(range(0, _RANDOM_BITS, _BUCKET_BITS)):
        buckets = _refine_boundary_buckets(
            doc_hashes, pending.select("source_key", "missing", "bucket"), shift
        )
        buckets = materialise(buckets, "boundary")
        resolved.append(buckets.filter("lowest = highest"))
        pending = buckets.filter("lowest < highest")
        if pending.isEmpty():
            break
    threshold = "lowest + int(2 * missing >= size) AS threshold"
    return union_all(resolved).selectExpr("source_key", threshold)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    *,
    seed: int = 0,
    size: Column | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    A budget of `budget_share` times the corpus size is allocated to sources by weight, each capped
    at `max_epochs` times its own size. `weights` is either a mapping from source to weight
    (default 0) or a list assigned round-robin to the sources in code point order, nulls last.
    `size` is a document's token count and defaults to the word count of its full text.

    Returns every row with `size`, `source_size`, its source's `target`, `copies` and `taken` (the
    total size of those copies), overwriting columns with the same names. Each source's sampled size
    is within half a document of its target. Rows with the same id and text have the same hash and
    count as one document for that bound. Null text has size 0, and a null source is treated as a
    separate source. Empty input gives an empty result.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget_share, max_epochs) < 0:
        raise ValueError(
            "A mix needs weights, and no weight, budget or cap may be negative"
        )
    size = (
        word_count(F.col(text_col))
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    source = F.col(source_col).cast("string")
    source_key = F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    sample_hash = deterministic_random_bits(
        F.xxhash64(id_col, text_col), seed, _RANDOM_BITS
    )
    columns = {
        "source": source,
        "source_key": source_key,
        "size": size,
        "draw": sample_hash,
    }
    doc_hashes = materialise(docs.select(*alias_columns(columns)), "draws")

    source_sizes = doc_hashes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    weighted = _with_weights(materialise(source_sizes, "sources"), weights)
    sources = _with_targets(weighted, budget_share, max_epochs).selectExpr(
        "source_key",
        "source_size",
        "target",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS missing",
    )
    plans = materialise(
        sources.join(
            _compute_sampling_thresholds(doc_hashes, sources), "source_key", "left"
        ),
        "mix",
    )

    join_key = unique_column_name(docs, "source_key")
    plan_col = unique_column_name(docs, "plan")
    plans = plans.select(
        F.col("source_key").alias(join_key), F.struct("*").alias(plan_col)
    )
    plan = F.col(plan_col)
    results = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["epochs"]
        + F.when(sample_hash < plan["threshold"], 1).otherwise(0),
    }
    joined = lookup_join(
        docs.withColumn(join_key, source_key),
        plans,
        join_key,
        spread_by=[id_col, text_col],
    )
    planned = joined.withColumns(results).drop(join_key, plan_col)
    return planned.withColumn("taken", F.col("size") * F.col("copies"))


def replicate_rows(planned: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of a `plan_mix` result `copies` times."""
    copy_col = unique_column_name(planned, "copy")
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return planned.withColumn(copy_col, exploded_copies).drop(copy_col)
