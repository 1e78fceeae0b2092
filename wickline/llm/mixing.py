"""Mix sources to target weights using deterministic sampling on a hash of the document ID.

A source with a target of 1.4 times its size contributes every document once, plus a second copy of those whose hash
is at most a threshold. The threshold comes from a histogram of word counts by source and hash bucket: whole buckets
are included until the budget is reached, and only the boundary bucket is split further. Documents are never sorted
or grouped by source, so this scales to any size and number of sources. Everything runs as DataFrame operations.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wickline.llm.tasks import unique_column_name
from wickline.llm.words import WORD_PATTERN
from wickline.scratch import materialize, materialize_and_measure

_HASH_BITS = 60
_BUCKET_BITS = 12
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, materialized so the text is read only once."""
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(docs.select("doc_id", "source", word_count.alias("size")))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last.

    Each range partition of the sorted sources is indexed by its own task, so only one count per partition is collected.
    """
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    local_index = monotonically_increasing_id() % (1 << _ROW_BITS)
    indexed_sources = materialize(
        sorted_sources.withColumns({"part": spark_partition_id(), "place": local_index})
    )
    counts = dict(indexed_sources.groupBy("part").count().collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    cycle_index = (get(lit(list(offsets)), "part") + col("place")) % len(cycle)
    weight = get(lit([float(weight) for weight in cycle]), cycle_index.cast("int"))
    return indexed_sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget`` times the total word count across sources, returning ``source``, ``source_size``, ``target``.

    Targets are proportional to ``weights`` (``source``, ``weight``) and capped at ``max_epochs`` times the source's
    size; the excess is redistributed to the other sources. Null is treated as a regular source. Duplicate weights
    are summed, and a source without a positive weight gets a target of zero.
    """
    sources = materialize(
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter(isnotnull("source_size"))
    )
    cap = col("source_size") * float(max_epochs)
    target = least(cap, col("weight") * _solve_words_per_weight(sources, cap, budget))
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Extend ``targets`` with the number of full ``epochs`` and the hash ``threshold`` that best match each target.

    The error per source is at most half a document. Plans with the same ``seed`` are nested: a larger
    target selects a superset of what a smaller one selects, so a mix can be extended later.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining = col("target") - epochs * col("source_size")
    plan = materialize(
        targets.select(
            "source",
            "source_size",
            "target",
            epochs.alias("epochs"),
            when(remaining <= 0, -1).cast("long").alias("threshold"),
            lit(0).cast("long").alias("boundary"),
            least(remaining, "source_size").alias("wanted"),
        )
    )
    doc_hashes = sizes.filter("size > 0").select(
        "source", "size", _hash_doc_id(lit(seed)).alias("hash")
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        refined = _refine_thresholds(
            doc_hashes, plan.filter(isnull("threshold")), shift
        )
        plan, n_unresolved = materialize_and_measure(
            plan.filter(isnotnull("threshold")).unionByName(refined),
            count_if(isnull("threshold")),
        )
        if not n_unresolved:
            break
    return plan.drop("boundary", "wanted").withColumn("seed", lit(seed))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, the number of times each row is sampled, plus its source's ``source_size`` and ``target``.

    Within a source, rows with the same ``doc_id`` (including null) are sampled together. Empty texts are sampled by
    hash like any other. Sources missing from the plan get zero copies. Empty input produces empty output.
    """
    plan_col = unique_column_name(docs, "plan")
    params = col(plan_col)
    joined = docs.join(
        plan.select(struct("*").alias(plan_col)),
        col("source").eqNullSafe(params["source"]),
        "left",
    )
    copies = params["epochs"] + (
        _hash_doc_id(params["seed"]) <= params["threshold"]
    ).cast("long")
    columns = {
        "source_size": params["source_size"],
        "target": params["target"],
        "copies": coalesce(copies, lit(0)),
    }
    return joined.withColumns(columns).drop(plan_col)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample ``docs`` according to ``plan``, returning each row unchanged zero or more times."""
    with_copies = with_copy_counts(
        docs.select("doc_id", "source", struct("*").alias("row")), plan
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return with_copies.select("row", repeats).select("row.*")


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the number of words allocated per unit of weight to sources below their ``cap``.

    Each pass redistributes the remaining budget across the uncapped sources until no more reach their cap. This is
    Newton's method on a concave function, so it converges in a few passes even with many sources.
    """
    weight = col("weight")
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        capped = (weight > 0) & (cap <= weight * words_per_weight)
        remaining = F.sum("source_size") * float(budget) - F.sum(
            when(capped, cap).otherwise(0.0)
        )
        n_capped, words, uncapped_weight = sources.agg(
            count_if(capped), remaining, F.sum(when(~capped, weight))
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = words / uncapped_weight
        prev_n_capped = n_capped


def _hash_doc_id(seed: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(seed, col("doc_id").cast("long")), 64 - _HASH_BITS
    )


def _refine_thresholds(doc_hashes: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Split each source's ``boundary`` bucket and find the sub-bucket where the running word count reaches ``wanted``.

    A sub-bucket with a single hash resolves the threshold: it is included if that minimizes the error.
    """
    boundaries = plan.select(col("source").alias("of_source"), "boundary")
    in_boundary_bucket = col("source").eqNullSafe(col("of_source")) & (
        shiftright("hash", shift + _BUCKET_BITS) == col("boundary")
    )
    histogram = (
        doc_hashes.join(boundaries, in_boundary_bucket, "left_semi")
        .groupBy(
            col("source").alias("of_source"), shiftright("hash", shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
        .withColumn(
            "through",
            F.sum("words").over(Window.partitionBy("of_source").orderBy("bucket")),
        )
    )
    remaining = col("wanted") - (col("through") - col("words"))
    threshold = when(2 * remaining >= col("words"), col("low")).otherwise(
        col("low") - 1
    )
    return (
        histogram.join(plan, col("source").eqNullSafe(col("of_source")))
        .filter((remaining > 0) & (col("wanted") <= col("through")))
        .withColumns(
            {
                "threshold": when(expr("low = high"), threshold),
                "boundary": col("bucket"),
                "wanted": remaining,
            }
        )
        .select(plan.columns)
    )
