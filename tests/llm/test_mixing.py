from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns, words_of
from wickline.llm import mixing
from wickline.llm.queries import build_production_mix_plan
from wickline.session import setting


def compute_expected_targets(sizes, weights, budget, max_epochs):
    """Compute source targets by capping at ``max_epochs`` and redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        scale = remaining_budget / (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        over_cap = {
            source
            for source in sizes
            if scale * weights[source] > max_epochs * sizes[source]
        } - capped
        if not over_cap:
            return {
                name: max_epochs * size if name in capped else scale * weights[name]
                for name, size in sizes.items()
            }
        capped |= over_cap


def assert_near_targets(rows, budget=1.5):
    """Check rows of ``source``, ``size``, ``source_size``, ``target`` and ``copies`` against the production mix."""
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    targets = compute_expected_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}, budget, 2
    )
    for source in sources:
        group = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in group
        )
        sampled_size = sum(row.size * row.copies for row in group)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in group) / 2 + 1e-6
        )
        assert max(row.copies for row in group) <= min(
            2, 1 + min(row.copies for row in group)
        )


def test_meets_targets_within_half_a_document_and_copies_are_monotonic_in_budget(spark):
    rng = Random(3)
    sources = ["Z", "a", "b", "c", "\uffee", "😀", None]
    rows = [
        (n, rng.choices(sources, [1, 9, 60, 5, 5, 9, 9])[0], rng.randrange(30))
        for n in range(30_000)
    ]
    sizes = spark.createDataFrame(
        [*rows, (-1, "empty", 0)], "doc_id long, source string, size long"
    )
    mixes = []
    for budget in (0.4, 1.5):
        plan = mixing.plan_mix(
            sizes,
            mixing.compute_source_targets(
                sizes, mixing.cyclic_weights(sizes, (5, 2, 1)), budget, 2
            ),
        )
        mixes.append(sorted(mixing.with_copy_counts(sizes, plan).collect()))
        assert_near_targets(mixes[-1], budget)
    assert all(
        low_budget_row.copies <= high_budget_row.copies
        for low_budget_row, high_budget_row in zip(*mixes)
    )


def test_excess_budget_is_allocated_only_to_weighted_sources_up_to_their_caps(spark):
    sizes = spark.createDataFrame(
        [("a", 10), ("b", 30), ("c", 5)], "source string, size long"
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 9.0), ("absent", 4.0)], "source string, weight double"
    )
    assert sorted(mixing.compute_source_targets(sizes, weights, 9, 2).collect()) == [
        ("a", 10, 20),
        ("b", 30, 60),
        ("c", 5, 0),
    ]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    rows = [(*row, None, ("a", None)[n // 9]) for n, row in enumerate(EDGE_CASE_ROWS)]
    docs = with_clashing_columns(documents(spark, rows))
    sizes = mixing.document_sizes(docs)
    plan = build_production_mix_plan(sizes)
    mixed = mixing.with_copy_counts(sizes, plan).collect()
    assert Counter(row.size for row in mixed) == Counter(
        len(words_of(text)) for _, text in EDGE_CASE_ROWS
    )
    sampled_df = mixing.apply_mix(docs, plan)
    assert sampled_df.columns == docs.columns
    copy_counts = Counter(row.doc_id for row in mixed for _ in range(row.copies))
    assert Counter(row.doc_id for row in sampled_df.collect()) == copy_counts
    assert mixing.with_copy_counts(docs, plan).select("plan").distinct().collect() == [
        ("own",)
    ]
    assert (
        mixing.apply_mix(
            docs.limit(0), build_production_mix_plan(sizes.limit(0))
        ).count()
        == 0
    )


def test_ranks_sources_and_allocates_targets_across_partitions(spark):
    sources = [*sorted(f"{'aZé😀'[n % 4]}{n}" for n in range(2000)), None]
    rows = [(n, name, 1 + (n * 7919 % 1000) ** 2) for n, name in enumerate(sources)]
    sizes = spark.createDataFrame(rows[::-1], "doc_id long, source string, size long")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        weights = mixing.cyclic_weights(sizes, (5, 2, 1))
    source_weights = dict(weights.collect())
    assert len(weights.inputFiles()) > 1 and source_weights == {
        name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)
    }

    targets = mixing.compute_source_targets(sizes, weights, 1.5, 2).collect()
    scale = max(row.target / source_weights[row.source] for row in targets)
    assert [row.target for row in targets] == pytest.approx(
        [
            min(2 * row.source_size, scale * source_weights[row.source])
            for row in targets
        ]
    )
    assert sum(row.target for row in targets) == pytest.approx(
        1.5 * sum(size for *_, size in rows)
    )
