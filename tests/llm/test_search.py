import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import with_clashing_columns
from wickline.llm.search import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(x * y for x, y in zip(query, candidate)), n)
            for n, candidate in candidates
            if n != query_id
        ]
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "kind", ["uneven lengths", "many ties", "all negative", "beyond doubles"]
)
def test_pruned_search_across_blocks_matches_brute_force(spark, kind):
    rng = np.random.default_rng(5)
    vectors = {
        "uneven lengths": rng.normal(size=(1300, 12))
        * np.geomspace(900, 9, 12)
        * rng.lognormal(size=(1300, 1)),
        "many ties": rng.integers(-1, 2, (1300, 3)),
        "all negative": rng.integers(1, 900, (1300, 5)),
        "beyond doubles": 10**9 + rng.integers(3, size=(1300, 6)),
    }[kind]
    candidates = list(enumerate(vectors.astype(int).tolist()))
    queries = [
        (n, [-x for x in vector] if kind == "all negative" else vector)
        for n, vector in candidates[::20]
    ]
    input_dfs = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in (queries, candidates)
    )
    result_df = top_inner_products(
        *input_dfs, k=7, block_rows=60 if kind == "many ties" else 600
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(queries, candidates, 7)
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding", 1024)).collect()] == [
        [512, -1],
        [],
        *[None] * 4,
    ]


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    valid = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 0, 0]), (5, [-1, 5]), (5, [-1, 5])]
    invalid = [(None, [9, 9]), (6, None), (7, [9, None]), (8, [2**62, 2**62])]
    df = with_clashing_columns(
        spark.createDataFrame(valid + invalid, VECTOR_SCHEMA)
    ).withColumn("length", lit("own"))
    assert sorted(top_inner_products(df, df).collect()) == list(
        brute_force_top_k(valid[:-1], valid, 10)
    )
    assert (
        top_inner_products(df, df.limit(0)).count()
        == top_inner_products(df.limit(0), df).count()
        == 0
    )
