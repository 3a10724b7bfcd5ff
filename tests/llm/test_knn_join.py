"""Tests for the Voronoi-partitioned k-NN join against a brute-force search."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import array

from opslens.llm import knn_join as module
from opslens.llm.knn_join import knn_join, quantise_vector
from opslens.llm.queries import nearest_vectors
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows

SMALL_TASK_OPTIONS = {"pivots": 24, "block_queries": 8, "shard_rows": 150}


def create_vectors_df(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>")
    return with_conflicting_columns(df.coalesce(2))


def brute_force_knn(queries, data, k):
    result = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(map(mul, query, vector)), i) for i, vector in data if i != query_id
        )
        result += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return sorted(result)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(8, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(8, size=count)] + rng.normal(0, 15, (count, 6))
    return list(enumerate(points.astype(int).tolist()))


@pytest.fixture
def routed(monkeypatch):
    """Spy on ``map_batches`` and return a getter for the DataFrame routed to the search tasks."""
    captured_dfs = []
    original_map_batches = module.map_batches

    def spy(*args, **kwargs):
        captured_dfs.append(original_map_batches(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(module, "map_batches", spy)
    return lambda: next(df for df in captured_dfs if "task" in df.columns)


def test_uniform_vectors_are_not_replicated_when_queries_fit_one_task(spark, routed):
    vectors = np.random.default_rng(3).integers(-999, 1000, (5000, 64))
    df = create_vectors_df(spark, list(enumerate(vectors.tolist())))
    scores = vectors.astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(scores, -np.inf)
    assert rows(knn_join(df, df, k=1), "query_id", "vec_id") == [
        *enumerate(scores.argmax(1))
    ]
    assert routed().where("NOT is_query").count() <= len(vectors)
    assert dict(routed().dtypes)["vector"] == "array<smallint>"


def test_clustered_data_matches_brute_force_with_low_replication(spark, routed):
    data = generate_clustered_vectors(1200)
    result_df = knn_join(
        create_vectors_df(spark, data[::20]),
        create_vectors_df(spark, data),
        **SMALL_TASK_OPTIONS,
    )
    assert rows(result_df) == brute_force_knn(data[::20], data, 10)
    num_replicas = routed().where("NOT is_query").count()
    assert (
        num_replicas
        < 0.5 * len(data) * len(data[::20]) / SMALL_TASK_OPTIONS["block_queries"]
    )


def test_handles_ties_unequal_norms_and_data_skew(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-2, 3, (600, 3)) * rng.integers(1, 40, (600, 1))).tolist()
    data = list(enumerate([[0, 0, 0], *vectors, *[[70, 70, 70]] * 300]))
    result_df = knn_join(
        create_vectors_df(spark, data[::15]),
        create_vectors_df(spark, data),
        k=7,
        **SMALL_TASK_OPTIONS,
    )
    assert rows(result_df) == brute_force_knn(data[::15], data, 7)


def test_handles_duplicates_nulls_and_mismatched_dimensions(spark):
    valid_rows = [
        (1, [3, 4]),
        (1, [3, 4]),
        (2, [5]),
        (3, []),
        (4, [2**30 + 1, 1, 9]),
        (5, [2**30 + 3]),
    ]
    df = create_vectors_df(
        spark, [*valid_rows, (None, [9, 9]), (6, None), (7, [None, 1])]
    )
    assert rows(knn_join(df, df)) == brute_force_knn(valid_rows[1:], valid_rows, 10)


def test_scores_are_clamped(spark):
    df = create_vectors_df(spark, [(1, [2**62]), (2, [-(2**62)])])
    assert rows(knn_join(df, df), "score") == [(1 - 2**63,)] * 2


def test_empty_inputs(spark):
    non_empty_df = create_vectors_df(spark, [(1, [1, 2])])
    empty_df = create_vectors_df(spark, [])
    assert (
        rows(knn_join(non_empty_df, empty_df))
        == rows(knn_join(empty_df, non_empty_df))
        == []
    )


def test_excludes_non_finite_embeddings(spark, tmp_path):
    values = [0.5, -0.0001, float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame(enumerate(values), "vec_id bigint, x float")
    df.withColumn("embedding", array("x")).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert rows(nearest_vectors(spark, str(tmp_path))) == [(0, 1, 1, -512)]


def test_float_vectors_require_quantisation(spark):
    data = [(1, [0.5, -0.3]), (2, [0.25, 1.0]), (3, [float("nan"), 1.0])]
    float_df = spark.createDataFrame(data, "vec_id bigint, vector array<float>")
    with pytest.raises(ValueError, match="quantise"):
        knn_join(float_df, float_df)
    quantised_df = float_df.select("vec_id", quantise_vector("vector", scale=4))
    assert rows(knn_join(quantised_df, quantised_df)) == [(1, 1, 2, -6), (2, 1, 1, -6)]
