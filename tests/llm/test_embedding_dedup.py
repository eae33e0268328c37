"""Tests for embedding deduplication against brute force, and for binary quantization bounds."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabcast.llm import sql
from tabcast.llm.binary_codes import PairQuantizer, Quantizer, normalize_rows
from tabcast.llm.embedding_dedup import embedding_groups
from tabcast.llm.queries import embedding_duplicates
from tests.llm.support import reference_connected_components
from tests.support import assert_same_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


def make_clustered_vectors(count, num_labels, centres=40):
    """Generate clustered vectors with many cosine similarities on either side of 0.93."""
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((centres, 24))[rng.integers(centres, size=count)]
    vectors = (centroids + 0.3 * rng.standard_normal((count, 24))).astype(np.float32)
    vectors[::7] = vectors[0]
    return vectors, rng.integers(num_labels, size=count, dtype=np.int32)


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(unit_vectors))
    ]


def make_vectors_df(table, vectors, labels):
    return table(
        VECTORS_SCHEMA, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )


def test_small_tiles_match_brute_force(table):
    vectors, labels = make_clustered_vectors(900, 3)
    result_df = embedding_groups(make_vectors_df(table, vectors, labels), tile_size=50)
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors, labels)


def test_lsh_banding_counts_each_pair_once_and_meets_recall_target(table):
    vectors, labels = make_clustered_vectors(700, 1, centres=100)
    assert Quantizer(24, 0).plan_bands(1024 / 8, 0.93, 5e-4)[1] > 0
    result_df = embedding_groups(
        make_vectors_df(table, vectors, labels), tile_size=8, miss_probability=1e-3
    )
    counts = np.array([row[1] for row in collect_sorted_rows(result_df)])
    expected_counts = np.array([row[1] for row in brute_force_dedup(vectors, labels)])
    is_distinct = np.arange(len(counts)) % 7 > 0
    assert (counts <= expected_counts).all()
    assert counts[is_distinct].sum() >= 0.995 * expected_counts[is_distinct].sum() > 500


def test_query_matches_reference_sql(spark, tmp_path):
    vectors, labels = make_clustered_vectors(300, 2)
    invalid_vectors = [None, [0.0] * 24, [NAN] * 24, [None] * 24]
    columns = {
        "vec_id": range(304),
        "embedding": pa.array(
            vectors.tolist() + invalid_vectors, pa.list_(pa.float32())
        ),
        "label": [None, *labels.tolist(), 0, 0, 0],
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    connection = duckdb.connect().register("embeddings", pa.table(columns))
    expected = connection.sql(sql.EMBEDDING_DUPLICATES).to_arrow_table()
    assert_same_rows(embedding_duplicates(spark, str(tmp_path)).toArrow(), expected)


def test_handles_invalid_vectors_duplicates_and_column_name_conflicts(table):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, -INF]] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    schema = "vec_id bigint, embedding array<double>, label int, kept int, id int"
    actual = collect_sorted_rows(
        embedding_groups(table(schema, [(*row, 7, 7) for row in rows]))
    )
    assert actual[:15] == [(n, 0, n, True) for n in (*range(12), 20, 21, 22)]
    assert actual[15:] == [(30, 3, 30, True)] * 2 + [
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]


def test_empty_input_returns_no_groups(table):
    assert embedding_groups(table(VECTORS_SCHEMA, []), label_col=None).collect() == []


def test_estimates_are_unbiased_and_satisfy_error_bound():
    pair = normalize_rows(
        np.array([[1.0, 0, 0, 0], [0.93, np.sqrt(1 - 0.93**2), 0, 0]])
    )
    estimates, lower_bounds = [], []
    for seed in range(2000):
        quantizer = Quantizer(4, seed)
        codes, factors = quantizer.encode(pair[:1])
        estimates += list(quantizer.estimators(codes, factors) @ pair[1])
        lower_bounds += list(quantizer.lowest_estimates(factors, 0.93, risk=0.05))
    assert np.mean(estimates) == pytest.approx(0.93, abs=0.002)
    assert 0 < np.mean(np.less(estimates, lower_bounds)) < 0.05


def test_lower_bound_prunes_dissimilar_pairs():
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((500, 64)))
    quantizer = Quantizer(64, 0)
    codes, factors = quantizer.encode(unit_vectors)
    estimates = quantizer.estimators(codes, factors) @ unit_vectors.T
    is_candidate = estimates >= quantizer.lowest_estimates(factors, 0.93, 1e-6)[:, None]
    assert np.array_equal(is_candidate, np.eye(500))


def collect_undecided_pairs(quantizer, left, right, cosine, risk):
    encoded = quantizer.left.encode(left), quantizer.right.encode(right)
    return {
        pair
        for indices in quantizer.undecided(*encoded, cosine, risk)
        for pair in zip(*indices)
    }


@pytest.mark.parametrize("cosine", [0.02, 0.5, 0.93, 1.0])
def test_pair_quantizer_is_unbiased_and_retains_pairs_at_threshold(cosine):
    left, right = np.zeros((2, 1, 16))
    left[0, 0], right[0, :2] = 1, (cosine, np.sqrt(1 - cosine**2))
    estimates, candidate_counts = [], []
    for seed in range(500):
        quantizer = PairQuantizer(16, seed)
        [a] = quantizer.left.estimators(*quantizer.left.encode(left))
        [b] = quantizer.right.estimators(*quantizer.right.encode(right))
        estimates.append(a @ b)
        candidate_counts.append(
            len(collect_undecided_pairs(quantizer, left, right, cosine, risk=0.05))
        )
    assert np.mean(estimates) == pytest.approx(
        cosine, abs=4 * np.std(estimates) / np.sqrt(500)
    )
    assert np.mean(candidate_counts) >= 0.95


def test_pair_quantizer_prunes_nearly_all_dissimilar_pairs():
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((1000, 64)))
    pairs = collect_undecided_pairs(
        PairQuantizer(64, 0), unit_vectors, unit_vectors, 0.93, risk=1e-6
    )
    assert pairs >= {(n, n) for n in range(1000)} and len(pairs) < 1020


def test_handles_empty_tiles(table):
    vectors, labels = make_clustered_vectors(12, 1, centres=2)
    result_df = embedding_groups(make_vectors_df(table, vectors, labels), tile_size=1)
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors, labels)
