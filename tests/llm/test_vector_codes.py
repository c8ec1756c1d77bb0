import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import frame, rows
from tickerloom.llm import queries
from tickerloom.llm.norm_bounds import History, update_assignments, init_bounds
from tickerloom.llm.vector_codes import CodeShape, compress_vectors

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(records: list[tuple], shape: CodeShape = CodeShape()) -> list[tuple]:
    """Compute the expected codes with Lloyd's algorithm, evaluating every distance in Python integers."""
    valid_rows = [
        (vec_id, [math.floor(shape.scale * x) for x in vector], label)
        for vec_id, vector, label in records
        if vector and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    sub_dim = len(valid_rows[0][1]) // shape.n_parts
    codes, errors, components = [""] * len(valid_rows), [0] * len(valid_rows), []
    for start in range(0, sub_dim * shape.n_parts, sub_dim):
        subvectors = [vector[start : start + sub_dim] for _, vector, _ in valid_rows]
        codebook = subvectors[: shape.n_entries]
        for iteration in range(shape.rounds + 1):
            nearest = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(subvector, c)), n)
                    for n, c in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for n in range(len(codebook)) if iteration < shape.rounds else ():
                if members := [
                    subvector
                    for subvector, (_, cluster) in zip(subvectors, nearest)
                    if cluster == n
                ]:
                    codebook[n] = [
                        sum(values) // len(members) for values in zip(*members)
                    ]
        components += [str(x) for centroid in codebook for x in centroid]
        codes = [f"{code}{n:02x}" for code, (_, n) in zip(codes, nearest)]
        errors = [
            error + squared_distance
            for error, (squared_distance, _) in zip(errors, nearest)
        ]
    error_by_label = Counter()
    for (*_, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    return rows(
        (r[0], c, e, error_by_label[r[2]], digest)
        for r, c, e in zip(valid_rows, codes, errors)
    )


def run_query(spark, tmp_path, records: list[tuple]) -> list[tuple]:
    embeddings = with_conflicting_columns(frame(spark, VECTORS_SCHEMA, records))
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    return rows(queries.vector_codes(spark, str(tmp_path)).drop("n_rescans"))


def test_query_matches_brute_force(spark, small_dir):
    actual = queries.vector_codes(spark, small_dir).drop("n_rescans")
    assert rows(actual) == brute_force(
        rows(queries.read(spark, small_dir, "embeddings"))
    )


def test_handles_ties_edge_case_rows_and_fewer_vectors_than_centroids(spark, tmp_path):
    rng = np.random.default_rng(1)
    grid = (rng.integers(-3, 3, (40, 32)) / 512).tolist()
    records = [(n - 9, vector, n % 3 or None) for n, vector in enumerate(grid)]
    records += [
        records[0],
        (5, grid[0], 7),
        (None, grid[3], None),
        (-99, None, 1),
        (-98, [], 1),
    ]
    records += [
        (-97, [invalid] + grid[1][1:], 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    records += [(50, [0.0] * 32, 1), (51, [-1000.5] * 32, 1)]
    assert run_query(spark, tmp_path, [*records, (-50, [1.0] * 16, 1)]) == brute_force(
        records
    )


@pytest.mark.parametrize("records", [[], [(1, None, 1)]], ids=["no rows", "no vectors"])
def test_returns_no_codes_without_vectors(spark, tmp_path, records):
    assert run_query(spark, tmp_path, records) == []


def test_bounds_skip_most_rescans_and_results_stay_exact_over_many_iterations(spark):
    rng = np.random.default_rng(2)
    shape = CodeShape(n_parts=2, n_entries=8, rounds=9, scale=16)
    records = [
        (n, v, 0) for n, v in enumerate((rng.integers(-40, 40, (400, 4)) / 16).tolist())
    ]
    compressed = compress_vectors(frame(spark, VECTORS_SCHEMA, records), shape)
    actual = rows(
        compressed.codes.selectExpr("vec_id", "lower(hex(code))", "error", "n_rescans")
    )
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force(records, shape)
    ]
    assert sum(row[3] for row in actual) < 0.5 * len(records) * shape.n_parts * (
        shape.rounds + 1
    )

    decoded = rows(compressed.codes.select("vec_id", compressed.decode(), "error"))
    for (_, vector, _), (_, reconstructed, error) in zip(records, decoded):
        assert (
            sum((16 * (x - y) + 0.5) ** 2 for x, y in zip(vector, reconstructed))
            == error
        )


def test_rescans_depend_on_net_centroid_drift_not_cumulative_drift():
    initial = np.array([[[0], [100], [1000]]])
    shifted = np.array([[[0], [100], [1060]]])
    subvectors = np.array([[[1]], [[49]]])
    bounds = init_bounds(2, 1)
    codebooks = [initial, shifted, initial, shifted, initial]
    rescanned = [
        update_assignments(subvectors, bounds, History.of(codebooks[: n + 1]))
        for n in range(len(codebooks))
    ]
    # Cumulative drift is 240, which exceeds the gap of 98 between the first subvector's bounds.
    assert np.hstack(rescanned).tolist() == [[True] + [False] * 4, [True] * 5]
    assert bounds["lower_at"].tolist() == [[0], [4]]


def test_rejects_invalid_shapes_and_overflowing_values(spark):
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(frame(spark, VECTORS_SCHEMA, [(1, [1.0] * 20, 0)]))
    with pytest.raises(ValueError, match="64 bits"):
        compress_vectors(frame(spark, VECTORS_SCHEMA, [(1, [1e30] * 16, 0)]))
    with pytest.raises(ValueError, match="entries"):
        compress_vectors(frame(spark, VECTORS_SCHEMA, []), CodeShape(n_entries=257))
