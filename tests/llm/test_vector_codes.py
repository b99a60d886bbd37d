"""Vector codes against plain k-means with all distances, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from charloom.llm import vector_codes as codes

ROWS = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """(vec_id, code, error, label_error, digest) of each usable row, measuring every distance."""
    usable = sorted((i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
                    if v is not None and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([v for _, _, v in usable]).reshape(len(usable), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def assign():
        apart = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        entry, _ = assign()
        for p, k in np.ndindex(books.shape[:2]):
            mine = points[entry[:, p] == k, p]
            if len(mine):
                books[p, k] = mine.sum(axis=0) // len(mine)
    entry, error = assign()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for (_, label, _), e in zip(usable, error.tolist()):
        by_label[label] = by_label.get(label, 0) + e
    return sorted((i, "".join(f"{k:02x}" for k in row), e, by_label[label], digest)
                  for (i, label, _), row, e in zip(usable, entry.tolist(), error.tolist()))


def stored(spark, folder, rows):
    """The rows as an `embeddings` table with two more columns, whose names clash with results."""
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS)
    table.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def made_up(n, size=32, seed=3):
    rng = np.random.default_rng(seed)
    # Few different values, so that distances tie; a third of the rows share one label.
    return [(i * 7, (rng.integers(-6, 6, size) / 16).tolist(), None if i % 5 == 0 else min(i % 6, 3)) for i in range(n)]


@pytest.mark.parametrize("n", [1, 40, 300])
def test_codes_equal_those_of_all_distances(spark, tmp_path, n):
    rows = made_up(n)
    odd = [(1, None, 0), (2, [0.5] * 31 + [None], 0), (3, [0.5] * 31 + [float("nan")], None), (4, [float("inf")] * 32, 1)]
    repeated = [(i + 1, v, label) for i, v, label in rows[::3]]
    found = codes.coded_embeddings(spark, stored(spark, tmp_path, rows + odd + repeated))
    assert sorted(map(tuple, found.collect())) == plain_codes(rows + odd + repeated)


def test_no_usable_row_gives_no_rows(spark, tmp_path):
    assert codes.coded_embeddings(spark, stored(spark, tmp_path, [(1, None, 1), (2, [], 1)])).count() == 0


def test_masks_hold_exactly_the_entries_of_the_box():
    rng = np.random.default_rng(1)
    entries, points = rng.integers(-20, 20, (64, 3)), rng.integers(-30, 30, (200, 3))
    masks = codes.Codebook(entries).within(points, 9)
    inside = (np.abs(points[:, None] - entries[None]) <= 9).all(axis=2)
    assert masks.tolist() == [sum(1 << k for k in np.flatnonzero(row).tolist()) for row in inside]


def test_huge_components_are_held_at_the_largest_number():
    assert codes.whole_numbers(np.array([3e38, -3e38, -0.001])).tolist() == [codes.LARGEST, -codes.LARGEST, -1]


def test_parts_must_be_equal(spark):
    vectors = spark.createDataFrame([(1, [0.5] * 5)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="equal parts"):
        codes.fit_codebooks(vectors, 5, parts=2)
