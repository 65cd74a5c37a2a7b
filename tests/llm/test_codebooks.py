"""Vector codes against plain integer k-means. All vectors are made up for the tests."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm import codebooks, reports


def plain_codes(rows, parts=4, entries=256, rounds=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[k * width:(k + 1) * width] for _, v, _ in kept] for k in range(parts)]
    books = [part[:entries] for part in cut]

    def nearest(k):
        return [min((sum((x - y) ** 2 for x, y in zip(p, e)), j) for j, e in enumerate(books[k])) for p in cut[k]]

    for _ in range(rounds):
        for k in range(parts):
            held = defaultdict(list)
            for p, (_, j) in zip(cut[k], nearest(k)):
                held[j].append(p)
            for j, members in held.items():
                books[k][j] = [sum(x) // len(members) for x in zip(*members)]
    found = [nearest(k) for k in range(parts)]
    errors, labels = [sum(x[0] for x in row) for row in zip(*found)], defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        labels[label] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{x[1]:02x}" for x in row), error, labels[label], digest)
                  for (i, _, label), row, error in zip(kept, zip(*found), errors))


def made_up_vectors(n: int):
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 0.3, (12, 8))
    rows = [(int(i) * 3, [float(x) for x in np.float32(centres[i % 12] + draw.normal(0, 0.05, 8))], int(i % 5) or None) for i in range(n)]
    odd = [None, [None] + [0.5] * 7, [math.nan] * 8, [math.inf] * 8, [0.0] * 8, [-0.0001] * 8]
    return rows + [(10_000 + i, x, 1) for i, x in enumerate(odd)] + [(20_000 + i, rows[7][1], None) for i in range(30)]


@pytest.mark.parametrize("n", [500, 100])
def test_codes_match_plain_k_means(spark, scratch_dir, n):
    rows = made_up_vectors(n)
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(4).write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert sorted(map(tuple, reports.compressed_embeddings(spark, scratch_dir).collect())) == plain_codes(rows)


def test_no_usable_vectors(spark, scratch_dir):
    spark.createDataFrame([(1, None, 2)], "vec_id bigint, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert reports.compressed_embeddings(spark, scratch_dir).count() == 0


def test_vectors_come_back_close(spark):
    rows = [row for row in made_up_vectors(500) if row[1] and row[0] < 10_000]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    books = codebooks.learn_codebooks(vectors)
    coded = {r.vec_id: np.frombuffer(r.codes, np.uint8) for r in codebooks.encode_vectors(vectors, books).collect()}
    restored = codebooks.decode_vectors(np.stack([coded[i] for i, _, _ in rows]), books)
    assert np.abs(restored - np.array([v for _, v, _ in rows])).mean() < 0.03


def test_ties_and_large_values():
    book = np.array([[5, 5], [1, 1], [1, 1], [9, 9]])
    nearest, error = codebooks.nearest_entries(np.array([[1, 1], [3, 3], [7, 7]]), book)
    assert (nearest.tolist(), error.tolist()) == ([1, 0, 0], [0, 8, 8])
    nearest, error = codebooks.nearest_entries(np.array([[1 << 40, 0]]), np.array([[0, 0], [-(1 << 40), 3]]))
    assert (nearest.tolist(), error.tolist()) == ([0], [1 << 80])
