"""Near copies whose buckets all have an unlike hub. All texts are made up for the tests."""

import random

from skyledger.llm import near_duplicates


def test_pairs_behind_unlike_hubs_are_tied(spark, monkeypatch):
    """Pages of one template fill every bucket; their smallest member is unlike all others."""
    draw = random.Random(9)
    template = [f"t{i}" for i in range(120)]
    rows = [(i, " ".join(template + [f"p{i}x{k}" for k in range(100)])) for i in range(1500)]
    pairs = []
    for i in range(60):
        own = [f"q{i}x{k}" for k in range(100)]
        changed = own[:90] + [f"r{i}x{k}" for k in range(10)]
        pairs.append((10_000 + 2 * i, 10_001 + 2 * i))
        rows += [(10_000 + 2 * i, " ".join(template + own)), (10_001 + 2 * i, " ".join(template + changed))]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    # every tie to a template page is judged unlike, as it would be with a less common template
    judged = near_duplicates._TIED
    monkeypatch.setattr(near_duplicates, "_TIED", 0.7)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert judged < 0.7 and all(got[b] == a for a, b in pairs)
    assert all(got[i] == i for i in range(1500))


def test_every_near_copy_has_a_tie(spark):
    sets = [set(range(1000 * i, 1000 * i + 300)) for i in range(40)]
    rows = []
    for i, x in enumerate(sets):
        for k in range(3):
            kept = sorted(x)[k * 15:] + [10**6 + 1000 * i + 100 * k + j for j in range(k * 15)]
            rows.append((3 * i + k, " ".join(map(str, kept))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 1).collect()}
    assert got == {3 * i + k: 3 * i for i in range(40) for k in range(3)}
