"""Location-list operators against brute-force versions on the given list."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from skyledger.plans import reports


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def _points(spark, folder):
    rows = reports.locations(spark, folder).collect()
    return rows


def test_nearby_pairs_equal_all_pairs_check(spark, sf001):
    rows = [r for r in _points(spark, sf001) if r["latitude"] is not None
            and r["longitude"] is not None]
    want = set()
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            lo, hi = sorted((a["location_id"], b["location_id"]))
            if _haversine((a["latitude"], a["longitude"]), (b["latitude"], b["longitude"])) <= 10:
                want.add((lo, hi))
    got = {(r["id_a"], r["id_b"]) for r in reports.nearby_locations(spark, sf001).collect()}
    assert got == want


def _components(rows, max_km=1.0):
    parent = {r["location_id"]: r["location_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(r):
        return (r["location_name"].strip().lower(), r["country"])

    usable = [r for r in rows if r["latitude"] is not None and r["longitude"] is not None]
    for i, a in enumerate(usable):
        for b in usable[i + 1:]:
            if key(a) == key(b) and _haversine((a["latitude"], a["longitude"]),
                                               (b["latitude"], b["longitude"])) <= max_km:
                ra, rb = find(a["location_id"]), find(b["location_id"])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r["location_id"]), []).append(r["location_id"])
    return {m: min(g) for g in groups.values() for m in g}


def test_duplicate_groups_equal_union_find(spark, sf001):
    want = _components(_points(spark, sf001))
    got = {r["location_id"]: r["group_id"]
           for r in reports.merge_duplicate_locations(spark, sf001).collect()}
    assert got == want


def _lloyd(ids, pts, k=8, rounds=100):
    seen, centres = set(), []
    for p in pts:
        if tuple(p) not in seen:
            seen.add(tuple(p))
            centres.append(p.copy())
        if len(centres) == k:
            break
    centres = np.array(centres)
    assign = None
    for _ in range(rounds):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(len(centres)):
            if (assign == c).any():
                centres[c] = pts[assign == c].mean(axis=0)
    return dict(zip(ids, assign.tolist()))


def test_kmeans_matches_plain_lloyd(spark, sf001):
    rows = sorted((r for r in _points(spark, sf001)
                   if r["latitude"] is not None and r["longitude"] is not None),
                  key=lambda r: r["location_id"])
    ids = [r["location_id"] for r in rows]
    pts = np.array([[r["latitude"], r["longitude"]] for r in rows])
    want = _lloyd(ids, pts)
    got = {r["location_id"]: r["cluster"]
           for r in reports.location_clusters_kmeans(spark, sf001).collect()}
    assert got == want
