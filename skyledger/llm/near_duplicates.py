"""Groups of documents whose word shingles are nearly the same.

1. Every document gets a SetSketch: registers that hold truncated logarithms of
   the smallest of many random values over its shingles. Equal sets are merged.
2. Bands of registers that two sets share make them candidates. The members of a
   bucket are compared with its smallest document only, by their sketches. Those much
   like it are tied to it. Those not nearly equal to it meet again without it, in
   smaller buckets that share a further band, until all have found their like. What
   is tied together is a family.
3. Within a family, all full sets are compared exactly, block against block, by
   counting common shingles in a matrix product; no pair becomes a row.

A link of similarity 0.8 shares no band with a probability of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import mix, slices, window_hashes, word_hashes

_REGISTERS = 160
_BAND = 5
_BASE = 2 ** 0.125
_BLOCK = 256
_BLOCK_SHINGLES = 1 << 21
_TIED, _SETTLED = 0.5, 0.8
_FURTHER = 3
_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, _REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    words, first = word_hashes(data, offsets, fold_case=True)
    shingles = window_hashes(words, size)
    for a, b in zip(first.tolist(), first[1:].tolist()):
        found = np.sort(shingles[a:b - size + 1] if b - a >= size else window_hashes(words[a:b], b - a)[:b - a])
        yield found[np.append(True, found[1:] != found[:-1])[:len(found)]]


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch of a set: floor(1 - log_b(smallest exponential value)) for each register, as bytes."""
    least = np.full(_REGISTERS, np.iinfo(np.uint32).max)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 1024):
        values = low[None, at:at + 1024] * _FACTORS[:, None]
        least = np.minimum(least, (values ^ (values >> np.uint32(15))).min(1))
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(_BASE)) + 8, 0, 255).astype(np.uint8)


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of set pairs, given how many registers are larger, smaller and equal."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u, v = (x[:, None] / (size_a + size_b)[:, None] for x in (size_a, size_b))
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = [-np.log1p(-np.clip(x, 0, 1) * (_BASE - 1) / _BASE) / np.log(_BASE) for x in (u - v * grid, v - u * grid)]
    equal = np.maximum(1 - chance[0] - chance[1], 1e-12)
    likely = above * np.log(np.maximum(chance[0], 1e-12)) + below * np.log(np.maximum(chance[1], 1e-12)) \
        + (a.shape[1] - above - below) * np.log(equal)
    return np.take_along_axis(grid, likely.argmax(1)[:, None], 1)[:, 0]


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                counts, keys, found = [], [], []
                for shingles in shingle_sets(data, offsets, size):
                    counts.append(len(shingles))
                    keys.append(np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes())
                    found.append(registers(shingles).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(found, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "sketch"])

    return run


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add how alike the sketches of both ends are."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _REGISTERS) for c in ("sketch", "hub_sketch"))
            likely = joint_similarity(a, b, *(batch.column(c).to_numpy().astype(float) for c in ("size", "hub_size")))
            yield pa.RecordBatch.from_arrays([*batch.select(["src", "dst", "buckets"]).columns, pa.array(likely)],
                                             ["src", "dst", "buckets", "alike"])


def _bucket(band: Column, *within: Column) -> Column:
    value = F.substring("sketch", band * _BAND + 1, F.lit(_BAND))
    return F.struct(band.alias("band"), F.xxhash64(*within, band, value).alias("bucket"))


def similar_ties(sets: DataFrame) -> DataFrame:
    """Ties (src, dst) that connect all sets (id, size, sketch) which are likely to be near copies.

    A set whose likeness to its bucket's hub is under _SETTLED may have a near copy that is
    unlike the hub. If the bucket holds such sets, they go on to buckets that also share one
    of the next bands. Each round has fewer rows, and there are at most as many rounds as bands.
    """
    last = _REGISTERS // _BAND - 1
    waiting = sets.select("id", F.inline(F.transform(F.sequence(F.lit(0), F.lit(last)), lambda i: _bucket(i))))
    further = F.transform(F.sequence(F.col("band") + 1, F.least(F.col("band") + _FURTHER, F.lit(last))), lambda i: _bucket(i, F.col("bucket")))
    ties = None
    while True:
        hubs = waiting.groupBy("bucket").agg(F.min("id").alias("dst"), F.count("*").alias("held")).filter("held > 1")
        met = (waiting.join(hubs, "bucket").filter("id > dst").groupBy(F.col("id").alias("src"), "dst")
               .agg(F.collect_list(F.struct("band", "bucket")).alias("buckets")))
        judged = (met.join(sets.select(F.col("id").alias("src"), "size", "sketch"), "src")
                  .join(sets.select(F.col("id").alias("dst"), F.col("size").alias("hub_size"), F.col("sketch").alias("hub_sketch")), "dst")
                  .mapInArrow(_judged, "src bigint, dst bigint, buckets array<struct<band:int,bucket:bigint>>, alike double")
                  .select("src", "dst", "alike", F.when(F.col("alike") < _SETTLED, F.col("buckets")).alias("buckets")).checkpoint())
        found = judged.filter(F.col("alike") >= _TIED).select("src", "dst")
        ties = found if ties is None else ties.unionByName(found)
        unsettled = judged.select(F.col("src").alias("id"), "alike", F.inline("buckets")).filter(F.col("band") < last)
        mixed = (unsettled.groupBy("bucket").agg(F.min("alike").alias("least"), F.min("id").alias("low"), F.max("id").alias("high"))
                 .filter((F.col("least") < _TIED) & (F.col("low") < F.col("high"))))
        waiting = (unsettled.join(mixed, "bucket", "left_semi").join(sets.select("id", "sketch"), "id")
                   .select("id", F.inline(further)).checkpoint())
        if waiting.isEmpty():
            return ties


def _member_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                sets = [x.tobytes() for x in shingle_sets(data, offsets, size)]
                kept = rows.select(["doc_id", "family", "block"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sets, pa.binary())], [*kept.schema.names, "shingles"])

    return run


def links_between(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is connected with by links of at least `percent` similarity."""
    sizes = np.array([len(x) for x in sets])
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    ranked, owner = hashes[order], owner[order]
    place = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
    shared = np.bincount(place)[place] > 1
    place, owner = place[shared], owner[shared]
    place = np.cumsum(np.append(0, np.diff(place) > 0))[:len(place)]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        a, b = np.searchsorted(place, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], place[a:b] - low] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        nearest = np.where(linked, label, len(sets)).min(1)
        nearest = nearest[nearest]
        if (nearest == label).all():
            return label
        label = nearest


def _compare(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["members"], batch["others"]):
                members = {m["doc_id"]: m["shingles"] for m in [*left, *([] if right is None else right)]}
                ids = np.array(sorted(members))
                first = links_between([np.frombuffer(members[i], np.uint64) for i in ids.tolist()], percent)
                moved = first != np.arange(len(ids))
                yield pd.DataFrame({"src": ids[moved], "dst": ids[first[moved]]})

    return run


def connected(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each end of (src, dst), as (id, label); smallest ids are left out.

    In each round every vertex links its smaller neighbours to the smallest of them, its
    parent, and itself to its parent's parent. No link is lost on the way, and in the end
    each vertex has one smaller neighbour, which has none.
    """
    edges = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).filter("src > dst").distinct().checkpoint()
    while True:
        lowest = edges.groupBy("src").agg(F.min("dst").alias("parent"))
        above = lowest.select(F.col("src").alias("parent"), F.col("parent").alias("higher"))
        raised = lowest.join(above, "parent", "left").select(
            "src", F.coalesce("higher", "parent").alias("dst"), F.col("higher").isNotNull().alias("moved"))
        passed = edges.join(lowest, "src").filter("dst > parent").select(F.col("dst").alias("src"), F.col("parent").alias("dst"), F.lit(True).alias("moved"))
        found = raised.unionByName(passed).groupBy("src", "dst").agg(F.max("moved").alias("moved")).checkpoint()
        edges = found.select("src", "dst")
        if found.filter("moved").isEmpty():
            return edges.select(F.col("src").alias("id"), F.col("dst").alias("label"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) linked by a Jaccard similarity of at least `percent`.

    Words are runs of characters other than white space, with A-Z lower-cased; a set
    is a document's distinct shingles. Returns doc_id, n_shingles, component_id (the
    smallest doc_id it is linked with, directly or through others, or its own) and
    kept (whether that is the document itself). Null and empty texts have no
    shingles and no links. doc_id must be unique.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = texts.mapInArrow(_sketches(shingle_words), "doc_id bigint, n_shingles bigint, set_key binary, sketch binary").checkpoint()
    distinct = (sketches.filter("n_shingles > 0").groupBy("set_key")
                .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")).checkpoint())
    ties = similar_ties(distinct)
    found = connected(ties)
    families = found.unionByName(found.select(F.col("label").alias("id"), "label").distinct())
    # a block is bounded by its number of sets and by what they hold
    blocks = families.join(distinct.select("id", "size"), "id").groupBy("label").agg(
        F.ceil(F.greatest(F.count("*") / _BLOCK, F.sum("size") / _BLOCK_SHINGLES)).alias("blocks"))
    members = families.join(blocks, "label").select(
        F.col("id").alias("doc_id"), F.col("label").alias("family"), F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    sets = (texts.join(members, "doc_id").mapInArrow(_member_sets(shingle_words), "doc_id bigint, family bigint, block bigint, shingles binary")
            .groupBy("family", "block").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members")).checkpoint())
    others = sets.select("family", F.col("block").alias("other"), F.col("members").alias("others"))
    pairs = sets.join(others, "family").filter("block < other").select("members", "others").unionByName(
        sets.select("members", F.lit(None).cast(others.schema["others"].dataType).alias("others")))
    groups = connected(pairs.mapInPandas(_compare(percent), "src bigint, dst bigint"))
    labels = distinct.join(groups, "id", "left").select("set_key", F.coalesce("label", "id").alias("component_id"))
    found = sketches.drop("sketch").join(labels, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
