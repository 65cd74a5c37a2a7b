"""How far the sources of a language differ in their use of terms.

A term's share in a source is its smoothed rate among the language's kept terms. Two
sources are as far apart as their shares differ, summed over all kept terms:

    sum |p_a(t) - p_b(t)|

Most terms miss from most sources, where the share is the source's floor z. So the sum
starts from |z_a - z_b| for every term; what each source's own terms change against the
other's floor follows from running sums over its shares; and only terms that both have
need a correction for the pair. Those come from a frequent-pattern tree: each term is a
path of (source, share) in source order, equal beginnings share nodes, and each node is
compared once with each of its ancestors, times the number of terms that pass it. All
numbers are integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCALE = 1_000_000_000
_SMOOTHING = 5
_KNOWN_TERMS = 300_000
_PENDING = 1 << 20
_ENDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, held bigint, docs bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each (lang, source, term) in a task; the term '' stands for the group itself."""
    held: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}

    def found() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term]) for group, terms in held.items() for term, n in terms.items()]
        lang, source, term, n, k = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(source), pa.array(term, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(k, pa.int64())],
            ["lang", "source", "term", "held", "docs"])

    for batch in batches:
        for text, lang, source in zip(batch.column("text").cast(pa.binary()), batch.column("lang"), batch.column("source")):
            group = lang.as_py(), source.as_py()
            terms = text.as_py().translate(_ENDS).split()
            held.setdefault(group, Counter({b"": 0})).update(terms)
            docs.setdefault(group, Counter()).update(set(terms))
        if sum(map(len, held.values())) > _KNOWN_TERMS:
            yield found()
            held.clear()
            docs.clear()
    if held:
        yield found()


def term_rows(docs: DataFrame, least_docs: int = 30) -> DataFrame:
    """Each language's terms with their occurrences by source.

    docs needs text, lang and source; null counts as ''. Terms are runs of letters and of
    any characters beyond ASCII, with A-Z lower-cased. Returns lang, term and sources, an
    array of (source, held), for terms in at least `least_docs` documents of the language.
    The term '' lists all sources of a language, each with 0.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    return (texts.mapInArrow(_count_terms, _COUNTS)
            .groupBy("lang", "term", "source").agg(F.sum("held").alias("held"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "held")).alias("sources"), F.sum("docs").alias("docs"))
            .filter((F.col("docs") >= least_docs) | (F.col("term") == "")).select("lang", "term", "sources"))


def _share(held: str, total: str, terms: str) -> F.Column:
    """Smoothed share of `held` among `total`, in billionths; decimals keep large counts exact."""
    return F.expr(f"1 + (cast({_SCALE} as decimal(10)) * ({held} + {_SMOOTHING})) div ({total} + {_SMOOTHING} * {terms})")


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk a pattern tree over sorted paths: a node is done as soon as a path leaves it."""
    lang, path, passed = None, [], []
    waiting: list[tuple[str, np.ndarray, np.ndarray, np.ndarray]] = []

    def leave(depth: int) -> None:
        while len(path) > depth:
            source, share, floor = path.pop()
            times = passed.pop()
            if path:
                passed[-1] += times
                others, shares, floors = np.array(path, np.int64).T
                change = np.abs(shares - share) - np.abs(shares - floor) - np.abs(floors - share) + np.abs(floors - floor)
                waiting.append((lang, np.full(len(others), source), others, change * times))

    def found() -> Iterator[pa.RecordBatch]:
        for name in sorted({x[0] for x in waiting}):
            high, low, change = (np.concatenate(x) for x in zip(*(x[1:] for x in waiting if x[0] == name)))
            order = np.lexsort((low, high))
            high, low, change = high[order], low[order], change[order]
            first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(first), pa.string()), pa.array(high[first]), pa.array(low[first]), pa.array(np.add.reduceat(change, first))],
                ["lang", "number", "other_number", "change"])
        waiting.clear()

    pending = 0
    for batch in batches:
        for name, row, times in zip(*(batch.column(c) for c in ("lang", "path", "times"))):
            name = name.as_py()
            nodes = list(zip(*(row.values.field(c).to_pylist() for c in ("number", "share", "floor"))))
            common = 0
            while name == lang and common < min(len(path), len(nodes)) and path[common] == nodes[common]:
                common += 1
            pending += sum(range(common, len(path)))
            leave(common)
            lang = name
            path.extend(nodes[common:])
            passed.extend([0] * (len(nodes) - common))
            passed[-1] += times.as_py()
            if pending > _PENDING:
                yield from found()
                pending = 0
    leave(0)
    yield from found()


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distance of every source from each other one of its language, and the terms it prefers.

    Shares are 1 + floor(10^9 * (held + 5) / (all + 5 * terms)). Returns lang, source, part,
    item, value and rank (from 1, by value, then item). Part `pair`: item is another source
    of the language, value the summed difference. Part `term`: item is a term whose share in
    the source is above that in the language, value by how much; only the first `top_terms`.
    A source without terms is compared as well; a language without kept terms has value 0.
    """
    rows = term_rows(docs, least_docs).checkpoint()
    kept = rows.filter("term != ''")
    single = kept.select("lang", "term", F.inline("sources"))
    of_lang = kept.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum(F.expr("aggregate(sources, 0L, (s, x) -> s + x.held)")).alias("lang_total"))
    totals = single.groupBy("lang", "source").agg(F.sum("held").alias("total"), F.count("*").alias("own_terms"))
    groups = (rows.filter("term = ''").select("lang", F.inline("sources")).drop("held")
              .join(of_lang, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
              .withColumn("floor", F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(0))
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("bigint")).checkpoint())
    shares = (single.join(groups, ["lang", "source"])
              .withColumn("share", _share("held", "total", "terms")))

    in_lang = kept.select("lang", "term", F.expr("aggregate(sources, 0L, (s, x) -> s + x.held)").alias("lang_held"))
    terms = (shares.join(in_lang, ["lang", "term"])
             .withColumn("value", F.col("share") - _share("lang_held", "lang_total", "terms")).filter("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    paths = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "share", "floor"))).alias("path"))
             .filter("size(path) > 1").groupBy("lang", "path").agg(F.count("*").alias("times"))
             .repartitionByRange("lang", "path").sortWithinPartitions("lang", "path"))
    common = (paths.mapInArrow(_pair_corrections, "lang string, number bigint, other_number bigint, change bigint")
              .groupBy("lang", "number", "other_number").agg(F.sum("change").alias("change")))
    common = common.unionByName(common.select("lang", F.col("number").alias("other_number"), F.col("other_number").alias("number"), "change"))

    other = groups.select("lang", *(F.col(c).alias(f"other_{c}") for c in ("source", "number", "floor")))
    pairs = groups.join(other, "lang").filter("number != other_number")
    # each source's shares and the floors of all others on one line: running sums give the distance of its terms from each floor
    line = (shares.groupBy("lang", "number", F.col("share").alias("at")).agg(F.count("*").alias("times"))
            .withColumn("other_number", F.lit(None).cast("bigint"))
            .unionByName(pairs.select("lang", "number", F.col("other_floor").alias("at"), F.lit(0).alias("times"), "other_number")))
    source = Window.partitionBy("lang", "number")
    below, weight = source.orderBy("at"), F.col("times") * F.col("at")
    own = (line.withColumn("change", F.col("at") * (2 * F.sum("times").over(below) - F.sum("times").over(source))
                           + F.sum(weight).over(source) - 2 * F.sum(weight).over(below))
           .filter("other_number is not null").select("lang", "number", "other_number", "change"))
    return_own = own.select("lang", F.col("number").alias("other_number"), F.col("other_number").alias("number"), "change")
    change = own.unionByName(return_own).unionByName(common).groupBy("lang", "number", "other_number").agg(F.sum("change").alias("change"))
    own_terms = groups.select("lang", F.col("number").alias("other_number"), F.col("own_terms").alias("other_terms"))
    apart = (pairs.join(own_terms, ["lang", "other_number"]).join(change, ["lang", "number", "other_number"])
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other_source").alias("item"),
                     (F.abs(F.col("floor") - F.col("other_floor")) * (F.col("terms") - F.col("own_terms") - F.col("other_terms"))
                      + F.col("change")).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return apart.withColumn("rank", F.row_number().over(order)).unionByName(best)
