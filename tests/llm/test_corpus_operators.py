"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import language, leaks, near_duplicates, neighbours, packing, repeats, reports, sharding, toxicity, urls, words

ODD = [None, "", " \t\n", "one", "one two", "Ünïcode — ß Σ ς İ", "x" * 70_000, "a b " * 20_000]


def made_up_texts(n: int, seed: int = 0) -> list[str]:
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(5, 300))) for _ in range(n)]
    for i in range(0, n, 3):
        copied = texts[i // 2].split()
        for _ in range(draw.randint(0, len(copied) // 8)):
            copied[draw.randrange(len(copied))] = draw.choice(vocabulary)
        texts[i] = " ".join(copied)
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate([*made_up_texts(150), *ODD, *ODD]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def test_word_hashes_follow_the_words():
    texts = [x or "" for x in ODD] + made_up_texts(20)
    raw = [x.encode() for x in texts]
    found, first = words.word_hashes(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    expected = [w for x in raw for w in x.split()]
    assert np.diff(first).tolist() == [len(x.split()) for x in raw]
    assert len(set(zip(found.tolist(), expected))) == len(set(expected)) == len(set(found.tolist()))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, empty, size):
    sets = {}
    for i, text in texts.items():
        split = (text or "").encode().lower().split()
        sets[i] = {tuple(split[j:j + size]) for j in range(max(1, len(split) - size + 1))} if split else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty, size).count() == 0


def test_connected_keeps_every_link(spark):
    draw = random.Random(4)
    versions = draw.sample(range(1000, 2000), 200)
    edges = [(3, 1), (4, 3), (4, 2), *zip(versions, versions[1:]), *((i, i + 1) for i in range(5000, 5200))]
    edges += [(draw.randrange(10_000, 10_400), draw.randrange(10_000, 10_400)) for _ in range(250)]
    group = {i: i for edge in edges for i in edge}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicates.connected(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert sorted((r.id, r.label) for r in got) == sorted((k, v) for k, v in group.items() if k != v)


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(3)
    for common in (200, 500, 900):
        both = draw.integers(0, 1 << 63, 2000 - common, np.uint64)
        a, b = both[:1000], both[1000 - common:]
        likely = near_duplicates.joint_similarity(
            near_duplicates.registers(a)[None], near_duplicates.registers(b)[None], np.array([1000.0]), np.array([1000.0]))
        assert abs(likely[0] - common / (2000 - common)) < 0.15


def test_repeated_windows_match_counting(docs, texts, empty):
    split = {i: (text or "").encode().split() for i, text in texts.items()}
    seen = Counter(tuple(w[j:j + 12]) for w in split.values() for j in range(len(w) - 11))
    expected = {}
    for i, w in split.items():
        gone = {k for j in range(len(w) - 11) if seen[tuple(w[j:j + 12])] > 1 for k in range(j, j + 12)}
        expected[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeated_passages(docs, 12).collect()}
    assert got == expected
    assert repeats.remove_repeated_passages(empty).count() == 0


def test_packing_keeps_every_token(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 256
    rows = packing.pack_sequences(packing.cut_pieces(docs, path, capacity), capacity).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    expected = 0
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part, row = ids[at:at + capacity], pieces[i, piece]
            assert (row.start, row.length, row.ids) == (at, len(part), np.array(part, "<u4").tobytes())
            expected += 1
    assert len(rows) == expected
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        ends = np.cumsum([0, *(length for _, length in sorted(held))])
        assert [offset for offset, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert len(bins) <= 1.02 * sum(r.length for r in rows) / capacity + 1
    assert packing.pack_sequences(packing.cut_pieces(empty, path)).count() == 0


def test_token_ids_of_unusual_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    made_up = ["20\u00a0euros", "a\u3000b c", "one<|endoftext|>two", "x <|startoftext|> y", "<|ENDOFTEXT|>", "\u2028", "p\u0085q\x1cr", "plain words", ""]
    raw = [x.encode() for x in made_up]
    ids, first = packing._Encoder(path).encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    tokenizer = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [tokenizer.encode(x, add_special_tokens=False).ids for x in made_up]


def test_pieces_that_do_not_fit_together_stay_in_small_groups(spark, monkeypatch):
    plain = packing._pack_group

    def watched(*args):
        run = plain(*args)

        def checked(rows):
            assert len(rows) <= 500
            return run(rows)

        return checked

    monkeypatch.setattr(packing, "_GROUP_ROWS", 500)
    monkeypatch.setattr(packing, "_pack_group", watched)
    pieces = spark.range(3000).selectExpr("id doc_id", "0 piece", "0L start", "if(id % 3 = 0, 100L, 3900L) length")
    rows = packing.pack_sequences(pieces).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 3000
    assert len({r.sequence_id for r in rows}) <= 2020


def test_many_underfull_bins_are_packed_in_time():
    assert len(packing.pack([3900] * 15_000, 4096)) == 15_000


def test_local_search_empties_a_bin():
    assert len(packing.pack([60, 60, 40, 40, 50, 50], 100)) == 3


def test_reordered_benchmark_items_are_found(spark, empty):
    item = "the quick brown fox jumps over a lazy dog while seven wise owls watch from the old tree"
    split = item.split()
    rows = [(1, "so " + item.upper() + "! indeed"), (2, " ".join([*split[9:], "and", *split[:9]])), (3, " ".join(split[:9])), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "tiny one")], "item_id bigint, text string")
    got = leaks.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.tiles) for r in got} == {(1, 7, 1), (2, 7, 2)}
    assert leaks.find_leaks(empty, benchmark).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [1.0])]
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id % 20 = 0").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    hits = sum(r.vec_id in np.argsort(-near[r.query_id])[:5] for r in got)
    assert len(got) == 150 and hits >= 0.9 * 150
    assert all(abs(r.score - near[r.query_id, r.vec_id]) < 1e-12 for r in got)


def test_shards_are_even_and_gapless(docs, empty):
    got = sharding.shuffle_into_shards(docs, 7, blocks=16).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.shuffle_into_shards(empty, 7).count() == 0


def test_whole_documents_reach_their_shard(spark, sf0001, monkeypatch):
    deal, dealt = sharding.shuffle_into_shards, []
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda rows, *args: dealt.append(rows.columns) or deal(rows, *args))
    got = {r.doc_id: r.text_crc32 for r in reports.document_shards(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert dealt == [docs.columns]
    assert got == {r.doc_id: zlib.crc32((r.text or "").encode()) for r in docs.collect()}


def test_url_rules(spark):
    rows = [(1, "http://A.Example.COM/de/x?y"), (2, "http://example.com/en"), (3, None), (4, "no address"), (5, "http://badexample.com/de/")]
    rows += [(10 + i, f"http://pills.example.com/de/{i}") for i in range(30)] + [(99, "http://pills.example.org/fr/1")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages, {"example.com/de/": "block", "example.com/en": "allow"}).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.com", "/de/x", "example.com/de/", "block")
    assert [(got[i].rule, got[i].verdict) for i in (2, 99)] == [("example.com/en", "allow"), (None, "block")]
    assert [(got[i].host, got[i].path, got[i].verdict) for i in (3, 4)] == [("", "", "allow")] * 2
    assert got[5].rule is None


def test_languages_and_toxicity_of_held_out_rows(spark, data_root):
    folder = data_root / "sf0.01"
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    prototypes = language.learn_languages(docs.filter("doc_id % 3 != 0"))
    found = language.detect_language(docs.filter("doc_id % 3 = 0").withColumnRenamed("source", "score"), prototypes)
    right = found.selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r.lang_pred for r in language.detect_language(odd, prototypes).collect()} == {"und"}
    labels = spark.read.parquet(str(folder / "labels.parquet"))
    model = toxicity.learn_toxicity(docs, labels.filter("doc_id % 4 != 0"))
    scored = toxicity.score_toxicity(docs, model).join(labels, "doc_id").filter("doc_id % 4 = 0")
    assert scored.selectExpr("avg(cast((toxicity >= 0.5) = (toxic = 1) as int))").first()[0] > 0.9
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    none = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(odd, none).count() == 3
