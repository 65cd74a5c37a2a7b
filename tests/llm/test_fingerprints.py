"""Fingerprints, prefix hashes and row succession. All texts are made up for the tests."""

import random

import pytest

from skyledger.llm import fingerprints, reports, succession
from skyledger.llm.fingerprints import common_extension, prefixes, same_span, text_fingerprint, text_likeness


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefgß", k=draw.randint(1, 8))) for _ in range(n))


def test_spans_and_extensions_match_direct_comparison():
    draw = random.Random(1)
    for _ in range(400):
        a, b = (bytes(draw.choices(b"\0ab", k=draw.randint(0, 30))) for _ in range(2))
        i, j = draw.randint(0, len(a)), draw.randint(0, len(b))
        n = draw.randint(0, min(len(a) - i, len(b) - j))
        assert same_span(prefixes(a), i, prefixes(b), j, n) == (a[i:i + n] == b[j:j + n])
        while n < min(len(a) - i, len(b) - j) and a[i:i + n + 1] == b[j:j + n + 1]:
            n += 1
        while a[i:i + n] != b[j:j + n]:
            n -= 1
        assert common_extension(prefixes(a), i, prefixes(b), j) == n


def test_extension_across_pieces():
    text = prose(random.Random(2), 90_000).encode()
    a, b = prefixes(text), prefixes(b"<" + text[:400_000] + b"!")
    assert common_extension(a, 0, b, 1) == 400_000


@pytest.mark.parametrize("words", [40, 400, 100_000])
def test_likeness_follows_the_shared_part(words):
    draw = random.Random(words)
    text, other = prose(draw, words), prose(draw, words)
    own = text_fingerprint(text.encode())
    assert text_likeness(own, text_fingerprint(text.encode())) == 1
    assert text_likeness(own, text_fingerprint(other.encode())) < 0.1
    for part in (0.5, 0.75, 0.9):
        cut = int(len(text) * part)
        for edited in (text[:cut] + other[cut:], text[:cut // 2] + other[:len(text) - cut] + text[len(text) - cut + cut // 2:]):
            found = text_fingerprint(edited.encode())
            assert text_likeness(own, found) == text_likeness(found, own) <= part + 0.1
            assert text_likeness(own, found) > part - 0.25
    moved = text[len(text) // 2:] + text[:len(text) // 2]
    assert text_likeness(own, text_fingerprint(moved.encode())) > 0.65


def test_repeated_lines_and_empty_texts():
    text = ("the same line again\n" * 200).encode()
    assert 0.6 < text_likeness(text_fingerprint(text), text_fingerprint(text[:3000] + b"x" * 1000)) <= 0.75
    assert text_likeness(text_fingerprint(b""), text_fingerprint(b"")) == 1
    assert text_likeness(text_fingerprint(b""), text_fingerprint(b"a")) == 0


def test_next_rows(spark):
    draw = random.Random(3)
    keys = [None, -2**63, 2**63 - 1, 2**62, 2**62 + 1, 5, 5, 5, *draw.choices(range(10**12), k=900)]
    rows = [(k, f"{draw.random()}") for k in keys]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    ordered = sorted(row for row in rows if row[0] is not None)
    expected = [(*row, ordered[(i + 1) % len(ordered)][1]) for i, row in enumerate(ordered)]
    assert sorted(map(tuple, succession.with_next(frame, "doc_id", "text").collect())) == expected
    assert succession.with_next(frame.limit(0), "doc_id", "text").count() == 0
    single = frame.filter("doc_id = 9223372036854775807")
    assert [(r.text == r.next_value) for r in succession.with_next(single, "doc_id", "text").collect()] == [True]


def test_fingerprinted_documents(spark, scratch_dir):
    draw = random.Random(4)
    texts = [None, "", "ab", "ß" * 9, *(prose(draw, draw.randint(1, 300)) for _ in range(60))]
    rows = [(7 * i, x, "text", 1) for i, x in enumerate(texts + texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, next_value string, range int").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in reports.fingerprinted_documents(spark, scratch_dir).collect()}
    assert len(found) == len(rows)
    by_text = {(row[1] or ""): found[row[0]].fingerprint for row in rows}
    assert all(found[row[0]].fingerprint == by_text[row[1] or ""] for row in rows) and len(set(by_text.values())) == len(by_text)
    for i, row in enumerate(rows):
        text, after = row[1] or "", rows[(i + 1) % len(rows)][1] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert found[row[0]].edited_fingerprint == text_fingerprint(edited.encode())
        assert found[row[0]].n_chars == len(text)
