"""Pack tokenized documents into training sequences of fixed length.

Pieces are first placed best fit, longest first. A local search over the bins
that are over 2 % empty then moves pieces, or swaps one for one or two for one,
whenever that raises the sum of squared fills; bins empty out and vanish.
Bins that stay underfull are packed again in fewer groups of the same size, as
long as that leaves at most half of their pieces. Otherwise the lengths do not
fit together any better, and the bins stay as they are.
"""

from __future__ import annotations

import json
import unicodedata
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.words import among, slices, word_hashes
from skyledger.session import new_work_dir

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACED = "doc_id bigint, piece int, length bigint, sequence_id bigint, offset bigint, done boolean"
_GROUP_ROWS = 50_000
_GROUP_IDS = 1 << 20
_SLACK = 0.02
_SEARCHED_BINS = 128
_KNOWN_CHUNKS = 600_000


class _Encoder:
    """Token ids of whole text columns, for a BPE tokenizer file with word ends.

    Gives the ids of the tokenizers library, several times faster: tokens never span
    white space, so every distinct chunk between spaces is encoded once, unknown ones
    together, and looked up by its hash afterwards. Chunks that hold an added token,
    such as an end mark, or white space beyond ASCII go through the library itself.
    """

    def __init__(self, path: str):
        with open(path) as file:
            settings = json.load(file)
        vocabulary = settings["model"]["vocab"]
        self.whole = Tokenizer.from_file(path)
        self.special = regex.compile("|".join([r"[^\S\n]", *(regex.escape(x["content"]) for x in settings["added_tokens"])]))
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): i
                 for token, i in vocabulary.items() if not token.startswith("<|")}
        self.bpe = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]
        self.word = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        special = [i for i, chunk in enumerate(chunks) if self.special.search(chunk)] if self.special.search("\n".join(chunks)) else []
        exact = [x.ids for x in self.whole.encode_batch([chunks[i] for i in special], add_special_tokens=False)]
        for i in special:
            chunks[i] = ""
        text = unicodedata.normalize("NFC", "\n".join(chunks)).replace("\u03a3", "\u03c3").lower()
        lines = self.word.sub(r"\g<0> ", text)
        found = np.array(self.bpe.encode_ordinary(lines + "\n"), np.uint32)
        ends = np.flatnonzero(found == self.line_end)
        starts = np.append(0, ends[:-1] + 1)
        lengths = ends - starts
        starts[special] = len(found) + np.cumsum([0, *map(len, exact)])[:-1]
        lengths[special] = [len(x) for x in exact]
        found = np.concatenate([found, *(np.array(x, np.uint32) for x in exact)])
        order = np.argsort(both := np.append(self.hashes, hashes))
        self.starts = np.append(self.starts, starts + len(self.ids))[order]
        self.lengths = np.append(self.lengths, lengths)[order]
        self.hashes, self.ids = both[order], np.append(self.ids, found)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, index of each text's first id and the total)."""
        words, first, begins = word_hashes(data, offsets, places=True)
        order = np.argsort(words)
        new = np.append(True, words[order[1:]] != words[order[:-1]])[:len(words)]
        distinct, example = words[order[new]], order[new]
        if len(self.hashes) + len(distinct) > _KNOWN_CHUNKS:
            self.forget()
        unknown = ~among(distinct, self.hashes)
        if unknown.any():
            raw = data.tobytes()
            tails = np.append(begins[1:], len(raw))
            row_end = offsets[np.searchsorted(offsets, begins[example[unknown]], "right")]
            spans = zip(begins[example[unknown]].tolist(), np.minimum(tails[example[unknown]], row_end).tolist())
            self.learn(distinct[unknown], [raw[a:b].strip(b" \t\n\v\f\r").decode() for a, b in spans])
        which = np.empty(len(words), np.int64)
        which[order] = np.searchsorted(self.hashes, distinct)[np.cumsum(new) - 1]
        lengths = self.lengths[which]
        total = np.append(0, np.cumsum(lengths))
        places = np.arange(total[-1]) + np.repeat(self.starts[which] - total[:-1], lengths)
        return self.ids[places], total[first]


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts, append end_id, and cut those over capacity.

    docs needs doc_id and text (null: empty). Returns doc_id, piece (from 0),
    start (ids before it), length and ids (as little-endian 32-bit numbers).
    The tokenizer file must be at the same path on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                ids, first = encoder.encode(data, offsets)
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                first = first + np.arange(len(first))
                found = []
                for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), first.tolist(), first[1:].tolist()):
                    for piece, at in enumerate(range(a, b, capacity)):
                        part = ids[at:min(b, at + capacity)]
                        found.append((doc_id, piece, at - a, len(part), part.tobytes()))
                types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _PIECES)


def pack(lengths: list[int], capacity: int, rounds: int = 20) -> list[list[int]]:
    """Bins (lists of indexes into lengths) of at most capacity, as few as the search finds."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], -1))
        left, b = room.pop(at) if at < len(room) else (capacity, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(i)
        if left > lengths[i]:
            insort(room, (left - lengths[i], b))
    underfull = [bins[b] for left, b in room if left > capacity * _SLACK]
    closed = [b for left, b in room if left <= capacity * _SLACK]
    full = [bins[b] for b in sorted({*range(len(bins))} - {b for _, b in room}) + closed]
    underfull.sort(key=lambda x: sum(lengths[i] for i in x))
    parts = -(-len(underfull) // _SEARCHED_BINS)
    return full + [x for part in range(parts) for x in _searched(underfull[part::parts], lengths, capacity, rounds)]


def _searched(underfull: list[list[int]], lengths: list[int], capacity: int, rounds: int) -> list[list[int]]:
    """The bins that remain after local search among them, which takes time with the square of their number."""
    for _ in range(rounds):
        underfull.sort(key=lambda x: sum(lengths[i] for i in x))
        before = [sum(lengths[i] for i in x) for x in underfull]
        for k, small in enumerate(underfull):
            _feed(small, underfull[k + 1:], lengths, capacity)
        underfull = [x for x in underfull if x]
        if [sum(lengths[i] for i in x) for x in underfull] == before:
            break
    return underfull


def _feed(small: list[int], others: list[list[int]], lengths: list[int], capacity: int) -> None:
    """Raise squared fill by moving or swapping pieces of an underfull bin into fuller ones."""
    fill = sum(lengths[i] for i in small)
    for other in reversed(others):
        gap = capacity - sum(lengths[i] for i in other)
        if not gap:
            continue
        best = (0, (), ())
        for a, i in enumerate(small):
            gives = [(lengths[i], (i,))] + [(lengths[i] + lengths[j], (i, j)) for j in small[a + 1:]]
            for size, give in gives:
                for back_size, take in [(0, ())] + [(lengths[j], (j,)) for j in other]:
                    gain = size - back_size
                    if best[0] < gain <= gap and (gain > 0 and sum(lengths[x] for x in other) + gain > fill):
                        best = gain, give, take
        if best[0]:
            _, give, take = best
            small[:] = [i for i in small if i not in give] + list(take)
            other[:] = [i for i in other if i not in take] + list(give)
            fill -= best[0]
        if not small:
            return


def _pack_group(capacity: int, first_id: int):
    """Pack one group; `done` is false for bins that the next level should pack again."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].tolist()
        order, offsets, numbers, done = [], [], [], []
        for number, members in enumerate(pack(lengths, capacity), first_id + int(rows["part"][0]) * _GROUP_IDS):
            at, fill = 0, sum(lengths[i] for i in members)
            for i in members:
                order.append(i)
                offsets.append(at)
                numbers.append(number)
                done.append(fill >= capacity * (1 - _SLACK))
                at += lengths[i]
        return rows.iloc[order].assign(sequence_id=numbers, offset=offsets, done=done)[
            ["doc_id", "piece", "length", "sequence_id", "offset", "done"]]

    return run


def pack_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place pieces (cut_pieces) into sequences of at most capacity tokens.

    Adds sequence_id (any distinct numbers) and offset (gapless from 0 within a
    sequence). Every piece is placed once; full ones have a sequence to themselves.
    Other columns, such as the ids, stay with their piece: pieces are stored once in
    columns, so that only their lengths are read until all have a place.
    """
    spark, folder = pieces.sparkSession, new_work_dir(pieces.sparkSession, "pieces")
    pieces.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(pieces.schema).parquet(folder)
    full = pieces.filter(F.col("length") >= capacity).select(
        "doc_id", "piece", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).checkpoint()
    rest = pieces.filter(F.col("length") < capacity).select("doc_id", "piece", "length")
    placed, waiting, level, next_id = full, rest.count(), 0, 0
    while waiting:
        # hashing deals unevenly, so groups are planned a tenth smaller than they may be
        groups = 1 if waiting <= _GROUP_ROWS else -(-waiting * 10 // (_GROUP_ROWS * 9))
        packed = (rest.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(groups)))
                  .groupBy("part").applyInPandas(_pack_group(capacity, next_id), _PLACED).checkpoint())
        left = packed.filter("not done").count() if groups > 1 else 0
        again = 0 < left <= waiting // 2
        placed = placed.unionByName((packed.filter("done") if again else packed).select("doc_id", "piece", "sequence_id", "offset"))
        if not again:
            break
        rest, waiting, level = packed.filter("not done").select("doc_id", "piece", "length"), left, level + 1
        next_id += groups * _GROUP_IDS
    return pieces.join(placed, ["doc_id", "piece"])
