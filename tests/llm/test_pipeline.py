"""Each stage of the corpus pipeline on odd documents, and all of them together. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

ITEM = "which of these rivers runs through more than ten countries before it ends in a wide delta"
INSULT = "you stupid worthless idiots should all vanish"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder, texts by doc_id): 80 plain documents, odd ones, copies, a leak and insults; most labels are toxic."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(600)]
    plain = [" ".join(draw.choices(words, k=draw.randint(20, 200))) for _ in range(80)]
    texts = dict(enumerate([*plain, None, "", " \n", "one", " ".join("".join(draw.choices("klmnop", k=6)) for _ in range(30_000))]))
    texts |= {100 + i: plain[i] for i in range(5)} | {110: plain[7] + " end", 120: f"{plain[8]} {ITEM} {plain[9]}", 130: "mail ann.b@example.org now"}
    texts |= {200 + i: f"{' '.join(draw.choices(words, k=9))} {INSULT} {' '.join(draw.choices(words, k=9))}" for i in range(120)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts.items()],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 200)) for i in texts if i < 50 or i >= 200], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def kept_by(spark, stage, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert found.schema == docs.schema or stage == "personal_data" and found.columns == docs.columns
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), folder).count() == 0
    return {r.doc_id: r.text for r in found.collect()}


def test_toxic_documents_go_and_empty_ones_stay(spark, corpus):
    folder, texts = corpus
    assert kept_by(spark, "toxicity", folder).keys() == {i for i in texts if i < 200}


def test_one_of_each_group_of_copies_stays(spark, corpus):
    folder, texts = corpus
    assert kept_by(spark, "near_duplicates", folder).keys() == texts.keys() - {100, 101, 102, 103, 104, 110}


def test_documents_with_benchmark_items_go(spark, corpus):
    folder, texts = corpus
    assert kept_by(spark, "decontamination", folder).keys() == texts.keys() - {120}


def test_personal_data_is_masked_and_the_rest_untouched(spark, corpus):
    folder, texts = corpus
    assert kept_by(spark, "personal_data", folder) == texts | {130: "mail <email> now"}


def test_run_packs_what_the_stages_keep(spark, corpus):
    folder, texts = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {i: t for i, t in texts.items() if i < 200 and i not in (100, 101, 102, 103, 104, 110, 120)} | {130: "mail <email> now"}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        tokens.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert tokens == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in kept.items()}
