"""Source divergence against a plain sum over all terms. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from skyledger.llm import divergence


def summed_directly(rows, least, top):
    held, docs, totals = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in terms]
        held[lang or "", source or ""].update(terms)
        totals[lang or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang in totals:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        sources = {s: shares(c) for (name, s), c in held.items() if name == lang}
        whole = shares(totals[lang])
        for source, p in sources.items():
            apart = [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in sources.items() if other != source]
            terms = [(p[t] - whole[t], t) for t in kept if held[lang, source][t] and p[t] > whole[t]]
            for part, items, limit in (("pair", apart, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items[:limit])]
    return sorted(found)


def test_source_divergence_matches_plain_sums(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcÉß李X", k=draw.randint(1, 3))) for _ in range(150)]
    rows = [(draw.choice([" ", "-", "7"]).join(draw.choices(words[:draw.choice([20, 150])], k=draw.randint(0, 40))),
             draw.choice(["en", "en", "de", None]), draw.choice(["a", "a", "a", "b", "c", "ä", None, "d"])) for _ in range(600)]
    rows += [(None, "en", "silent"), ("", "fr", "one"), ("only here", "fr", None), ("alone", "xx", "x")] + [rows[0]] * 40
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    for least, top in ((6, 5), (30, 50)):
        got = divergence.source_divergence(docs, least, top)
        assert sorted(map(tuple, got.collect())) == summed_directly(rows, least, top)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_large_counts_stay_exact(spark):
    share = spark.range(1).select(divergence._share("30000000000000", "90000000000001", "7")).first()[0]
    assert share == 1 + 10**9 * (3 * 10**13 + 5) // (9 * 10**13 + 1 + 35)
