"""Ranked documents against a plain Python version of the score."""

import math
import re
from collections import Counter

import pytest
from rows import documents, prose

from cdplake.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, k=20):
    own = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in own if c), sum(c.total() for _, c in own)
    df = Counter(t for _, c in own for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in own:
            m = 75 + 25 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


TEXTS = [prose(i % 90, 60 + i % 7 * 40) for i in range(400)] + [None, "", "?!", "ÉTÉ à la été", "Ab aB 12", "x " * 30_000]
ITEMS = [(i, " ".join(prose(i, 60).split()[5:30])) for i in range(30)] + [(30, None), (31, ""), (32, "ab ab AB 12"), (33, "nowhere"), (34, "Été x")]


@pytest.mark.parametrize("bundle, group, per_pass, owners", [(256, 8192, 4096, 4), (7, 50, 4096, 3), (256, 100, 10, 1)])
def test_rankings_equal_brute_force(spark, monkeypatch, bundle, group, per_pass, owners):
    for name, value in (("BUNDLE", bundle), ("GROUP", group), ("ITEMS", per_pass)):
        monkeypatch.setattr(ranking, name, value)
    items = spark.createDataFrame([(i, t, 1, 2) for i, t in [*ITEMS, ITEMS[0]]], "item_id int, text string, item int, rank int")
    got = ranking.rank_items(documents(spark, TEXTS), items, owners=owners)
    assert sorted(map(tuple, got.collect())) == expected(list(enumerate(TEXTS)), ITEMS)


def test_repeated_missing_and_no_rows(spark):
    docs = documents(spark, ["a b", "a b", "a", "c d e"]).selectExpr("nullif(doc_id, 2) as doc_id", "text")
    items = spark.createDataFrame([(1, "a"), (2, "a b")], "item_id int, text string")
    got = ranking.rank_items(docs.union(docs), items, k=4).orderBy("item_id", "rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in got] == [(1, 1, None), (1, 2, None), (1, 3, 0), (1, 4, 0), (2, 1, 0), (2, 2, 0), (2, 3, 1), (2, 4, 1)]
    assert ranking.rank_items(docs.limit(0), items).count() == ranking.rank_items(docs, items.limit(0)).count() == 0
