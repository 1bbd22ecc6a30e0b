"""Groups of near-duplicates against brute force."""

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from rows import documents, prose

from cdplake.llm.components import components
from cdplake.llm.similarity import near_duplicates, parities, plausible


def groups(texts):
    """Component of each text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def edited(text, n, r):
    w = text.split(" ")
    for _ in range(n):
        w[r.randrange(len(w))] = f"new{r.randrange(10**6)}"
    return " ".join(w)


def test_groups_equal_brute_force(spark):
    r = random.Random(2)
    base = [prose(i, 60 + 20 * i) for i in range(8)]
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", *base, prose(30, 30_000)]
    texts += [edited(base[i % 8], r.randrange(9), r) for i in range(500)]  # similarities on both sides of the bound
    texts += [edited(t, r.randrange(4), r) for t in r.sample(texts[20:], 100)] + base[:3] * 20 + [base[7] + " " + base[6]]
    got = near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == groups(texts)


def test_groups_of_odd_rows(spark):
    docs = documents(spark, [prose(1, 50), prose(1, 50), "a b", None])
    docs = docs.union(docs).union(docs.selectExpr("cast(null as long) as doc_id", *docs.columns[1:]))
    got = near_duplicates(docs).collect()
    assert len(got) == 12
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(0, 0), (1, 0), (2, 2), (3, 3), (None, 0), (None, 2), (None, None)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (300, 200)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(51)} | {(100 + i, 100) for i in range(30)} | {(200, 200), (300, 200)}


def test_parities_lose_no_link():
    r = np.random.default_rng(1)
    sets = []
    for _ in range(150):
        base = np.unique(r.integers(-2**62, 2**62, int(r.integers(4, 400))))
        cut, more = r.integers(0, len(base) // 4 + 1), r.integers(0, len(base) // 5 + 1)
        sets += [base, np.unique(np.append(base[cut:], r.integers(-2**62, 2**62, int(more))))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array([len(s) for s in sets], pa.int32()), pa.array(sets, pa.list_(pa.int64()))], ["node", "n", "shingles"])
    rows = next(parities([batch])).to_pandas().assign(hub=0, i=0, j=0, root=range(300))
    out = plausible(pd.concat([rows[rows["node"] % 2 == 0].assign(missed=True), rows.assign(missed=False)], ignore_index=True))
    got, need = set(zip(out["node"], out["missed"])), set()
    for a in range(0, 300, 2):
        for b in range(300):
            common = len(np.intersect1d(sets[a], sets[b]))
            if a != b and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                need |= {(a, True), (b, False)}
    assert need and need <= got and len(got) < 400
