"""Largest inner products against brute force."""

import math
import random

from pyspark.sql import functions as F

from cdplake.llm.search import top_products, whole_vectors


def test_top_products_equal_brute_force(spark):
    r = random.Random(3)
    rows = [(i, [r.gauss(0, 1) * (1 + i % 5) / 9 for _ in range(12)], i % 3) for i in range(3000)]
    rows += [(3000 + i, list(rows[i][1]), 0) for i in range(40)]  # ties
    rows += [(4000, None, 1), (4001, [1.0, None], 1), (4002, [math.nan] * 12, 1), (4003, [math.inf] * 12, 1), (4004, [], 1), (4005, [0.5, 0.25], None)]
    rows += rows[:5]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    import numpy as np
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in sorted(i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    for per_pass in (4000, 7):
        got = top_products(vectors, vectors.where("vec_id % 100 = 0"), queries_per_pass=per_pass)
        assert sorted(map(tuple, got.collect())) == want
    few = vectors.where("vec_id < 4")
    assert top_products(few, few.where("vec_id = 0")).count() == 3
    assert top_products(few.limit(0), few.limit(0)).count() == 0


def test_negative_flat_and_very_large_products(spark):
    r = random.Random(5)
    flat = [[r.gauss(0, 1) for _ in range(12)] for _ in range(2)]
    sets = {
        "negative": [(i, [-1.0 - r.random() if i else 1.0 for _ in range(12)]) for i in range(2500)],
        "flat": [(i, [r.gauss(0, 1) * a + b for a, b in zip(*flat)]) for i in range(2500)],
        "large": [(i, [r.gauss(0, 1) * (1e9 if i % 7 else 1e3) for _ in range(3)]) for i in range(2500)]}
    import numpy as np
    for name, rows in sets.items():
        whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
        vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).repartition(3).sortWithinPartitions(F.desc("norm"))
        got = top_products(vectors, vectors.where("vec_id % 500 = 0"))
        want = []
        for q in range(0, 2500, 500):
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
            want += [(q, n, i, max(min(-s, 2**63 - 1), -2**63)) for n, (s, i) in enumerate(scores, 1)]
        if name == "large":  # ranks among scores beyond 64 bits are open
            assert {(a, b, d) for a, b, _, d in map(tuple, got.collect())} == {(a, b, d) for a, b, _, d in want}
        else:
            assert sorted(map(tuple, got.collect())) == want, name
