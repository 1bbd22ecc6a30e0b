"""Small made-up documents that the corpus tests share."""

import random

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """A documents table with the given texts, ids counting from 0, and columns that operators use as names themselves."""
    rows = [(i, t, "en", (sources or {}).get(i, f"s{i % 3}"), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).selectExpr("*", "'x' as row", "1 as n", "'y' as value", "2 as w", "3 as at")


def prose(seed, n, width=7):
    """``n`` random words, a line break after every ``width`` sentences or so."""
    r = random.Random(seed)
    out = []
    for i in range(n):
        out.append("".join(r.choice("abcdeioru") for _ in range(r.randint(2, 8))))
        if i % 11 == 10:
            out[-1] += ".\n" if i % (11 * width) == 10 else "."
    return " ".join(out)
