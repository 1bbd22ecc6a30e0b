"""Brute-force statements of the upsert rule in plain Python, used to check the Spark operators.

Rule: an identity no change touches keeps all its stored rows; a touched one
keeps one row with the greatest (version, null lowest; then commit).  Rows that
tie on both are all acceptable winners.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd


def _canon(v):
    if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_canon(v) for v in r) for r in pdf[list(cols)].astype(object).itertuples(index=False)]


def rank(version, commit):
    return (version is not None, version or 0, commit)


def expected_upsert(base: list[tuple], changes: list[tuple], cols, identity, order="_date_created"):
    """``base`` and ``changes`` are (row tuple, commit) pairs; returns
    {identity: ("keep", [rows]) or ("one", [acceptable rows])}."""
    ki = [cols.index(k) for k in identity]
    vi = cols.index(order)
    groups = defaultdict(lambda: {"base": [], "all": [], "touched": False})
    for row, c in base:
        g = groups[tuple(row[i] for i in ki)]
        g["base"].append(row)
        g["all"].append((row, c))
    for row, c in changes:
        g = groups[tuple(row[i] for i in ki)]
        g["touched"] = True
        g["all"].append((row, c))
    out = {}
    for k, g in groups.items():
        if not g["touched"]:
            out[k] = ("keep", sorted(g["base"], key=repr))
        else:
            best = max(rank(r[vi], c) for r, c in g["all"])
            out[k] = ("one", [r for r, c in g["all"] if rank(r[vi], c) == best])
    return out


def check_upsert(result: list[tuple], expected, cols, identity):
    ki = [cols.index(k) for k in identity]
    got = defaultdict(list)
    for r in result:
        got[tuple(r[i] for i in ki)].append(r)
    assert set(got) == set(expected), (len(set(got) ^ set(expected)), list(set(got) ^ set(expected))[:3])
    for k, (kind, rows) in expected.items():
        if kind == "keep":
            assert sorted(got[k], key=repr) == rows, k
        else:
            assert len(got[k]) == 1 and got[k][0] in rows, (k, got[k], rows[:2])
