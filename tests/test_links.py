"""Groups of linked nodes, and the persons behind profiles, against a plain search."""

import random

import pytest

from cdplake.operators.links import linked_groups
from cdplake.plans.profiles import persons


def groups_of(pairs):
    """Node to the set of all nodes that its links reach."""
    group = {}
    for a, b in pairs:
        both = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(both, both))
    return group


def shapes():
    r = random.Random(4)
    yield "chain", [(f"c{i}", f"c{i + 1}") for i in range(700)]
    yield "star", [("hub", f"s{i}") for i in range(3000)]
    yield "random", [(f"r{r.randrange(900)}", f"r{r.randrange(900)}") for _ in range(500)]
    yield "loops and repeats", [("x", "x"), ("y", "z"), ("z", "y"), ("y", "z")]
    yield "none", []


@pytest.mark.parametrize("pairs", [p for _, p in shapes()], ids=[name for name, _ in shapes()])
def test_groups_equal_a_plain_search(spark, pairs):
    want = groups_of((a, b) for a, b in pairs if a != b)
    found = linked_groups(spark.createDataFrame(pairs + [(None, "x"), ("x", None)], "a string, b string")).collect()
    assert len(found) == len(want) == len({r["node"] for r in found})
    for node in found:
        assert node["root"] in want[node["node"]]
    assert len({r["root"] for r in found}) == len({min(g) for g in want.values()})


def test_profiles_that_share_identifiers_are_one_person(spark):
    # made-up identifiers: a chain over three values, a value that many share, and values that join nothing
    held = [("10", "mail", "p"), ("9", "phone", "p"), ("9", "mail", "q"), ("8", "mail", "q"), ("7", "mail", "Q"), ("6", "mail", " q"), ("5", "mail", ""), ("4", "mail", ""),
            ("3", "mail", None), ("2", "mail", None), ("10", "mail", "p")] + [(f"m{i:03d}", "mail", "office") for i in range(500)]
    identities = spark.createDataFrame(held, "_id string, _type string, _value string")
    ids = spark.createDataFrame([(i,) for i in {h[0] for h in held} | {"alone"}], "_id string")
    got = {r["_id"]: (r["person_id"], r["profiles"]) for r in persons(ids, identities).collect()}
    assert got.pop("10") == got.pop("9") == got.pop("8") == ("10", 3)
    assert all(got.pop(f"m{i:03d}") == ("m000", 500) for i in range(500))
    assert got == {i: (i, 1) for i in ("7", "6", "5", "4", "3", "2", "alone")}
