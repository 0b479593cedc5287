"""Connected components of graphs whose shape or order slows simple methods down."""

import random
from pathlib import Path

from cohortkit.operators.graph import connected_components, linked_components
from cohortkit.runtime import checkpoint_root


def _rounds(spark):
    return len(list(Path(checkpoint_root(spark).removeprefix("file:")).glob("components-*/round-*")))


def test_long_chains_settle_in_few_rounds(spark):
    shuffled = list(range(1000))
    random.Random(5).shuffle(shuffled)
    before = _rounds(spark)
    found = linked_components(spark.createDataFrame(list(zip(shuffled, shuffled[1:])), "a long, b long")).collect()
    assert len(found) == 1000 and {r.component for r in found} == {0}
    assert _rounds(spark) - before <= 12


def test_nodes_that_share_a_key_are_linked(spark):
    rows = [("b", "x"), ("a", "x"), ("c", "y"), ("b", "y"), ("d", "z"), ("d", "z"), (None, "x"), ("e", None)]
    found = connected_components(spark.createDataFrame(rows, "node string, key string")).collect()
    assert {(r.node, r.component) for r in found} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")}
    assert linked_components(spark.createDataFrame([], "a long, b long")).count() == 0
