"""Connected components on chains, stars and odd links."""

from __future__ import annotations

from lakekit.operators.components import connected_components


def test_long_chain_needs_few_rounds(spark):
    links = [(i, i + 1) for i in range(1, 1000)] + [(2000, 2001), (5000, 5000), (None, 7)]
    rounds = []
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), rounds).collect()}
    assert got == {i: 1 for i in range(1, 1001)} | {2000: 2000, 2001: 2000}
    assert rounds[0] <= 30


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
