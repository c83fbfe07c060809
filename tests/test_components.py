from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rxaudit.operators.components import connected_components


def _least_reachable(pairs):
    label = {n: n for p in pairs for n in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(label[a], label[b])
            changed |= label[a] != m or label[b] != m
            label[a] = label[b] = m
    return label


def _components(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "x long, y long"), "x", "y").collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1] for r in rows}


def test_long_chain_settles_on_its_least_node(spark):
    pairs = [(i, i + 1) for i in range(5, 45)] + [(100, 101), (7, 7), (7, None)]
    got = _components(spark, pairs)
    assert got == {**{i: 5 for i in range(5, 46)}, 100: 100, 101: 100}


def test_no_edges(spark):
    assert _components(spark, [(3, 3), (None, 4)]) == {}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=14))
def test_matches_brute_force(spark, pairs):
    linked = [p for p in pairs if p[0] != p[1]]
    assert _components(spark, pairs) == _least_reachable(linked)
