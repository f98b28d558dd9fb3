import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyspan.kernels.components import component_roots
from tallyspan.operators.components import connected_components
from tests.support.frames import make_df


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_root_is_smallest_node_in_component(edges):
    roots = list(range(20))
    for a, b in edges * 20:
        roots[a] = roots[b] = min(roots[a], roots[b])
    assert component_roots(20, *np.array(edges, int).reshape(-1, 2).T).tolist() == roots


def test_chain_and_star_graphs_exceeding_task_capacity(spark, cramped):
    chain = [(i, i + 1) for i in range(300)]
    star = [(5000, i) for i in range(-300, -1)]
    edges_df = make_df(
        spark, [*chain, *star, (7, 8), (9000, 9000), (None, 1)], "a bigint, b bigint"
    )
    expected = {i: 0 for i in range(301)} | {i: -300 for i in (5000, *range(-300, -1))}
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())
