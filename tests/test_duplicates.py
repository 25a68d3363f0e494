import random
from collections import Counter
from itertools import combinations, pairwise

from tests.support import assert_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import literal_frame
from tillhouse.plans.customers import duplicate_customer_groups


def reference_components(edges) -> dict[int, int]:
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    while mismatched_edges := [
        (a, b) for a, b in edges if labels.get(a) != labels.get(b)
    ]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_handles_chain_star_self_loop_and_duplicate_edges(spark):
    chain = random.Random(5).sample(range(-100, 100), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 560)), (7000, 7000)]
    edges += [(2001, 2000), (2000, 2001)]
    components_df = connected_components(
        literal_frame(spark, edges, "a bigint, b bigint")
    )
    assert_rows(components_df, reference_components(edges).items())


def test_duplicate_groups_match_pairwise_comparison(spark, awkward, awkward_rows):
    def is_match(left: str, right: str) -> bool:
        return left.strip(" ").lower() == right.strip(" ").lower() != ""

    edges = [
        (a[0], b[0])
        for a, b in combinations(awkward_rows["customers"], 2)
        if is_match(a[2], b[2]) or (is_match(a[1], b[1]) and is_match(a[3], b[3]))
    ]
    groups = reference_components(edges)
    sizes = Counter(groups.values())
    assert len(sizes) > 1
    expected = [(customer, group, sizes[group]) for customer, group in groups.items()]
    assert_rows(duplicate_customer_groups(spark, awkward), expected)


def test_customers_matching_only_on_name_are_not_duplicates(spark, corner):
    assert duplicate_customer_groups(spark, corner).isEmpty()
