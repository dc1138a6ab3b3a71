"""Tests for customer identity resolution. All names and addresses are synthetic."""

import random
from collections import defaultdict
from itertools import pairwise

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.identity import build_identity_clusters
from tallyhouse.sources.schemas import LONG, build_schema
from tests.support import make_table_from_tuples, shown


def test_connected_components_match_reference(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 9000), 700)
    edges = list(pairwise(chain))
    edges += [(-1, leaf) for leaf in range(-300, -1)]
    edges += [(rng.randrange(400), rng.randrange(400, 800)) for _ in range(330)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = make_table_from_tuples(
        spark, build_schema(src=LONG, dst=LONG), "src dst", *edges, *edges[:50]
    )
    actual = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        actual[component].append(node)
    expected = {tuple(sorted(members)) for members in component_by_node.values()}
    assert {tuple(sorted(nodes)) for nodes in actual.values()} == expected


def test_accounts_link_on_email_or_name_and_birth_date(spark):
    birth_date = "1990-01-01"
    orders = make_table_from_tuples(
        spark,
        "order_details",
        "cust_num cust_email cust_first_name cust_last_name cust_birth_date order_total",
        (3, " Ann@Example.com", None, None, None, 1),
        (2, "ann@example.com ", None, None, None, 2),
        (2, None, "Ann", "Lee", birth_date, 2),
        (1, None, " ANN", "lee ", birth_date, None),
        (4, "no-at", "Guest", "Lee", birth_date, None),
        (5, "no-at", "guest", "Lee", birth_date, 9),
        (6, None, "An", "nLee", birth_date, 9),
        (7, None, "Ánn", "Lee", birth_date, 9),
        (None, "ann@example.com", None, None, None, 100),
    )
    assert shown(build_identity_clusters(orders)) == [
        *((cust_num, 1, 3, "5.00") for cust_num in (1, 2, 3)),
        (4, 4, 1, "0.00"),
        *((cust_num, cust_num, 1, "9.00") for cust_num in (5, 6, 7)),
    ]


def test_match_key_shared_by_over_twenty_accounts_is_treated_as_placeholder(spark):
    accounts = [
        (n, "family@example.com" if n < 20 else "none@example.com") for n in range(41)
    ]
    orders = make_table_from_tuples(
        spark, "order_details", "cust_num cust_email", *accounts, *accounts
    )
    assert shown(build_identity_clusters(orders).groupBy("cluster_size").count()) == [
        (1, 21),
        (20, 20),
    ]
