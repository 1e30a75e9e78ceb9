"""Tests for fund similarity, connected components and fuzzy name matching against brute-force results."""

import random
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from fundtally.operators import name_matching, similarity
from fundtally.operators.graph import connected_components
from tests.builders import make_df, make_position, make_positions_df
from tests.comparison import assert_rows_equal, collect_rows


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def holdings_frame(spark, holdings: dict[str, set]):
    return make_positions_df(
        spark,
        *(
            make_position(fund, f"S{item}")
            for fund, items in holdings.items()
            for item in items
        ),
    )


@pytest.fixture(scope="module")
def sets():
    """Return holdings by fund: variants of a few model portfolios and many duplicates, all sharing one instrument."""
    rng = random.Random(5)
    holdings = {f"Copy {i}": set(range(12)) for i in range(70)}
    for model, size in enumerate((3, 4, 7, 11, 20, 60)):
        items = set(rng.sample(range(90), size))
        for step in range(14):
            items = items ^ {
                (
                    rng.choice(sorted(items))
                    if step % 3 == 0 and len(items) > 1
                    else rng.randrange(90)
                )
            }
            holdings[f"Model {model}.{step}"] = items | {0}
    return holdings | {"Near copy": set(range(15))}


def nearly_equal(sets: dict[str, set]) -> list[tuple[str, str]]:
    eligible = sorted(fund for fund, items in sets.items() if len(items) >= 5)
    return [
        (a, b)
        for a, b in combinations(eligible, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]


def test_similar_pairs_match_brute_force(spark, sets):
    expected = [
        (2024, 3, a, b, len(sets[a] & sets[b]), jaccard(sets[a], sets[b]))
        for a, b in nearly_equal(sets)
    ]
    assert any(row[-1] == 0.8 for row in expected)
    assert_rows_equal(
        similarity.find_similar_pairs(holdings_frame(spark, sets)), expected
    )


def test_overlap_groups_are_exact_without_enumerating_dense_cluster_pairs(spark, sets):
    core = set(range(100, 130))
    dense_cluster = {f"Crowd {i}": core | {1000 + i} for i in range(150)}
    # Each of these just meets the similarity threshold with one cluster member, but not with the cluster's hub.
    borderline_funds = {
        f"Fringe {i}": set(range(106, 130)) | {1000 + i} for i in (70, 90)
    }
    sets = sets | dense_cluster | borderline_funds
    groups = find_connected_components(sets, nearly_equal(sets))
    assert groups["Fringe 70"] >= dense_cluster.keys()

    with patch.object(
        similarity, "connected_components", wraps=connected_components
    ) as components_spy:
        result = similarity.find_overlap_groups(holdings_frame(spark, sets))
    assert_rows_equal(
        result,
        [(fund, 2024, 3, min(group), len(group)) for fund, group in groups.items()],
    )
    assert (
        components_spy.call_args.args[0].count() < len(nearly_equal(dense_cluster)) / 10
    )


def test_approx_peers_have_high_recall_and_no_false_positives(spark, sets):
    eligible = sorted(fund for fund, items in sets.items() if len(items) >= 10)
    expected = {
        (a, b): score
        for a, b in combinations(eligible, 2)
        if (score := jaccard(sets[a], sets[b])) >= 0.5
    }
    result = collect_rows(similarity.find_approx_peers(holdings_frame(spark, sets)))
    assert all(score == pytest.approx(expected[a, b]) for a, b, score in result)
    missed = expected.keys() - {(a, b) for a, b, _ in result}
    assert len(result) + len(missed) == len(expected)
    assert len(missed) <= 0.02 * sum(score < 1 for score in expected.values())
    assert all(expected[pair] < 1 for pair in missed)


def test_low_similarity_pairs_are_pruned_before_exact_verification(spark):
    rng = random.Random(8)
    holdings = {f"F{fund:03}": set(rng.sample(range(300), 100)) for fund in range(200)}
    holdings["Twin"] = holdings["F000"] | {300}
    original_verify = similarity._PortfolioMatcher._verify
    candidate_counts = []

    def count_and_verify(matcher, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(matcher, candidates)

    with patch.object(similarity._PortfolioMatcher, "_verify", count_and_verify):
        assert_rows_equal(
            similarity.find_approx_peers(holdings_frame(spark, holdings)),
            [("F000", "Twin", 100 / 101)],
        )
    assert sum(candidate_counts) < len(holdings) / 4


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(6)
    edges = list(pairwise(rng.sample(range(60), 60))) + [
        (199, leaf) for leaf in range(100, 199)
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(50)] + [
        (300, 300)
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(
            make_df(spark, "a int, b int", edges + edges[:9] + [(None, 1)])
        ),
        expected,
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [256, 1])
def test_matches_all_names_within_two_edits(spark, crowd):
    rng, alphabet = random.Random(7), "abcé𝔷"

    def misspell(name: str) -> str:
        index = rng.randrange(len(name) + 1)
        return (
            name[:index]
            + rng.choice(["", *alphabet])
            + name[index + rng.randrange(2) :]
        )

    ref_names = {f"S{i}": "".join(rng.choices(alphabet, k=i % 26)) for i in range(80)}
    ref_names |= {f"T{i}": f"a cab, cabbac & cba {i * 37 % 1000}" for i in range(40)}
    ref_names |= {f"U{i}": f"{i % 7} cab, cabbac & cba {i}" for i in range(20)}
    input_names = {
        misspell(misspell(name)) for name in ref_names.values() for _ in range(4)
    }
    input_names |= {misspell(name) for name in sorted(input_names)[::3]}
    expected = []
    for name in input_names:
        distance, symbol = min(
            (edit_distance(name, ref_name), symbol)
            for symbol, ref_name in ref_names.items()
        )
        expected.append(
            (
                f" {name.replace('a', 'A')}",
                1,
                *((symbol, distance) if distance <= 2 else (None, None)),
            )
        )
    positions = make_positions_df(
        spark, *(make_position(symbol=None, security_name=row[0]) for row in expected)
    )
    equities = make_df(
        spark,
        "equity_reference",
        [(*equity, None, None, None) for equity in ref_names.items()],
    )
    with patch.object(name_matching, "_CROWD", crowd):
        assert_rows_equal(name_matching.match_names(positions, equities), expected)


def test_names_with_common_prefix_avoid_all_pairs_comparison(spark):
    names = spark.range(3000).selectExpr(
        "concat('global income and growth trust ', left(md5(string(id)), 8)) AS name"
    )
    input_names = names.selectExpr("name AS typed")
    ref_names = names.selectExpr("name AS known", "name AS matched_symbol")
    candidate_count = sum(
        pairs.count() for pairs in name_matching._candidates(input_names, ref_names)
    )
    assert 3000 <= candidate_count < 3000 * 3000 / 20
