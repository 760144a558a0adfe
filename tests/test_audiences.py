"""Marts about audiences against plain Python, on the stored tables and on rows made up for the test."""

from collections import defaultdict

from vaultforge.operators.aggregates import cube_counts
from vaultforge.plans import audience_jobs, history_jobs


def picks_by_sets(periods, picks):
    members = defaultdict(set)
    for p in periods:
        if p.left_at is None:
            members[p.group_id].add(p.user_id)
    reached, rows = set(), []
    for pick in range(1, picks + 1):
        best = max(members, key=lambda g: (len(members[g] - reached), -g), default=None)
        if best is None or not members[best] - reached:
            break
        new = len(members[best] - reached)
        reached |= members[best]
        rows.append((pick, best, len(members[best]), new, len(reached)))
    return rows


def test_ad_groups_equal_a_greedy_choice_over_sets(spark, odd, small):
    for folder in (odd, small):
        got = [tuple(r) for r in audience_jobs.ad_group_selection_job(spark, folder).collect()]
        assert got and got == picks_by_sets(history_jobs.group_membership_periods_job(spark, folder).collect(), 10)


def test_picking_ends_when_everybody_is_reached(spark):
    audiences = spark.createDataFrame([([1, 2], 3), ([2], 1), ([3], 4), ([1, 3], 1)], "groups array<long>, n long")
    # Groups 3 and 2 reach nine users; nobody is left for group 1.
    assert audience_jobs.widest_reach(audiences) == [(1, 3, 5, 5, 5), (2, 2, 4, 4, 9)]
    assert audience_jobs.widest_reach(audiences.limit(0)) == []


def test_recommendations_skip_joined_groups(spark):
    baskets = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, [1]), (4, [9])], "user_id long, groups array<long>")
    similar = audience_jobs.similar_groups(baskets)
    assert {(r.group_id, r.other, round(float(r.similarity), 4)) for r in similar.collect()} == {(1, 2, 0.6667), (2, 1, 0.6667)}
    assert [(r.user_id, r.place, r.group_id) for r in audience_jobs.recommend_groups(baskets, similar).collect()] == [(3, 1, 2)]


def test_cube_tells_missing_values_from_subtotals(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", 5, 1), ("b", 5, 1), ("b", 5, 2), ("b", 5, 2)], "x string, y int, id long")
    got = {(r.level, r.x, r.y): r.n for r in cube_counts(rows, {"x": "x", "y": "y"}, {"n": "id"}).collect()}
    assert got == {
        ("all", None, None): 2, ("x", "a", None): 1, ("x", "b", None): 2, ("y", None, None): 1, ("y", None, 5): 2,
        ("x+y", "a", None): 1, ("x+y", "a", 5): 1, ("x+y", "b", 5): 2,
    }
