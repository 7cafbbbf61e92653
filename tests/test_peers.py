"""Groups of cities with similar spending, checked for the properties that make them groups."""

import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from helpers import data_root
from ledgerlake.operators.peers import profile_groups, spending_profiles
from ledgerlake.plans import queries

SCHEMA = "city string, fiscal_year string, code string, is_total boolean, spent_total decimal(20,2)"


def shares(rows):
    """Plain profiles of the cities, by name."""
    spent = defaultdict(lambda: defaultdict(Decimal))
    for r in rows:
        if not r.is_total and r.code is not None and r.spent_total is not None:
            spent[r.city][r.code] += r.spent_total
    codes = sorted({c for v in spent.values() for c in v})
    return {city: np.array([float(v.get(c, 0) / sum(v.values())) for c in codes]) for city, v in spent.items()
            if sum(v.values()) > 0}


def check(got, profiles, k):
    assert sorted(r.city for r in got) == sorted(profiles)
    members = defaultdict(list)
    for r in got:
        members[r.group_no].append(r.city)
    assert len(members) == min(k, len({tuple(p.round(9)) for p in profiles.values()}))
    means = {g: np.mean([profiles[c] for c in cities], axis=0) for g, cities in members.items()}
    for r in got:
        assert r.group_size == len(members[r.group_no])
        assert r.distance == pytest.approx(np.linalg.norm(profiles[r.city] - means[r.group_no]), abs=1e-9)
        assert all(np.linalg.norm(profiles[r.city] - m) >= 0.99 * r.distance for m in means.values())


@pytest.mark.parametrize("scale, k", [("sf0.1", 8), ("sf0.1", 25), ("sf0.01", 8), ("odd", 2)])
def test_every_city_is_nearest_to_its_own_group(spark, scale, k):
    base = os.path.join(data_root(), scale)
    rows = queries._clean(spark, base, "quadrimester_expense").collect()
    check(queries.spending_profile_groups(spark, base, k).collect(), shares(rows), k)


def test_equal_profiles_share_a_group(spark):
    """Cities are made up; a, b and c divide different sums alike, f has no spending."""
    spent = {"a": (1, 2, 0), "b": (10, 20, None), "c": (100, 200, 0), "d": (0, 5, 5), "e": (0, 5, 6), "f": (0, 0, 0)}
    rows = [(city, "2080-81", str(i), False, None if v is None else Decimal(v)) for city, values in spent.items()
            for i, v in enumerate(values)] + [("a", "2080-81", None, False, Decimal(9)), ("a", "2080-81", "0", True, Decimal(9))]
    frame = spark.createDataFrame(rows, SCHEMA)
    for k in (1, 2, 3, 8):
        got = profile_groups(spending_profiles(frame), k).collect()
        check(got, shares(frame.collect()), k)
        assert len({r.group_no for r in got if r.city in "abc"}) == 1
    assert profile_groups(spending_profiles(frame.limit(0)), 3).count() == 0
