"""Spark jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from helpers import bag, duck_views
from ledgerlake.plans import jobs, queries, streams
from ledgerlake.plans.reference_sql import ORACLES


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    fn = next(m.__dict__[name] for m in (queries, streams, jobs) if name in m.__dict__)
    got = fn(spark, base)
    con = duck_views(base)
    want = con.execute(ORACLES[name]).fetchall()
    got_rows = [tuple(r) for r in got.collect()]
    assert bag(got_rows) == bag(want), name
