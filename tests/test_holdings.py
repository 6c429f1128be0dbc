"""Daily holdings on a hand-worked example: NAV 10 on 01-05, 12 on 01-06 and 15 on
01-08 (none on 01-07), four clients, both fill modes."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from fundlake.plans.model import Model

D = dt.date
NAV = [(1, D(2026, 1, 5), 10.0), (1, D(2026, 1, 6), 12.0), (1, D(2026, 1, 8), 15.0)]
FLOWS = [
    (1, 1, D(2026, 1, 1), 10.0, 100.0),
    (2, 1, D(2026, 1, 1), 5.0, 50.0),
    (2, 1, D(2026, 1, 6), 5.0, 60.0),
    (3, 1, D(2026, 1, 5), -2.0, -20.0),
    (4, 1, D(2026, 1, 5), 4.0, 40.0),
    (4, 1, D(2026, 1, 7), 1.0, 13.0),
    (None, 1, D(2026, 1, 5), 7.0, 70.0),
]
# (client, day) -> (units, cost)
EXPECTED = {
    "exact": {
        (1, 5): (0, 0), (1, 6): (0, 0), (1, 8): (0, 0),
        (2, 5): (0, 0), (2, 6): (10, 110), (2, 8): (10, 110),
        (3, 5): (-2, -20), (3, 6): (-2, -20), (3, 8): (-2, -20),
        (4, 5): (4, 40), (4, 6): (4, 40), (4, 8): (4, 40),
    },
    "asof": {
        (1, 5): (10, 100), (1, 6): (10, 100), (1, 8): (10, 100),
        (2, 5): (5, 50), (2, 6): (10, 110), (2, 8): (10, 110),
        (3, 5): (-2, -20), (3, 6): (-2, -20), (3, 8): (-2, -20),
        (4, 5): (4, 40), (4, 6): (4, 40), (4, 8): (5, 53),
    },
}


def test_exact_fill_shuffles_positions_by_pair_once(spark, small_dir):
    """Days with a price are marked before positions are summed, not on the way to the prices and back."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = Model.from_folder(spark, small_dir, fill="exact").intervals._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    by_pair = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(client_id#\d+L?, scheme_id#\d+L?, \d+\)", line)]
    assert len(by_pair) == 1
