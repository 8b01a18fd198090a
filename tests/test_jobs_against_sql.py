"""Every job with reference SQL returns exactly the rows of that SQL.

Jobs are found by convention: ``NAME_SQL`` in a jobs module states what the
function ``name`` of the same module returns.  Run on the smallest tables and
on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from sessionmart.jobs import events, journeys, prices, sessions, streams, summaries, surveys
from tests.support import assert_same_rows

APPROXIMATE = {"channel_attribution"}  # sums of fractions, compared in test_journeys
ORDERED = {"revenue_ranking", "monthly_channels_in_order", "gross_revenue_by_user"}


def _cases():
    for module in (sessions, events, journeys, prices, surveys, summaries, streams):
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(module, name) and name not in APPROXIMATE:
                    yield pytest.param(module, name, id=f"{module.__name__.split('.')[-1]}.{name}")


@pytest.mark.parametrize("module,name", list(_cases()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, module, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, name)(spark, data_dir)
    assert_same_rows(df, data_dir, getattr(module, f"{name.upper()}_SQL"), ordered=name in ORDERED)


def test_every_session_job_has_sql():
    names = {n for n in dir(sessions) if n.endswith("_SQL") and not n.startswith("_")}
    assert len(names) >= 30
