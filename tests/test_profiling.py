import pytest

from leadscope.operators import profiles as prof
from leadscope.sources.tables import read_table


def test_visitor_id_is_taken_once_per_impression(spark, small_dir):
    tokens = prof.visitor_tokens(read_table(spark, small_dir, "impressions"))
    plan = tokens._jdf.queryExecution().optimizedPlan().toString()
    spread_out, before = plan.split("Generate explode", 1)
    assert "split(" not in spread_out and "jy=" in before
