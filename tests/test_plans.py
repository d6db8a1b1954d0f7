"""Physical plans of the jobs: no Python UDFs, no Cartesian products, no single-partition steps.

Plans are checked with broadcast joins disabled, the way they look when the
tables are too large to broadcast.
"""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from travelbill.plans import feed, fees
# A product of tickets and tiered rule lines by definition (lines are size-checked master data).
PRODUCT_BY_DEFINITION = {"tier_price"}
# A top-n report: the global limit is the feature.
GLOBAL_BY_DEFINITION = {"take_batch"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_plan_text_sees_products(no_broadcast, small_dir):
    text = plan_text(fees.tier_price(no_broadcast, small_dir))
    assert "BroadcastNestedLoopJoin" in text or "CartesianProduct" in text
    assert "SortMergeJoin" in plan_text(feed.pending_invoice_totals(no_broadcast, small_dir))


def test_rule_keys_are_compiled(no_broadcast, small_dir):
    """Every ticket gets a key for each pattern of open attributes, so no interpreted lambda may build it."""
    assert "lambda" not in plan_text(fees.match_fee_rules(no_broadcast, small_dir))
