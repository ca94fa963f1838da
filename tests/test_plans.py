"""Plan checks: every batch query plans without a Cartesian product or a
nested-loop join, and runs no Python (only the fetch job may)."""

from __future__ import annotations

import pytest

from idolake.plans import queries as Q

# Jobs that write files run their work while being built; their returned
# plans are reads of stored results, so they are checked through the
# queries they are made of.
WRITING = {"bronze_to_silver", "enrich_videos", "build_star", "publish_gold",
           "csv_write_comma", "upsert_video_metrics"}
BATCH = sorted(n for n in dir(Q) if not n.startswith("_") and callable(getattr(Q, n))
               and getattr(getattr(Q, n), "__module__", "") == Q.__name__
               and n not in WRITING and n != "enriched_view")
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", BATCH)
def test_plan_has_no_cross_product_or_python(spark, small_root, name):
    df = getattr(Q, name)(spark, small_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in BANNED:
        assert node not in plan, f"{name} plans {node}"
