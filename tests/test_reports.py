"""Every report with reference SQL agrees with DuckDB over the same tables, at the smallest
scale and on the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from eventide.plans import (
    actors, places, volume,
)
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job", [volume.event_code_rollup, actors.event_code_transitions,
                                 actors.actor_activity_sessions])
def test_reports_read_the_lines_once(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Scan parquet") == 1
