"""Physical plan checks: row transforms stay in the JVM, scans stay distributed and pruned."""

from __future__ import annotations

import pytest

from streamlens.plans import clicks, messages, numbers, text

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(spark, df) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [
    clicks.map_project, clicks.map_to_pair, clicks.filter_equals, clicks.flatmap_fields, clicks.flatmap_conditional,
    clicks.format_click_lines, clicks.url_length, clicks.assign_event_time, messages.parse_click_lines,
    text.tokenize_words, text.wordcount_batch,
])
def test_row_transforms_have_no_python(spark, odd_dir, job):
    plan = _plan(spark, job(spark, odd_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [
    clicks.running_count, clicks.running_max, clicks.running_max_by, clicks.most_active_user,
    clicks.watermark_bounded, clicks.watermark_periodic, numbers.running_sum, numbers.running_leader,
    clicks.user_sessions,
])
def test_no_single_partition_window_over_raw_rows(spark, odd_dir, job):
    lines = _plan(spark, job(spark, odd_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # The only single-partition step is the small per-bucket carry table.
            below = " ".join(lines[i + 1:i + 3])
            assert "Aggregate" in below or "Sort [" in below and "Aggregate" in " ".join(lines[i + 1:i + 5]), \
                "\n".join(lines[max(0, i - 3):i + 6])
    assert not any(node in "\n".join(lines) for node in PYTHON_NODES)


def test_filter_reaches_the_scan_and_columns_are_pruned(spark, odd_dir):
    plan = _plan(spark, clicks.filter_equals(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(user_name), EqualTo(user_name,mika_r7)]" in plan
    counted = _plan(spark, clicks.running_count(spark, odd_dir))
    assert "ReadSchema: struct<seq:bigint,user_name:string>" in counted
    assert "url" not in counted.split("ReadSchema")[1].split("\n")[0]
