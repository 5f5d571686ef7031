"""Physical plans: pushdown, pruning, no Python in the hot path, no cartesian joins."""

from tunestar import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_prunes_and_stays_in_the_jvm(spark, small_dir):
    plan = _plan(jobs.top_songs(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    event_scans = [line for line in plan.split("\n") if "ReadSchema" in line and "userAgent" in line]
    assert event_scans and all("registration" not in s and "firstName" not in s for s in event_scans)


def test_page_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.daily_active_users(spark, small_dir))
    assert "PushedFilters" in plan and "IsNotNull(ts)" in plan
    plan = _plan(jobs.weekday_hour_heatmap(spark, small_dir))
    assert "BatchEvalPython" not in plan


def test_song_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.build_songs_keyed(spark, small_dir))
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scans and all("artist_latitude" not in s for s in scans)
