"""Physical plan checks: no Python in the hot path, no single-task windows, top-k without a sort,
and filters and column pruning reaching the Parquet scan."""

import pytest

from starmart.plans import activity, star
from starmart.plans.star import StarInputs, build_users_dedup

from .conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_staging_and_fact_stay_on_the_jvm(spark, folder):
    star_inputs = StarInputs(spark, folder)
    for df in (star_inputs.songplays(), star_inputs.events(), activity.sessionize_by_gap_job(spark, folder)):
        text = plan_of(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_n_is_take_ordered(spark, folder):
    text = plan_of(star.top_songs_job(spark, folder))
    assert "TakeOrderedAndProject" in text


def test_no_window_gathers_a_whole_table(spark, folder):
    """The only single-partition exchange allowed feeds the running offsets of the dense ids,
    which hold one row per partition."""
    for df in (activity.sessionize_by_gap_job(spark, folder), activity.user_level_changes_job(spark, folder),
               build_users_dedup(StarInputs(spark, folder).events_unnumbered()),
               activity.top_songs_per_month_job(spark, folder)):
        df.collect()
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "__row_tag" in " ".join(lines[i + 1:i + 3])


def test_unused_columns_are_not_read(spark, folder):
    from starmart.plans import inputs

    df = inputs.listen_log(spark, folder).where("line_no = 1").select("file_path")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_path:string,line_no:int>" in text
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)]" in text
