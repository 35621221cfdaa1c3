"""Plan shape of the batch jobs: no Python evaluation, no single-task global windows, pushed-down scans."""

import pytest

from streamlens.plans import gateway_jobs as g
from streamlens.plans import text_jobs as t

# Single-partition steps that only ever see a bounded number of rows: the k
# ranked words, the per-block summary of a keyless global scan, and global
# aggregates, whose final step merges one partial result per task.
BOUNDED_SINGLE_PARTITION = {"top_words", "late_reading_audit", "approx_distinct_words", "heavy_hitter_words"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = _plan(g.latest_per_key(spark, tables_dir))
    assert "ReadSchema: struct<seq:bigint,id:string,temperature:double>" in plan


def test_text_is_not_shuffled_before_its_words_are_counted(spark, tables_dir):
    plan = _plan(t.file_word_count(spark, tables_dir))
    assert plan.count("Exchange") == 1
    assert "Exchange hashpartitioning(word" in plan
