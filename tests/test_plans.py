"""Publishing jobs: resumable cohort runs and the one-file-per-label store."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from depthqc.operators import publication
from depthqc.operators.thresholds import resolve_current
from depthqc.plans.upsert import ThresholdStore, merge_batches
from depthqc.sources import read_table


def _inputs(spark, root):
    return (read_table(spark, root, "alignments"), read_table(spark, root, "contigs"),
            read_table(spark, root, "targets"), read_table(spark, root, "transcript_map_lines"))


def _set(df):
    return {tuple(r) for r in df.select(sorted(df.columns)).collect()}


def test_upsert_is_order_and_boundary_independent(spark, odd, scratch):
    rows = read_table(spark, odd, "threshold_counts")
    expected = _set(resolve_current(rows).select(*sorted(rows.columns), "sample"))
    folder = publication.publication_folder("file_path")
    folders = sorted(r[0] for r in rows.select(folder).distinct().collect())
    by_folder = [rows.filter(folder == f) for f in folders]
    forward = merge_batches(spark, f"{scratch}/a", by_folder)
    assert _set(forward) == expected
    backward = merge_batches(spark, f"{scratch}/b", list(reversed(by_folder)) + [by_folder[0]])
    assert _set(backward) == expected
    by_day = [rows.filter(F.dayofmonth("written_at") % 2 == k) for k in (1, 0)]
    assert _set(merge_batches(spark, f"{scratch}/c", by_day + by_day)) == expected


def test_a_merge_opens_only_the_buckets_of_its_labels(spark, odd, scratch):
    rows = read_table(spark, odd, "threshold_counts")
    store = ThresholdStore(spark, scratch)
    store.merge(rows)
    one = rows.where(F.col("file_path") == rows.agg(F.min("file_path")).first()[0])
    touched = store.merge(one)
    stored = store.touched_rows(store.raw_path, touched)
    assert stored.count() > 0
    scans = [line for line in stored._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line]
    assert any(re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (=|IN)", line) for line in scans), scans
