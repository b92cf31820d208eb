"""Tiled depth against a per-base oracle, and the hand-worked depth case."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from depthqc import jobs
from depthqc.operators import alignments, depth
from depthqc.sources import read_table
from tests import brute_depth


def _sorted(df: pd.DataFrame, keys) -> pd.DataFrame:
    return df.sort_values(list(keys)).reset_index(drop=True)


@pytest.mark.parametrize("width,bin_width", [(100_000, 1_000), (1_000_003, 17)])
@pytest.mark.parametrize("source", ["histogram", "overlaps"])
def test_threshold_counts_match_per_base_oracle(spark, sf001, width, bin_width, source):
    reads = read_table(spark, sf001, "alignments")
    contigs = read_table(spark, sf001, "contigs")
    targets = read_table(spark, sf001, "targets")
    runs = depth.depth_tile_runs(reads, contigs, targets, width=width)
    build = depth.target_depth_histogram if source == "histogram" else depth.run_target_overlaps
    got = depth.threshold_counts(build(runs, targets, width, bin_width), targets).toPandas()
    want = brute_depth.threshold_counts(reads.toPandas(), contigs.toPandas(), targets.toPandas())
    cols = ["sample", "ord", "x0", "x1", "x10", "x20", "x30", "x100"]
    pd.testing.assert_frame_equal(_sorted(got[cols], ["sample", "ord"]), _sorted(want[cols], ["sample", "ord"]),
                                  check_dtype=False)


def test_maximal_runs_match_per_base_oracle(spark, sf001):
    reads = read_table(spark, sf001, "alignments")
    contigs = read_table(spark, sf001, "contigs")
    runs = depth.depth_tile_runs(reads, contigs, width=50_000)
    got = depth.maximal_runs(runs, contigs, width=50_000).toPandas()
    want = brute_depth.runs(reads.toPandas(), contigs.toPandas())
    keys = ["sample", "chrom", "start_pos"]
    cols = ["sample", "chrom", "start_pos", "end_pos", "depth"]
    pd.testing.assert_frame_equal(_sorted(got[cols], keys), _sorted(want[cols], keys), check_dtype=False)


# A small hand-worked case: contigs chr1 (120 bases) and chr2 (10 bases).
# r2 has a clip and a deletion, r3 is an overlapping proper pair, r4 a
# duplicate and r5 an insertion starting where T1 ends.
H3_READS = [
    ("S", "r1", 0, "chr1", 98, 60, "6M"),
    ("S", "r2", 0, "chr1", 100, 60, "2S3M2D3M"),
    ("S", "r3", 99, "chr1", 102, 60, "4M"),
    ("S", "r3", 147, "chr1", 104, 60, "5M"),
    ("S", "r4", 1024, "chr1", 100, 60, "10M"),
    ("S", "r5", 0, "chr1", 110, 60, "1M1I1M"),
]
H3_RUNS = [
    ("chr1", 0, 98, 0), ("chr1", 98, 100, 1), ("chr1", 100, 102, 2), ("chr1", 102, 103, 3),
    ("chr1", 103, 104, 2), ("chr1", 104, 105, 1), ("chr1", 105, 108, 2), ("chr1", 108, 109, 1),
    ("chr1", 109, 110, 0), ("chr1", 110, 112, 1), ("chr1", 112, 120, 0), ("chr2", 0, 10, 0),
]
H3_TARGETS = [(1, "chr1", 100, 110, "T1", "0", "+"), (2, "chr1", 108, 112, "T2", "0", "+"),
              (3, "chr2", 0, 5, "T3", "0", "+")]
READ_SCHEMA = "sample string, read_id string, flag int, chrom string, start_pos bigint, mapq int, cigar string"
TARGET_SCHEMA = "ord bigint, chrom string, start_pos bigint, end_pos bigint, name string, score string, strand string"


def _h3(spark):
    reads = spark.createDataFrame(H3_READS, READ_SCHEMA)
    contigs = spark.createDataFrame([("chr1", 120), ("chr2", 10)], "chrom string, length bigint")
    targets = spark.createDataFrame(H3_TARGETS, TARGET_SCHEMA)
    return reads, contigs, targets


@pytest.mark.parametrize("width", [7, 1000])
def test_hand_worked_runs(spark, width):
    reads, contigs, _ = _h3(spark)
    runs = depth.maximal_runs(depth.depth_tile_runs(reads, contigs, width=width), contigs, width)
    got = sorted(tuple(r) for r in runs.select("chrom", "start_pos", "end_pos", "depth").collect())
    assert got == sorted(H3_RUNS)


@pytest.mark.parametrize("width,bin_width", [(7, 3), (7, 1000), (1000, 1), (1000, 1000)])
def test_hand_worked_targets(spark, width, bin_width):
    reads, contigs, targets = _h3(spark)
    runs = depth.depth_tile_runs(reads, contigs, targets, width=width)
    hist = depth.target_depth_histogram(runs, targets, width, bin_width)
    counts = depth.threshold_counts(hist, targets, thresholds=(0, 1, 2, 3))
    got = {r["ord"]: (r["x0"], r["x1"], r["x2"], r["x3"]) for r in counts.collect()}
    assert got == {1: (10, 9, 7, 1), 2: (4, 3, 0, 0), 3: (5, 0, 0, 0)}
    means = {r["ord"]: r["mean_depth"] for r in depth.region_mean_depth(hist, targets).collect()}
    assert means == pytest.approx({1: 1.7, 2: 0.75, 3: 0.0})


@pytest.mark.parametrize("source", ["histogram", "overlaps"])
def test_hand_worked_summary(spark, source):
    reads, contigs, targets = _h3(spark)
    runs = depth.depth_tile_runs(reads, contigs, targets, width=7)
    build = depth.target_depth_histogram if source == "histogram" else depth.run_target_overlaps
    scoped = depth.scope_histograms(runs, build(runs, targets, 7), targets, contigs)
    summary = {(r["scope"], r["chrom"]): (r["length"], r["bases"], r["min_depth"], r["max_depth"])
               for r in depth.depth_summary(scoped).collect()}
    assert summary == {
        ("global", "chr1"): (120, 21, 0, 3), ("global", "chr2"): (10, 0, 0, 0),
        ("global", "total"): (130, 21, 0, 3), ("region", "chr1"): (14, 20, 0, 3),
        ("region", "chr2"): (5, 0, 0, 0), ("region", "total"): (19, 20, 0, 3),
    }
    dist = {(r["scope"], r["chrom"], r["depth"]): r["fraction"] for r in depth.depth_distribution(scoped).collect()}
    assert dist[("global", "chr1", 0)] == 1.0
    assert dist[("global", "chr1", 1)] == pytest.approx(13 / 120)
    assert dist[("global", "chr1", 2)] == pytest.approx(7 / 120)
    assert dist[("region", "total", 3)] == pytest.approx(1 / 19)
    assert ("global", "chr2", 1) not in dist


def test_low_coverage_intervals_sum_to_deficit(spark):
    reads, contigs, targets = _h3(spark)
    runs = depth.depth_tile_runs(reads, contigs, targets, width=7)
    low = depth.low_coverage_intervals(runs, targets, threshold=2, width=7)
    got = sorted((r["ord"], r["start_pos"], r["end_pos"], r["min_depth"]) for r in low.collect())
    assert got == [(1, 104, 105, 1), (1, 108, 110, 0), (2, 108, 112, 0), (3, 0, 5, 0)]


def test_cigar_blocks_and_mate_merge(spark):
    reads, _, _ = _h3(spark)
    blocks = alignments.aligned_blocks(alignments.filter_alignments(reads))
    got = sorted((r["read_id"], r["start_pos"], r["end_pos"]) for r in blocks.collect())
    assert got == [("r1", 98, 104), ("r2", 100, 103), ("r2", 105, 108), ("r3", 102, 106),
                   ("r3", 104, 109), ("r5", 110, 112)]
    merged = alignments.merge_mate_overlaps(blocks)
    got = sorted((r["read_id"], r["start_pos"], r["end_pos"]) for r in merged.collect())
    assert ("r3", 102, 109) in got and len(got) == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_depth_summary_matches_per_base_oracle(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    reads = read_table(spark, root, "alignments")
    contigs = read_table(spark, root, "contigs")
    targets = read_table(spark, root, "targets")
    runs = depth.depth_tile_runs(reads, contigs, targets)
    scoped = depth.scope_histograms(runs, depth.run_target_overlaps(runs, targets), targets, contigs)
    got = {(r["sample"], r["scope"], r["chrom"]): (r["length"], r["bases"], r["min_depth"], r["max_depth"])
           for r in depth.depth_summary(scoped).collect()}

    samples, per_base = brute_depth.base_depth(reads.toPandas(), contigs.toPandas())
    lengths = {r.chrom: int(r.length) for r in contigs.toPandas().itertuples(index=False) if r.length > 0}
    lines = [(t.chrom, int(t.start_pos), int(t.end_pos)) for t in targets.toPandas().itertuples(index=False)
             if t.end_pos > t.start_pos and t.chrom in lengths]
    want = {}

    def add(key, depths):
        if depths:
            old = want.get(key, (0, 0, None, None))
            want[key] = (old[0] + len(depths), old[1] + sum(depths),
                         min(depths) if old[2] is None else min(old[2], min(depths)),
                         max(depths) if old[3] is None else max(old[3], max(depths)))

    for sample in samples:
        for chrom, length in lengths.items():
            counter = per_base.get((sample, chrom), {})
            depths = [counter.get(p, 0) for p in range(length)] if length <= 2_000_000 else None
            if depths is None:
                covered = sum(counter.values())
                d_min = 0 if len(counter) < length else min(counter.values())
                d_max = max(counter.values(), default=0)
                for key in ((sample, "global", chrom), (sample, "global", "total")):
                    old = want.get(key, (0, 0, None, None))
                    want[key] = (old[0] + length, old[1] + covered,
                                 d_min if old[2] is None else min(old[2], d_min),
                                 d_max if old[3] is None else max(old[3], d_max))
            else:
                add((sample, "global", chrom), depths)
                add((sample, "global", "total"), depths)
        for chrom, start, end in lines:
            counter = per_base.get((sample, chrom), {})
            depths = [counter.get(p, 0) for p in range(start, end)]
            add((sample, "region", chrom), depths)
            add((sample, "region", "total"), depths)
    assert got == want


def test_threshold_counts_on_dirty_tables_match_per_base_oracle(spark, odd):
    reads = read_table(spark, odd, "alignments")
    contigs = read_table(spark, odd, "contigs")
    targets = read_table(spark, odd, "targets")
    runs = depth.depth_tile_runs(reads, contigs, targets)
    got = depth.threshold_counts(depth.run_target_overlaps(runs, targets), targets).toPandas()
    want = brute_depth.threshold_counts(reads.toPandas(), contigs.toPandas(), targets.toPandas())
    cols = ["sample", "ord", "x0", "x1", "x10", "x20", "x30", "x100"]
    pd.testing.assert_frame_equal(_sorted(got[cols], ["sample", "ord"]), _sorted(want[cols], ["sample", "ord"]),
                                  check_dtype=False)


def test_depth_is_shuffled_by_tile_once_into_maximal_runs(spark):
    """One read ends where the next begins, and the panel reaches beyond the contig."""
    reads = spark.createDataFrame([("S", "a", 0, "chr1", 2, 60, "3M"), ("S", "b", 0, "chr1", 5, 60, "4M")], READ_SCHEMA)
    contigs = spark.createDataFrame([("chr1", 12)], "chrom string, length bigint")
    targets = spark.createDataFrame([(1, "chr1", 10, 15, "T", None, None)], TARGET_SCHEMA)
    runs = depth.depth_tile_runs(reads, contigs, targets)
    assert sorted((r["start_pos"], r["end_pos"], r["depth"]) for r in runs.collect()) == [(0, 2, 0), (2, 9, 1), (9, 12, 0), (12, 15, 0)]
    shuffles = [x for x in runs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines() if "Exchange hashpartitioning" in x and "tile" in x]
    assert len(shuffles) == 1


def test_only_mates_that_touch_are_joined(spark):
    """Blocks of three proper records, of which two touch, and an equal pair of blocks that is none."""
    rows = [("S", "a", 2, "chr1", *x) for x in ((0, 5), (5, 7), (1, 3), (9, 12))] + [("S", "a", 0, "chr1", 2, 4), ("S", "a", 16, "chr1", 2, 4)]
    blocks = spark.createDataFrame(rows, "sample string, read_id string, flag int, chrom string, start_pos bigint, end_pos bigint")
    merged = alignments.merge_mate_overlaps(blocks).collect()
    assert sorted((r["start_pos"], r["end_pos"]) for r in merged) == [(0, 7), (2, 4), (2, 4), (9, 12)]


def test_records_stay_in_place_when_samples_are_chosen(spark):
    reads = spark.createDataFrame([(x, "a", 0, "chr1", 2, 60, "3M") for x in "STS"], READ_SCHEMA)
    chosen = alignments.reads_of(reads, spark.createDataFrame([("S",)], "sample string").checkpoint())
    assert [r["sample"] for r in chosen.collect()] == ["S", "S"]
    assert "hashpartitioning" not in chosen._jdf.queryExecution().executedPlan().toString()


def test_depth_shuffles_reads_once_into_tasks_that_stay_small(spark, monkeypatch):
    """Mates merge and records repeat across a tile's edge; the tasks follow the number of records."""
    from depthqc import session

    contigs = spark.createDataFrame([("chr1", 250)], "chrom string, length bigint")
    targets = spark.createDataFrame([(1, "chr1", 95, 130)], "ord bigint, chrom string, start_pos bigint, end_pos bigint")
    rows = [("s", "a", 99, "chr1", 90, 60, "20M"), ("s", "a", 147, "chr1", 95, 60, "5M5D20M"), ("s", "b", 0, "chr1", 98, 0, "4M")]
    tasks = spark.sparkContext.defaultParallelism + 3
    reads = spark.createDataFrame(rows + rows[2:] * (tasks - 3), "sample string, read_id string, flag int, chrom string, start_pos bigint, mapq int, cigar string")
    monkeypatch.setattr(session, "ROWS_IN_TASK", 1)
    runs = depth.depth_tile_runs(reads, contigs, targets, width=100, on_panel=True, part=F.col("mapq") != 0)
    plan = runs._jdf.queryExecution().executedPlan().toString()
    shuffles = [x for x in plan.splitlines() if "Exchange hashpartitioning" in x]
    assert any(f", {tasks})" in x for x in shuffles) and not any("read_id" in x for x in shuffles)
    found = {(r.in_part, r.start_pos, r.end_pos, r.depth) for r in runs.collect()}
    assert found == {
        (False, 0, 90, 0), (False, 90, 98, 1), (False, 98, 100, 2), (False, 100, 102, 2), (False, 102, 125, 1), (False, 125, 200, 0),
        (True, 0, 90, 0), (True, 90, 100, 1), (True, 100, 125, 1), (True, 125, 200, 0)}


def test_runs_stay_in_their_tasks_to_meet_the_panel(spark):
    reads = spark.createDataFrame([(f"S{k % 3}", f"r{k}", 0, "chr1", 97 * k, 60, "150M") for k in range(300)], READ_SCHEMA)
    contigs = spark.createDataFrame([("chr1", 40_000)], "chrom string, length bigint")
    lines = spark.createDataFrame([(k, "chr1", 400 * k, 400 * k + 90, f"T{k}", None, None) for k in range(80)], TARGET_SCHEMA)
    # as for a panel too large to be sent to every task, and with tasks too large to be joined
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        runs = depth.depth_tile_runs(reads, contigs, lines, 1_000, on_panel=True)
        marked = runs.withColumn("sample", F.struct("sample", F.spark_partition_id().alias("task")))
        met = depth.run_target_overlaps(marked, lines, 1_000, 100).select("sample.task", F.spark_partition_id().alias("now")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({x.now for x in met}) > 1
    assert all(x.task == x.now for x in met)


def test_reads_for_very_many_tasks_are_spread_before(spark, monkeypatch):
    """Spark writes rows for up to 200 tasks without holding them in memory."""
    from depthqc import session

    contigs = spark.createDataFrame([("chr1", 30)], "chrom string, length bigint")
    reads = spark.createDataFrame([("S", f"r{k}", 0, "chr1", k % 20, 60, "5M") for k in range(201)], READ_SCHEMA)

    def dealt():
        runs = depth.depth_tile_runs(reads, contigs, width=10)
        plan = runs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        return sorted(map(tuple, runs.collect())), sum("REPARTITION_BY_NUM" in x and ", 200)" in x for x in plan.splitlines())

    few, shuffles = dealt()
    assert not shuffles
    monkeypatch.setattr(session, "ROWS_IN_TASK", 1)
    assert dealt() == (few, 1)


def test_scopes_from_two_parts_equal_those_of_all_runs(spark):
    """The panel has a line number twice, an empty line, lines beyond a contig's end and one on an unknown contig."""
    contigs = spark.createDataFrame([("chr1", 95), ("chr2", 40), ("chr3", 5)], "chrom string, length bigint")
    lines = [(1, "chr1", 12, 18), (2, "chr1", 15, 41), (2, "chr2", 3, 9), (3, "chr1", 70, 70), (4, "chr2", 36, 58), (5, "chr9", 0, 7), (6, "chr3", 20, 25)]
    targets = spark.createDataFrame(lines, "ord bigint, chrom string, start_pos bigint, end_pos bigint")
    rows = [(f"S{k % 2}", f"r{k}", 0, f"chr{1 + k % 3}", 7 * k % 90 - 3, 60, "4M3D9M") for k in range(40)]
    reads = spark.createDataFrame(rows + rows[:5] + [("EMPTY", "e", 0, "chr1", 1, 60, "5S")], READ_SCHEMA)
    runs = depth.depth_tile_runs(reads, contigs, targets, 10)
    wanted = depth.scope_histograms(runs, depth.run_target_overlaps(runs, targets, 10, 4), targets, contigs).collect()

    scopes = depth.scope_lines(targets, contigs, 10)
    on_panel, off_panel = (depth.depth_tile_runs(reads, contigs, scopes, 10, **{part: True}) for part in ("on_panel", "off_panel"))
    found = depth.scope_histograms(off_panel, depth.run_target_overlaps(on_panel, scopes, 10, 4), None, contigs).collect()
    assert {r["sample"] for r in found} == {"S0", "S1", "EMPTY"}
    assert sorted(map(tuple, found)) == sorted(map(tuple, wanted))


@pytest.mark.parametrize("job", [jobs.depth_distribution, jobs.depth_summary])
def test_depth_of_a_tile_is_computed_once_for_both_scopes(spark, sf001, monkeypatch, job):
    made, compute = [], depth.depth_tile_runs
    monkeypatch.setattr(depth, "depth_tile_runs", lambda *args, **options: made.append(compute(*args, **options)) or made[-1])
    job(spark, sf001)
    tiles = [{tuple(r) for r in runs.select("chrom", "tile").distinct().collect()} for runs in made]
    assert sum(map(len, tiles)) == len(set().union(*tiles)) > 0


def test_reads_beside_the_targets_are_left_out(spark):
    """The panel has an empty line, one across a tile's edge, one beyond the contig's end and one line number twice."""
    contigs = spark.createDataFrame([("chr1", 500), ("chr2", 300)], "chrom string, length bigint")
    lines = [(1, "chr1", 20, 30), (2, "chr1", 190, 215), (3, "chr1", 340, 340), (4, "chr1", 480, 520), (4, "chr2", 10, 12), (5, "chr7", 0, 9)]
    targets = spark.createDataFrame(lines, "ord bigint, chrom string, start_pos bigint, end_pos bigint")
    rows = [(f"S{k % 2}", f"r{k}", 0, f"chr{1 + k % 2}", 11 * k % 510 - 6, k % 3, "6M4N7M") for k in range(90)]
    # one mate lies on the first target, the other one beside it
    mates = [("S0", "m", 99, "chr1", 22, 60, "10M"), ("S0", "m", 147, "chr1", 29, 60, "10M"), ("S0", "n", 99, "chr1", 27, 60, "5M"), ("S0", "n", 147, "chr1", 31, 60, "9M")]
    reads = spark.createDataFrame(rows + rows[:9] + mates + [("BESIDE", "b", 0, "chr1", 60, 60, "10M")], READ_SCHEMA)
    everywhere, near = (depth.depth_tile_runs(reads, contigs, targets, 100, on_panel=x) for x in (False, True))
    found, wanted = (sorted(map(tuple, depth.run_target_overlaps(x, targets, 100, 10).collect())) for x in (near, everywhere))
    assert found == wanted and {x[0] for x in found} == {"S0", "S1", "BESIDE"}
    assert {r["depth"] for r in near.where("sample = 'BESIDE'").collect()} == {0}
