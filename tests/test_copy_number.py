"""Copy number segments against every way to assign copies, and a planted deletion and duplication."""

from __future__ import annotations

from itertools import product
from statistics import median

import numpy as np
import pytest

from depthqc import jobs
from depthqc.operators import copy_number

TARGET_SCHEMA = "ord bigint, chrom string, start_pos bigint, end_pos bigint"


def _cost(copies, mean_depth, usual, noise):
    misfit = sum(((d - e * c / 2) / noise) ** 2 / (2 * e) for c, d, e in zip(copies, mean_depth, usual))
    around = (2, *copies, 2)
    return misfit + 9 * sum(a != b for a, b in zip(around, around[1:]))


def test_no_other_assignment_costs_less():
    rng = np.random.default_rng(3)
    changed = 0
    for n in (1, 2, 3, 5, 6) * 6:
        usual = rng.uniform(5, 60, n)
        mean_depth = usual * rng.choice([0, 0.5, 1, 1.5, 2.5], n).repeat(2)[:n] * rng.uniform(0.8, 1.2, n)
        noise = rng.uniform(0.3, 1.5)
        found = copy_number.cheapest_copies(mean_depth, usual, noise)
        least = min(_cost(c, mean_depth, usual, noise) for c in product(range(4), repeat=n))
        assert _cost(found, mean_depth, usual, noise) == pytest.approx(least)
        changed += len(set(found)) > 1
    assert changed


def test_deleted_and_duplicated_stretches_are_found(spark):
    # 60 targets of 10 bases on chr1 (the last line given twice), two on chr2, one that nobody covers
    targets = [(k, "chr1", 100 * k, 100 * k + 10) for k in range(60)]
    targets += [(60, "chr1", 5900, 5910), (61, "chr2", 5, 15), (62, "chr2", 12, 22), (63, "chr2", 50, 60), (64, "chr2", 70, 70)]
    lines = [t for t in targets if t[3] > t[2]]
    samples = {s: {t[0]: 100 + (7 * t[0] + 3 * k) % 5 for t in lines} for k, s in enumerate("ABCDE")}
    for k in (3, 4, 5):
        samples["A"][k] = 50
    for k in (0, 1):
        samples["B"][k] = 160
    for depths in samples.values():
        depths[60], depths[63] = depths[59], 0
    samples["ZERO"] = {t[0]: 0 for t in lines}
    overlaps = spark.createDataFrame(
        [(s, k, d, 10) for s, depths in samples.items() for k, d in depths.items()], "sample string, ord bigint, depth bigint, bases bigint")
    found = {}
    for r in copy_number.copy_number_segments(overlaps, spark.createDataFrame(targets, TARGET_SCHEMA)).collect():
        found.setdefault((r.sample, r.chrom), []).append((r.start_pos, r.end_pos, r.copies, r.targets, r.ratio))
    shapes = {key: [x[:4] for x in sorted(rows)] for key, rows in found.items()}
    assert shapes["A", "chr1"] == [(0, 210, 2, 3), (300, 510, 1, 3), (600, 5910, 2, 54)]
    assert shapes["B", "chr1"] == [(0, 110, 3, 2), (200, 5910, 2, 58)]
    assert all(shapes[s, "chr1"] == [(0, 5910, 2, 60)] for s in "CDE") and all(shapes[s, "chr2"] == [(5, 22, 2, 2)] for s in "ABCDE")
    assert len(found) == 10

    level = {s: sum(d.values()) / len(lines) for s, d in samples.items() if s != "ZERO"}
    usual = sum(median(samples[s][k] / level[s] for s in level) * level["A"] for k in (3, 4, 5))
    assert sorted(found["A", "chr1"])[1][4] == pytest.approx(150 / usual)


def test_job_runs_on_tables_with_odd_rows(spark, odd):
    rows = jobs.copy_number_segments(spark, odd).collect()
    assert rows and all(r.targets > 0 and 0 <= r.copies <= 3 for r in rows)
    assert len({(r.sample, r.chrom, r.start_pos, r.end_pos) for r in rows}) == len(rows)
