"""Cohort-wide depth results against depth counted base by base over made-up reads."""

from __future__ import annotations

import random
from statistics import median

import pandas as pd
import pytest

from depthqc import jobs
from depthqc.operators import depth
from tests import brute_depth
from tests.test_depth import READ_SCHEMA

CONTIGS = [("chr1", 400), ("chr2", 90)]
TARGETS = [
    (1, "chr1", 20, 60, "A.1", None, None), (2, "chr1", 50, 130, "A.1", None, None), (3, "chr1", 130, 160, None, None, None),
    (4, "chr1", 200, 200, "B.1", None, None), (5, "chr1", 210, 300, "B.1", None, None), (6, "chr2", 0, 95, "C.1", None, None),
    (7, "chrUn", 5, 25, "D.1", None, None), (8, "chr1", 210, 300, "B.1", None, None),
]
WIDTH = 50


@pytest.fixture(scope="module")
def cohort(spark):
    rng = random.Random(11)
    rows = []
    for k in range(500):
        sample = f"S{min(rng.randrange(6), 3)}"
        rows.append((sample, f"r{k}", 0, rng.choice(["chr1", "chr1", "chr2", "chrEBV"]), rng.randrange(0, 380), 60, rng.choice(["20M", "7M3D9M", "4S30M"])))
    rows.append(("EMPTY", "x", 0, "chrEBV", 5, 60, "10M"))  # its only read lies on no known contig
    reads = spark.createDataFrame(rows, READ_SCHEMA)
    contigs = spark.createDataFrame(CONTIGS, "chrom string, length bigint")
    samples, counted = brute_depth.base_depth(reads.toPandas(), contigs.toPandas())
    return reads, contigs, sorted(samples), lambda s, chrom, pos: counted.get((s, chrom), {}).get(pos, 0)


GTF = [
    "#!genome-build made up",
    'chr1\tx\tCDS\t21\t40\t.\t+\t0\tgene_id "A"; transcript_id "T.1"; gene_name "A";',
    'chr1\tx\tCDS\t31\t60\t.\t+\t0\tgene_id "A"; transcript_id "T.1";',
    'chr1\tx\tCDS\t31\t60\t.\t+\t0\tgene_id "A"; transcript_id "T.1";',
    'chr1\tx\tCDS\t31\t60\t.\t+\t0\tgene_id "A"; transcript_id "T.2";',
    'chr2\tx\tCDS\t81\t100\t.\t-\t0\tgene_id "A"; transcript_id "T.2";',
    'chr1\tx\texon\t1\t300\t.\t+\t0\tgene_id "A"; transcript_id "T.2";',
    'chrUn\tx\tCDS\t1\t3\t.\t+\t0\tgene_id "OFF"; transcript_id "U.1";',
    'chr1\tx\tCDS\t9\t3\t.\t+\t0\tgene_id "A"; transcript_id "T.3";',
    'chr1\tx\tCDS\t1\t3\t.\t+\t0\tgene_id "A"; transcript_id "";',
]


def _mean(at, sample, target):
    return sum(at(sample, target[1], p) for p in range(target[2], target[3])) / (target[3] - target[2])


def test_jobs_run_on_tables_with_odd_rows(spark, odd):
    for job in (jobs.cohort_coverage_track, jobs.transcript_coding_coverage, jobs.exon_copy_ratios, jobs.target_gc_bias):
        assert job(spark, odd).count() > 0
