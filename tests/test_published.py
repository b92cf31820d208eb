"""From threshold files on disk to the published report, worked by hand."""

from __future__ import annotations

import gzip
import os

import pytest
from depthqc.plans.published import publish_file_report

HEADER = "#chrom\tstart\tend\tregion\t30X\t0X\n"  # counts in another order, and only those that are wanted


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as out:
        out.write(HEADER + "".join("\t".join(map(str, x)) + "\n" for x in lines))
    return path


def test_report_from_listed_files(spark, scratch):
    one = _write(scratch, "md_B copy+1 50%.thresholds.bed.gz", [
        ("chr1", 0, 20, "G1.e1_chr1:0-20", 15, 20), ("chr1", 0, 20, "G1.e1_chr1:0-20", 15, 20), ("chr1", 30, 40, "G2.e1_chr1:30-40", 10, 10)])
    two = _write(scratch, "md_b COPY+1 50%.thresholds.bed.gz", [("chr1", 0, 20, "G1.e1_chr1:0-20", 20, 20)])
    empty = _write(scratch, "md_E.thresholds.bed.gz", [])
    listed = os.path.join(scratch, "manifest.txt")
    with open(listed, "w") as out:
        out.write(f"{one}\r\n\n {two}\n{one}\n{empty}\n")
    long = publish_file_report(spark, listed, f"{scratch}/out", "validation")
    assert sorted((r.sample, r.region, r.status, r.score) for r in long.collect()) == [
        ("md_B copy+1 50%", "G1.e1_chr1:0-20", "OUT", "-5/20"),
        ("md_B copy+1 50%", "G2.e1_chr1:30-40", "OK", "0/10"),
        ("md_b COPY+1 50%", "G1.e1_chr1:0-20", "OK", "0/20"),
    ]
    folder = f"{scratch}/out/md_report_validation"
    sheet = spark.read.parquet(f"{folder}/classification30")
    assert sheet.columns == ["region", "md_B copy+1 50%", "md_b COPY+1 50%~", "md_E"]
    assert sorted(map(tuple, sheet.collect())) == [("G1.e1_chr1:0-20", "OUT", "OK", None), ("G2.e1_chr1:30-40", "OK", None, None)]
    assert [r.path for r in spark.read.parquet(f"{folder}/without_rows").collect()] == [empty]


def test_a_missing_listed_file_fails_the_report(spark, scratch):
    with open(f"{scratch}/list", "w") as out:
        out.write(f"{scratch}/md_none.thresholds.bed.gz\n")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        publish_file_report(spark, f"{scratch}/list", scratch, "run")
    assert not os.path.exists(f"{scratch}/md_report_run")
