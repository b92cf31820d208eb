"""Region status changes between two cohort reports' publication folders."""

from __future__ import annotations

import datetime as dt

from depthqc.operators import publication

SCHEMA = ("file_path string, chrom string, start_pos bigint, end_pos bigint, region string, "
          "x0 bigint, x1 bigint, x10 bigint, x20 bigint, x30 bigint, x100 bigint, written_at timestamp")


def _row(path, region, x0, x30, day):
    return (path, "chr1", 0, x0, region, x0, x0, x0, x0, x30, 0, dt.datetime(2026, 1, 1) + dt.timedelta(days=day))


# Made-up publications: folder r0 is older than the two compared, r1 (old)
# and r2 (new).
ROWS = [
    _row("/pub/r0/A.thresholds.bed.gz", "G1", 10, 5, 0),
    _row("/pub/r1/A.thresholds.bed.gz", "G1", 10, 10, 30),
    _row("/pub/r1/A.thresholds.bed.gz", "G2", 10, 9, 30),
    _row("/pub/r1/A.thresholds.bed.gz", "G3", 5, 5, 30),
    _row("/pub/r2/A.thresholds.bed.gz", "G1", 10, 8, 60),
    _row("/pub/r2/A.thresholds.bed.gz", "G1", 10, 8, 60),   # verbatim repeat, counted once
    _row("/pub/r2/A.thresholds.bed.gz", "G2", 10, 10, 60),
    _row("/pub/r2/A.thresholds.bed.gz", "G4", 4, 4, 60),
    # An earlier file of the same label in r2 is superseded by the later one.
    _row("/pub/r2/A.thresholds.bed.gz.thresholds.bed.gz", "G1", 10, 10, 45),
    _row("/pub/r1/B.thresholds.bed.gz", "G1", 8, 8, 31),
    _row("/pub/r1/B.thresholds.bed.gz", "G2", 8, 8, 31),
    _row("/pub/r2/B.thresholds.bed.gz", "G1", 8, 8, 61),
    _row("/pub/r2/B.thresholds.bed.gz", None, 8, 0, 61),     # no region: dropped
    ("/pub/r2/B.thresholds.bed.gz", "chr1", 0, 8, "G2", 8, 8, 8, 8, None, 0,
     dt.datetime(2026, 3, 3)),                                # missing 30X count
    _row("/pub/r2/C.thresholds.bed.gz", "G1", 8, 0, 62),     # only in the new folder
]


def test_latest_two_folders_newest_first(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    assert publication.latest_folders(rows, 2) == ["/pub/r2", "/pub/r1"]


def test_status_changes_between_folders(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in publication.report_status_changes(rows, "/pub/r1", "/pub/r2").collect())
    assert got == [
        ("A", "G1", "OK", "OUT", 0, -2),
        ("A", "G2", "OUT", "OK", -1, 0),
        ("A", "G3", "OK", None, 0, None),
        ("A", "G4", None, "OK", None, 0),
        ("B", "G2", "OK", None, 0, None),
    ]


def test_one_folder_gives_no_changes(spark):
    rows = spark.createDataFrame([r for r in ROWS if r[0].startswith("/pub/r2/")], SCHEMA)
    assert publication.report_status_changes(rows, "/pub/r1", "/pub/r2").count() == 0
