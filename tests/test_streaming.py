"""Streams fed file by file: restart safety, retraction and final equality
with the batch jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from depthqc.functions import sample_label
from depthqc.operators import publication, report
from depthqc.sources import read_table
from depthqc.streaming import ingest


def _set(df):
    return {tuple(r) for r in df.select(sorted(df.columns)).collect()}


def _drop(df, folder, n):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{n}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_region_report_stream_retracts_superseded_files(spark, odd, scratch):
    rows = read_table(spark, odd, "threshold_counts")
    rerun = F.col("file_path").contains("R/")
    source, out = f"{scratch}/in", f"{scratch}/out"
    _drop(rows.filter(~rerun), source, 1)
    ingest.region_report_stream(_stream(spark, source, rows.schema), out, f"{out}/_cp")
    first = _set(ingest.read_region_report(spark, out))
    assert first == _set(report.region_report(rows.filter(~rerun)))
    _drop(rows.filter(rerun), source, 2)
    ingest.region_report_stream(_stream(spark, source, rows.schema), out, f"{out}/_cp")
    ingest.region_report_stream(_stream(spark, source, rows.schema), out, f"{out}/_cp")
    assert _set(ingest.read_region_report(spark, out)) == _set(report.region_report(rows))


def test_a_newer_file_without_named_regions_clears_the_older_report(spark, scratch):
    schema = "file_path string, chrom string, start_pos bigint, end_pos bigint, region string, x0 bigint, x1 bigint, x10 bigint, x20 bigint, x30 bigint, x100 bigint, written_at string"
    counts, source, out = (9, 9, 9, 9, 9, 9), f"{scratch}/in", f"{scratch}/out"
    for n, (folder, region, day) in enumerate([("a", "G.e", "2026-01-01"), ("b", None, "2026-01-02")]):
        rows = [(f"/{folder}/md_S.thresholds.bed.gz", "chr1", 0, 9, region, *counts, day), ("/a/md_T.thresholds.bed.gz", "chr1", 0, 9, "G.e", *counts, day)]
        df = spark.createDataFrame(rows, schema).withColumn("written_at", F.to_timestamp("written_at"))
        _drop(df, source, n)
        ingest.region_report_stream(_stream(spark, source, df.schema), out, f"{out}/_cp")
        assert sorted(r["sample"] for r in ingest.read_region_report(spark, out).collect()) == ["md_S", "md_T"][n:]


def test_state_is_kept_on_disk_over_restarts(spark, scratch):
    rows = [("S", "r1", 0, "chr1", 5, 60, "9M"), ("S", "r2", 0, "chr1", 5, 60, "9M")]
    source, out, before = f"{scratch}/in", f"{scratch}/out", spark.conf.get(ingest.STATE_PROVIDER)
    for n in range(3):
        df = spark.createDataFrame(rows[: n + 1], "sample string, read_id string, flag int, chrom string, start_pos bigint, mapq int, cigar string")
        _drop(df, source, n)
        queries = ingest.read_counts_stream(_stream(spark, source, df.schema), out, f"{out}/_cp")
        metrics = [q.lastProgress["stateOperators"][0]["customMetrics"] for q in queries]
        assert all(any(name.startswith("rocksdb") for name in m) for m in metrics)
        assert [tuple(r) for r in ingest.read_read_counts(spark, out).collect()] == [("S", min(n + 1, 2), min(n + 1, 2), 0, min(n + 1, 2))]
    assert spark.conf.get(ingest.STATE_PROVIDER) == before


def test_daily_ingest_stream_counts_each_row_once(spark, odd, scratch):
    rows = read_table(spark, odd, "threshold_counts")
    source, out = f"{scratch}/in", f"{scratch}/out"
    half = sample_label("file_path") < "md_SMP0000110"
    _drop(rows.filter(half), source, 1)
    _drop(rows, source, 2)
    ingest.daily_ingest_stream(_stream(spark, source, rows.schema), out, f"{out}/_cp")
    ingest.daily_ingest_stream(_stream(spark, source, rows.schema), out, f"{out}/_cp")
    assert _set(ingest.read_daily_ingest(spark, out)) == _set(publication.daily_ingest(rows))


def test_read_counts_stream(spark, sf001, scratch):
    reads = read_table(spark, sf001, "alignments")
    source, out = f"{scratch}/in", f"{scratch}/out"
    _drop(reads.filter(F.col("chrom") < "chr5"), source, 1)
    _drop(reads, source, 2)
    ingest.read_counts_stream(_stream(spark, source, reads.schema), out, f"{out}/_cp")
    got = {r["sample"]: tuple(r)[1:] for r in ingest.read_read_counts(spark, out).collect()}
    distinct = reads.dropDuplicates().toPandas()
    keep = ((distinct["flag"] & 1796) == 0) & (distinct["chrom"] != "*") & (distinct["cigar"] != "*")
    for sample, g in distinct.groupby("sample"):
        k = keep[g.index]
        assert got[sample] == (len(g), int(k.sum()), int(((g["flag"] & 1024) != 0).sum()),
                               g.loc[k, "read_id"].nunique())


def test_a_backlog_of_files_is_one_batch(spark, scratch):
    schema = "file_path string, chrom string, start_pos bigint, end_pos bigint, region string, x0 bigint, x1 bigint, x10 bigint, x20 bigint, x30 bigint, x100 bigint, written_at timestamp"
    for n in range(3):
        row = (f"/a/md_S{n}.thresholds.bed.gz", "chr1", 0, 9, "G.e", 9, 9, 9, 9, 9, 9, datetime(2026, 1, 2, 12))
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/threshold_counts.parquet")
    query = ingest.daily_ingest_stream(ingest.table_stream(spark, scratch, "threshold_counts"), f"{scratch}/out", f"{scratch}/out/_cp")
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [3]
    assert [tuple(r)[1:] for r in ingest.read_daily_ingest(spark, f"{scratch}/out").collect()] == [(3, 3, 3)]
