"""Sex-chromosome dosage against per-base depth sums."""

from __future__ import annotations

import re

import pytest

from depthqc.operators import alignments, sexcheck
from depthqc.sources import read_table
from tests import brute_depth

READ_SCHEMA = "sample string, read_id string, flag int, chrom string, start_pos bigint, mapq int, cigar string"
CONTIG_SCHEMA = "chrom string, length bigint"

# Two autosomes of 100 bases, X of 100 and Y of 50; chrM and a decoy are
# neither autosome nor sex chromosome.
CONTIGS = [("chr1", 100), ("chr2", 100), ("chrX", 100), ("chrY", 50), ("chrM", 20), ("chrDecoy", 30)]
READS = [
    # F: 20 bases on each autosome and 20 on X; nothing on Y.
    ("F", "a", 0, "chr1", 0, 60, "20M"),
    ("F", "b", 0, "chr2", 10, 60, "20M"),
    ("F", "c", 0, "chrX", 50, 60, "20M"),
    ("F", "c", 0, "chrX", 50, 60, "20M"),      # an exact repeat counts once
    ("F", "d", 1024, "chrY", 0, 60, "20M"),    # a duplicate never counts
    # M: 40 autosomal bases, 10 on X and 10 on Y (the last read runs past Y's end).
    ("M", "e", 99, "chr1", 0, 60, "20M"),
    ("M", "e", 147, "chr1", 10, 60, "20M"),    # mate overlap 10-20 counts once
    ("M", "f", 0, "chr2", 0, 60, "10M"),
    ("M", "g", 0, "chrX", 0, 60, "5M3D5M"),
    ("M", "h", 0, "chrY", 45, 60, "15M"),
    ("M", "i", 0, "chrUnknown", 0, 60, "50M"),  # not in the dictionary
    ("M", "j", 4, "*", 0, 0, "*"),              # unmapped
    # Z: reads only on chrM, so no ratio can be formed.
    ("Z", "k", 0, "chrM", 0, 60, "10M"),
]


def _near_targets(targets, lengths):
    """Places of whole stretches that hold a base within the flank of a target."""
    found = {}
    for chrom, start, end in targets:
        if chrom in lengths:
            start, end = max(start - sexcheck.TARGET_FLANK, 0), min(end + sexcheck.TARGET_FLANK, lengths[chrom])
            for k in range(start // sexcheck.STRETCH, (end - 1) // sexcheck.STRETCH + 1 if end > start else 0):
                found.setdefault(chrom, set()).add(k)
    return found


def _oracle(reads, contigs, targets=()):
    samples, depth = brute_depth.base_depth(reads, contigs)
    lengths = dict(zip(contigs["chrom"], contigs["length"]))

    def cls(chrom):
        if re.fullmatch(sexcheck.AUTOSOME_PATTERN, chrom):
            return "autosome"
        return {"chrX": "x", "X": "x", "chrY": "y", "Y": "y"}.get(chrom)

    near, wide = _near_targets(targets, lengths), sexcheck.STRETCH
    total = {
        c: sum(n - sum(min(n, (k + 1) * wide) - k * wide for k in near.get(ch, ())) for ch, n in lengths.items() if cls(ch) == c)
        for c in ("autosome", "x", "y")}
    out = {}
    for sample in samples:
        bases = {"autosome": 0, "x": 0, "y": 0}
        for (s, chrom), counter in depth.items():
            if s == sample and cls(chrom):
                bases[cls(chrom)] += sum(n for at, n in counter.items() if at // wide not in near.get(chrom, ()))
        d = {c: bases[c] / total[c] for c in bases}
        ratio = {c: (d[c] / d["autosome"] if d["autosome"] > 0 else None) for c in ("x", "y")}
        out[sample] = (d["autosome"], d["x"], d["y"], ratio["x"], ratio["y"])
    return out


def _got(spark, reads, contigs, targets=None):
    targets = targets or spark.createDataFrame([], "chrom string, start_pos bigint, end_pos bigint")
    df = sexcheck.sex_chromosome_dosage(
        alignments.covered_intervals(reads), contigs, alignments.kept_samples(reads), targets)
    return {r["sample"]: r for r in df.collect()}


def _assert_close(row, want):
    names = ("autosome_depth", "x_depth", "y_depth", "x_ratio", "y_ratio")
    for name, value in zip(names, want):
        if value is None:
            assert row[name] is None, name
        else:
            assert row[name] == pytest.approx(value, rel=1e-12), name


def test_hand_built_samples(spark):
    reads = spark.createDataFrame(READS, READ_SCHEMA)
    contigs = spark.createDataFrame(CONTIGS, CONTIG_SCHEMA)
    got = _got(spark, reads, contigs)
    want = _oracle(reads.toPandas(), contigs.toPandas())
    assert set(got) == set(want) == {"F", "M", "Z"}
    for sample, values in want.items():
        _assert_close(got[sample], values)
    # F: autosomes 40/200, X 20/100 -> X ratio 1, Y ratio 0.
    assert got["F"]["x_ratio"] == pytest.approx(1.0) and got["F"]["y_ratio"] == 0.0
    assert got["F"]["karyotype"] == "XX"
    # M: autosomes 40/200 = 0.2, X 10/100 = 0.1, Y 5/50 = 0.1 -> 0.5 and 0.5.
    assert got["M"]["x_ratio"] == pytest.approx(0.5) and got["M"]["y_ratio"] == pytest.approx(0.5)
    assert got["M"]["karyotype"] == "XY"
    assert got["Z"]["autosome_depth"] == 0.0 and got["Z"]["karyotype"] is None


def test_karyotype_calls(spark):
    rows = [(1.0, 0.0), (0.5, 0.5), (0.5, 0.0), (1.0, 0.5), (None, 0.1)]
    df = spark.createDataFrame(rows, "x double, y double")
    calls = [r[0] for r in df.select(sexcheck.karyotype(df["x"], df["y"])).collect()]
    assert calls == ["XX", "XY", "ambiguous", "ambiguous", None]


def test_whole_table_matches_per_base_sums(spark, sf001):
    reads = read_table(spark, sf001, "alignments")
    contigs = read_table(spark, sf001, "contigs")
    targets = read_table(spark, sf001, "targets")
    got = _got(spark, reads, contigs, targets)
    panel = [(r.chrom, r.start_pos, r.end_pos) for r in targets.collect()]
    want = _oracle(reads.toPandas(), contigs.toPandas(), panel)
    assert set(got) == set(want)
    for sample, values in want.items():
        _assert_close(got[sample], values)


def test_exome_panel_does_not_hide_the_second_x(spark):
    """Deep reads on an autosomal target and a few beside the panel everywhere (made up for the test)."""
    contigs = spark.createDataFrame([("chr1", 100_000), ("chrX", 100_000), ("chrY", 100_000)], CONTIG_SCHEMA)
    targets = spark.createDataFrame([("chr1", 50_000, 50_200)], "chrom string, start_pos bigint, end_pos bigint")
    reads = []
    for sample, x_step, y_step in (("F", 1_000, None), ("M", 2_000, 2_000)):
        places = [("chr1", 50_000 + k) for k in range(200)] + [("chr1", k) for k in range(0, 100_000, 1_000)]
        places += [("chrX", k) for k in range(0, 100_000, x_step)]
        places += [("chrY", k) for k in range(0, 100_000, y_step)] if y_step else []
        reads += [(sample, f"r{k}", 0, chrom, at, 60, "100M") for k, (chrom, at) in enumerate(places)]
    got = _got(spark, spark.createDataFrame(reads, READ_SCHEMA), contigs, targets)
    assert {k: v["karyotype"] for k, v in got.items()} == {"F": "XX", "M": "XY"}
    assert got["F"]["x_ratio"] == pytest.approx(1.0) and got["M"]["x_ratio"] == pytest.approx(0.5)
