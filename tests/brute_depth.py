"""Per-base reference implementation of read depth, for tests only.

It expands every counted read to single bases in plain Python, which is
slow but obviously right, and is compared against the tiled Spark plan.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd

EXCLUDED = 4 | 256 | 512 | 1024
_OP = re.compile(r"(\d+)([MIDNSHP=X])")


def blocks(start: int, cigar: str) -> list[tuple[int, int]]:
    out, pos, cur = [], start, None
    for n, op in _OP.findall(cigar):
        n = int(n)
        if op in "M=X":
            cur = (cur[0], pos + n) if cur else (pos, pos + n)
            pos += n
        elif op in "DN":
            if cur:
                out.append(cur)
                cur = None
            pos += n
    if cur:
        out.append(cur)
    return [b for b in out if b[1] > b[0]]


def kept_records(reads: pd.DataFrame) -> pd.DataFrame:
    r = reads.drop_duplicates()
    keep = ((r["flag"] & EXCLUDED) == 0) & (r["chrom"] != "*") & (r["cigar"] != "*")
    return r[keep]


def base_depth(reads: pd.DataFrame, contigs: pd.DataFrame) -> tuple[set, dict]:
    """(samples, {(sample, chrom): Counter(pos -> depth)}) on known contigs."""
    kept = kept_records(reads)
    lengths = dict(zip(contigs["chrom"], contigs["length"]))
    depth: dict = defaultdict(Counter)
    paired: dict = defaultdict(set)
    for row in kept.itertuples(index=False):
        bl = blocks(int(row.start_pos), row.cigar)
        if row.flag & 2 and not row.flag & 2048:
            for s, e in bl:
                paired[(row.sample, row.chrom, row.read_id)].update(range(s, e))
        else:
            for s, e in bl:
                for p in range(s, e):
                    depth[(row.sample, row.chrom)][p] += 1
    for (sample, chrom, _), positions in paired.items():
        for p in positions:
            depth[(sample, chrom)][p] += 1
    clipped: dict = {}
    for (sample, chrom), counter in depth.items():
        if chrom not in lengths:
            continue
        clipped[(sample, chrom)] = Counter(
            {p: d for p, d in counter.items() if 0 <= p < lengths[chrom]})
    return set(kept["sample"]), clipped


def threshold_counts(reads, contigs, targets, thresholds=(0, 1, 10, 20, 30, 100)) -> pd.DataFrame:
    samples, depth = base_depth(reads, contigs)
    rows = []
    for sample in sorted(samples):
        for t in targets.itertuples(index=False):
            d = depth.get((sample, t.chrom), Counter())
            values = [d.get(p, 0) for p in range(int(t.start_pos), int(t.end_pos))]
            row = {"sample": sample, "ord": int(t.ord)}
            for th in thresholds:
                row[f"x{th}"] = max(0, int(t.end_pos) - int(t.start_pos)) if th == 0 else sum(v >= th for v in values)
            rows.append(row)
    return pd.DataFrame(rows)


def runs(reads, contigs) -> pd.DataFrame:
    """Maximal equal-depth runs over every contig for every kept sample."""
    samples, depth = base_depth(reads, contigs)
    out = []
    for sample in sorted(samples):
        for c in contigs.itertuples(index=False):
            d = depth.get((sample, c.chrom), Counter())
            points = sorted({0, int(c.length)} | {p for p in d} | {p + 1 for p in d})
            points = [p for p in points if 0 <= p <= int(c.length)]
            for a, b in zip(points, points[1:]):
                v = d.get(a, 0)
                if out and out[-1][0] == sample and out[-1][1] == c.chrom and out[-1][4] == v and out[-1][3] == a:
                    out[-1] = (sample, c.chrom, out[-1][2], b, v)
                else:
                    out.append((sample, c.chrom, a, b, v))
    return pd.DataFrame(out, columns=["sample", "chrom", "start_pos", "end_pos", "depth"])
