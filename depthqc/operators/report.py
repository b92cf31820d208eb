"""Coverage reports: deficits, statuses and scores by region or gene.

The report answers, per sample and key (an exon's region name or a gene), how
many targeted bases missed the depth threshold: ``deficit = sum(x_t - x0)``
over the key's rows (0 when every base reached it, negative otherwise),
``size = sum(x0)``, ``status`` 'OK' / 'OUT' and ``score`` '<deficit>/<size>'.
A group with any missing count gets NULL deficit and size, so it can never
pass QC by accident.  Opposite errors may cancel, as in the original report.

The long table is the main result.  Classification and score sheets are views
of it: the first sample (bytewise) that has rows is the anchor, its keys are
the sheet rows, and every sample of the report is a column (long form: a row)
with NULL where the sample lacks the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthqc.functions import coverage_status, name_prefix, score_label
from depthqc.operators.thresholds import resolve_current
from depthqc.session import all_pairs

REPORT_COLUMNS = ("sample", "KEY", "deficit", "size", "status", "score")
# Thresholds of the gene and region reports at several depths.
MULTI_THRESHOLDS: tuple[int, ...] = (1, 10, 20, 30, 100)


def parse_thresholds(spec: str | int | Sequence[int]) -> tuple[int, ...]:
    """Thresholds from ``30``, ``(20, 30)`` or text such as ``"20, 30"``."""
    if isinstance(spec, int):
        return (spec,)
    if isinstance(spec, str):
        parts = [p.strip() for p in spec.split(",")]
        if not all(p.isdigit() for p in parts):
            raise ValueError(f"thresholds must be whole numbers separated by commas, got {spec!r}")
        return tuple(int(p) for p in parts)
    return tuple(int(t) for t in spec)


def select_thresholds(rows: DataFrame, thresholds: str | int | Sequence[int] = (30,),
                      keep: Sequence[str] = ("sample", "chrom", "start_pos", "end_pos", "region")) -> DataFrame:
    """``keep`` columns, ``x0`` and ``x<t>`` for each requested threshold.

    A requested count the rows do not carry is an error naming the column,
    raised before any work starts.
    """
    wanted = ["x0", *[f"x{t}" for t in parse_thresholds(thresholds) if t != 0]]
    absent = [c for c in wanted if c not in rows.columns]
    if absent:
        raise ValueError(f"threshold counts not present: {', '.join(absent)}")
    return rows.select(*[c for c in keep if c in rows.columns], *dict.fromkeys(wanted))


def _guarded_sum(value: F.Column, *needed: str) -> F.Column:
    """``sum(value)``, or NULL when any of ``needed`` is NULL in the group."""
    any_null = F.col(needed[0]).isNull()
    for c in needed[1:]:
        any_null = any_null | F.col(c).isNull()
    return F.when(~F.bool_or(any_null), F.sum(value))


def deficit_summary(rows: DataFrame, key: str, threshold: int = 30, group: Sequence[str] = ("sample",)) -> DataFrame:
    """Per ``group`` and ``key``: ``deficit``, ``size``, ``status`` and ``score``.

    ``rows`` need ``x0`` and ``x<threshold>``; rows with a NULL key are dropped.
    """
    xt = f"x{threshold}"
    keys = [*group, key]
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(*keys)
        .agg(
            _guarded_sum(F.col(xt) - F.col("x0"), "x0", xt).alias("deficit"),
            _guarded_sum(F.col("x0"), "x0", xt).alias("size"),
        )
        .select(*keys, "deficit", "size",
                coverage_status("deficit").alias("status"),
                score_label("deficit", "size").alias("score"))
    )


def with_gene_name(rows: DataFrame, source: str = "region") -> DataFrame:
    """Gene of an annotated region name: the text before its first dot."""
    return rows.withColumn("gene_name", name_prefix(source))


def region_report(threshold_rows: DataFrame, threshold: int = 30) -> DataFrame:
    """The deployed report: per sample and exact region text, at ``threshold``."""
    resolved = select_thresholds(resolve_current(threshold_rows, "sample", "region"), threshold)
    return deficit_summary(resolved, "region", threshold)


def gene_report(threshold_rows: DataFrame, threshold: int = 30) -> DataFrame:
    """Per sample and gene (region text before its first dot), at ``threshold``."""
    resolved = with_gene_name(select_thresholds(resolve_current(threshold_rows), threshold))
    return deficit_summary(resolved, "gene_name", threshold)


def multi_threshold_summary(rows: DataFrame, key: str, thresholds: Sequence[int] = MULTI_THRESHOLDS) -> DataFrame:
    """Deficits at every threshold from one aggregation, unpivoted to
    ``(threshold, sample, key, deficit, size, status, score)``."""
    aggs = []
    for t in thresholds:
        xt = f"x{t}"
        aggs.append(_guarded_sum(F.col(xt) - F.col("x0"), "x0", xt).alias(f"d{t}"))
        aggs.append(_guarded_sum(F.col("x0"), "x0", xt).alias(f"s{t}"))
    wide = rows.filter(F.col(key).isNotNull()).groupBy("sample", key).agg(*aggs)
    per_threshold = F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"d{t}").alias("deficit"), F.col(f"s{t}").alias("size"))
        for t in thresholds
    ])
    return (
        wide.select("sample", key, F.inline(per_threshold))
        .select(F.col("threshold").cast("int"), "sample", key, "deficit", "size",
                coverage_status("deficit").alias("status"),
                score_label("deficit", "size").alias("score"))
    )


def multi_threshold_gene_report(threshold_rows: DataFrame, thresholds: Sequence[int] = MULTI_THRESHOLDS) -> DataFrame:
    resolved = with_gene_name(select_thresholds(resolve_current(threshold_rows), thresholds))
    return multi_threshold_summary(resolved, "gene_name", parse_thresholds(thresholds))


def multi_threshold_region_deficit(threshold_rows: DataFrame, thresholds: Sequence[int] = MULTI_THRESHOLDS) -> DataFrame:
    resolved = select_thresholds(resolve_current(threshold_rows, "sample", "region"), thresholds)
    return multi_threshold_summary(resolved, "region", parse_thresholds(thresholds)).drop("score")


def anchored_long(report: DataFrame, key: str, values: Sequence[str], by: Sequence[str] = (),
                  samples: DataFrame | None = None) -> DataFrame:
    """Long form of a classification or score sheet.

    Within each ``by`` group (e.g. threshold) the first sample is the anchor:
    one row per (anchor key, sample of the group), with that sample's ``values``
    or NULL when it lacks the key.  Samples are sorted bytewise.  With
    ``samples(sample, place)`` they come by place instead, those without any
    key have rows too, and the anchor is the first that has a key.
    """
    by = list(by)
    present = report.select(*by, "sample").distinct()
    ordered = present.withColumn("place", F.col("sample")) if samples is None else present.join(samples, "sample")
    anchors = ordered.groupBy(*by).agg(F.min_by("sample", "place").alias("sample"))
    keys = report.join(anchors, [*by, "sample"], "left_semi").select(*by, key)
    pairs = all_pairs(keys, present, "sample", by) if samples is None else all_pairs(keys, samples.select("sample"), "sample")
    return pairs.join(
        report.select(*by, key, "sample", *values), [*by, key, "sample"], "left").select(*by, key, "sample", *values)


def wide_sheet(long: DataFrame, key: str, value: str, column_prefix: str = "", by: Sequence[str] = (),
               samples: Sequence[str] | None = None) -> DataFrame:
    """Pivot a long sheet to one column per sample, in the order of ``samples`` or else bytewise.

    The column list is the report's sample list, which is small and which the
    sheet needs on the driver anyway as its header.  A label that differs from
    an earlier column's name only by case gets a ``~`` behind it.
    """
    if samples is None:
        samples = sorted(r[0] for r in long.select("sample").distinct().collect())
    place = F.create_map(*(x for k, s in enumerate(samples) for x in (F.lit(s), F.lit(k))))[F.col("sample")]
    wide = long.withColumn("_at", place).groupBy(*by, key).pivot("_at", list(range(len(samples)))).agg(F.first(value))
    names = list(by) + [key]
    taken = {x.lower() for x in names}
    for sample in samples:
        name = f"{column_prefix}{sample}"
        while name.lower() in taken:
            name += "~"
        taken.add(name.lower())
        names.append(name)
    return wide.toDF(*names).orderBy(*by, key)
