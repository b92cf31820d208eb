"""Per-base read depth without a row per base.

Depth is computed in genome tiles of ``width`` bases so that no task ever
holds a whole chromosome:

1. Records that count are shuffled once, by ``(sample, chrom, tile)``, so a hot
   sample spreads over its tiles; a record that crosses a tile's edge goes to
   both tiles.  If only targets matter, tiles without one and most reads beside
   the targets are left out before, and samples stay together in a tile, where
   the panel can meet their runs.
2. A scaffold adds every tile of every contig for every sample as a piece
   without reads, so uncovered stretches become zero-depth runs.  Samples meet
   contigs in blocks of contigs.
3. Inside a tile, repeated records are dropped, covered blocks are cut at the
   tile's and contig's edges, and mates are merged: what they cover together
   inside a tile needs nothing from outside it.  Each piece then gives +1 at its
   start and -1 at its end, whose running sum is the depth.
4. The resulting *tile runs* -- maximal constant-depth stretches clipped to
   tiles -- are joined to targets on ``(chrom, tile)`` with an overlap test.  A
   run lies in one tile, so no base is counted twice.
5. Maximal runs (for publication) stitch only the runs touching a tile edge, per
   ``(sample, chrom)``.

Targets outside the dictionary or beyond a contig's end still get a row for
every sample: the scaffold extends over the span the panel names, where the
depth is zero, while published runs keep to the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthqc.operators.alignments import (
    ALIGNMENT_COLUMNS, cigar_blocks, counts_toward_depth, group_hash, kept_samples, merge_mate_overlaps, reference_length)
from depthqc.session import all_pairs, deal, ensure_checkpoint_dir, spread

# Bases per genome tile: a tile's events must fit comfortably in one task.
DEPTH_TILE_WIDTH = 100_000
# Depth thresholds of the per-target counts, as published by depth runs.
DEPTH_THRESHOLDS: tuple[int, ...] = (0, 1, 10, 20, 30, 100)
# Bases per bin of the run-to-target join: a run meets only the targets of
# its own bins, a handful even in gene-dense stretches.
JOIN_BIN_WIDTH = 1_000
# Bases that share a row of the panel's outline.  The outline goes to every
# task, so the genome's length limits it, not the number of targets.
OUTLINE_WIDTH = 5_000


def _tile(pos: Column, width: int) -> Column:
    return F.floor(pos / F.lit(width)).cast("bigint")


def scaffold_spans(contigs: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Per contig the span ``[lo, hi)`` depth is tiled over.

    Known contigs span ``[0, length)``; with ``targets`` the span widens to
    hold every target position, and contigs only the panel names are added
    (``length`` NULL).
    """
    known = contigs.select("chrom", "length")
    if targets is None:
        return known.select("chrom", "length", F.lit(0).cast("bigint").alias("lo"), F.col("length").alias("hi"))
    panel = targets.groupBy("chrom").agg(
        F.min("start_pos").alias("tmin"), F.max("end_pos").alias("tmax"), F.max("start_pos").alias("smax"))
    both = known.join(panel, "chrom", "full_outer")
    zero = F.lit(0).cast("bigint")
    return both.select(
        "chrom", "length",
        F.least(zero, F.coalesce("tmin", zero)).alias("lo"),
        F.greatest(F.coalesce("length", zero), F.coalesce("tmax", zero),
                   F.coalesce(F.col("smax") + 1, zero)).alias("hi"),
    ).filter(F.col("hi") > F.col("lo"))


def scaffold_pieces(samples: DataFrame, spans: DataFrame, width: int = DEPTH_TILE_WIDTH) -> DataFrame:
    """Every tile of every span as a piece without reads, for every sample.

    A tile in which the contig ends, or begins, has a second such piece with its
    edge there, so that no run crosses it.
    """
    per_span = all_pairs(samples.select("sample"), spans.select("chrom", "length", "lo", "hi"), "chrom")
    tiles = per_span.withColumn("tile", F.explode(F.sequence(_tile(F.col("lo"), width), _tile(F.col("hi") - 1, width))))
    t_lo = F.greatest(F.col("lo"), F.col("tile") * width)
    t_hi = F.least(F.col("hi"), (F.col("tile") + 1) * width)

    def piece(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start_pos"), end.alias("end_pos"))

    def inside(pos: Column) -> Column:
        return F.least(F.greatest(pos, t_lo), t_hi)

    whole = piece(t_lo, t_hi)
    known = piece(inside(F.lit(0).cast("bigint")), inside(F.coalesce(F.col("length"), t_hi)))
    cut = (known["start_pos"] > t_lo) & (known["start_pos"] < t_hi) | (known["end_pos"] > t_lo) & (known["end_pos"] < t_hi)
    return tiles.select("sample", "chrom", "tile", F.inline(F.when(cut, F.array(whole, known)).otherwise(F.array(whole))),
                        F.lit(0).alias("reads"))


def read_pieces(intervals: DataFrame, contigs: DataFrame, width: int = DEPTH_TILE_WIDTH) -> DataFrame:
    """Covered intervals clipped to known contigs and cut at tile edges, each with one read."""
    known = F.broadcast(contigs.select("chrom", "length"))
    clipped = intervals.join(known, "chrom", "inner").select(
        "sample", "chrom",
        F.greatest(F.col("start_pos"), F.lit(0)).alias("s"),
        F.least(F.col("end_pos"), F.col("length")).alias("e"),
    ).filter(F.col("e") > F.col("s"))
    tiled = clipped.withColumn("tile", F.explode(F.sequence(_tile(F.col("s"), width), _tile(F.col("e") - 1, width))))
    return tiled.select(
        "sample", "chrom", "tile",
        F.greatest(F.col("s"), F.col("tile") * width).alias("start_pos"),
        F.least(F.col("e"), (F.col("tile") + 1) * width).alias("end_pos"),
        F.lit(1).alias("reads"))


def tile_records(reads: DataFrame, contigs: DataFrame, width: int = DEPTH_TILE_WIDTH, outline: DataFrame | None = None) -> DataFrame:
    """Records that count toward depth, with each ``tile`` of known contigs that they span.

    With ``outline``, as from ``panel_outline``, only tiles where they meet it.
    """
    known = F.broadcast(contigs.select("chrom", "length"))
    begin = F.greatest("start_pos", F.lit(0))
    last = F.greatest(begin, F.least(F.col("start_pos") + reference_length(F.col("cigar")), "length") - 1)
    # the list is never empty; the outer form spares a check that would read each CIGAR again
    tiled = reads.select(*ALIGNMENT_COLUMNS).filter(counts_toward_depth()).join(known, "chrom").select(
        *ALIGNMENT_COLUMNS, begin.alias("begin"), last.alias("last")).select(
        "*", F.explode_outer(F.sequence(_tile(F.col("begin"), width), _tile(F.col("last"), width))).alias("tile"))
    if outline is not None:
        meets = F.expr("chrom = panel_chrom and tile = panel_tile and begin < panel_end and last >= panel_start")
        tiled = tiled.join(F.broadcast(outline), meets, "left_semi")
    return tiled.select(*ALIGNMENT_COLUMNS, "tile")


def pieces_in_tiles(dealt: DataFrame, contigs: DataFrame, width: int = DEPTH_TILE_WIDTH, part: Column | None = None) -> DataFrame:
    """Pieces as from ``read_pieces`` and ``scaffold_pieces``, from records and scaffold dealt by tile together.

    A scaffold piece has an ``end_pos``, a record its CIGAR.  With ``part``, a condition on records, all
    pieces come twice: for all records, and with ``in_part`` for those that meet it.
    """
    dealt = dealt.dropDuplicates()
    is_read, keys = F.col("cigar").isNotNull(), ["tile", "reads"]
    if part is not None:
        both = F.array(F.lit(False), F.lit(True))
        dealt = dealt.withColumn("in_part", F.explode(F.when(is_read & ~part, F.array(F.lit(False))).otherwise(both)))
        keys.append("in_part")
    whole = F.array(F.struct("start_pos", "end_pos"))
    flagged = dealt.withColumns({"flag": F.coalesce("flag", F.lit(0)), "reads": is_read.cast("int")})
    blocks = flagged.select("sample", "chrom", "read_id", "flag", *keys, F.inline_outer(
        F.when(is_read, cigar_blocks(F.col("start_pos"), F.col("cigar"))).otherwise(whole))).filter("reads = 0 or end_pos > start_pos")
    cut = blocks.withColumns({
        "start_pos": F.greatest("start_pos", F.col("tile") * width), "end_pos": F.least("end_pos", (F.col("tile") + 1) * width)})
    merged = merge_mate_overlaps(cut.filter("reads = 0 or end_pos > start_pos"), *keys)
    known = F.broadcast(contigs.select("chrom", "length"))
    start = F.when(F.col("reads") == 1, F.greatest("start_pos", F.lit(0))).otherwise(F.col("start_pos"))
    end = F.when(F.col("reads") == 1, F.least("end_pos", "length")).otherwise(F.col("end_pos"))
    clipped = merged.join(known, "chrom", "left").select("sample", "chrom", *keys, start.alias("start_pos"), end.alias("end_pos"))
    return clipped.filter((F.col("reads") == 0) | (F.col("end_pos") > F.col("start_pos")))


def tile_runs(pieces: DataFrame) -> DataFrame:
    """Maximal constant-depth stretches inside each tile:
    ``(sample, chrom, tile, start_pos, end_pos, depth)``, and ``in_part`` if the pieces have it.

    Pieces come dealt by tile, and their edges are sorted once; a sort can
    leave memory for disk where a table of positions would have to fit.  A
    position where as many reads end as begin starts no new run, unless a piece
    without reads has its edge there.
    """
    tile = ("sample", "chrom", "tile", *(x for x in pieces.columns if x == "in_part"))
    delta, edge = F.col("reads").cast("bigint"), F.col("reads") == 0
    edges = pieces.select(group_hash(*tile), *tile, F.inline(F.array(
        F.struct(F.col("start_pos").alias("pos"), delta.alias("delta"), edge.alias("edge")),
        F.struct(F.col("end_pos").alias("pos"), (-delta).alias("delta"), edge.alias("edge")))))
    # of the edges at one position, those of pieces without reads come last
    w = Window.partitionBy("key_hash", *tile).orderBy("pos", "edge")
    depth, following = F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lead("pos").over(w)
    at_pos = edges.select("key_hash", *tile, "pos", "edge", depth.alias("depth"), following.alias("following")).filter(
        F.col("following").isNull() | (F.col("following") > F.col("pos")))
    starts = at_pos.select("key_hash", *tile, "pos", "edge", "depth", F.lag("depth").over(w).alias("before")).filter(
        F.col("edge") | F.col("before").isNull() | (F.col("before") != F.col("depth")))
    return starts.select(*tile, F.col("pos").alias("start_pos"), F.lead("pos").over(w).alias("end_pos"), "depth").filter(
        F.col("end_pos").isNotNull())


def panel_tiles(targets: DataFrame, width: int = DEPTH_TILE_WIDTH) -> DataFrame:
    """Each ``(chrom, tile)`` that holds a target; an empty target lies at its start."""
    last = F.greatest(F.col("end_pos"), F.col("start_pos") + 1) - 1
    return targets.select("chrom", F.explode(F.sequence(_tile(F.col("start_pos"), width), _tile(last, width))).alias("tile")).distinct()


def panel_outline(targets: DataFrame, width: int = DEPTH_TILE_WIDTH, outline_width: int = OUTLINE_WIDTH) -> DataFrame:
    """Spans of each tile that together hold all targets: one for those that begin in the same ``outline_width`` bases of it."""
    reach = F.greatest(F.col("end_pos"), F.col("start_pos") + 1)
    tiled = targets.select("chrom", "start_pos", reach.alias("reach"), F.explode(F.sequence(
        _tile(F.col("start_pos"), width), _tile(reach - 1, width))).alias("tile"))
    inside = tiled.select("chrom", "tile", F.greatest("start_pos", F.col("tile") * width).alias("start_pos"), "reach")
    return inside.groupBy(F.col("chrom").alias("panel_chrom"), F.col("tile").alias("panel_tile"), _tile(F.col("start_pos"), outline_width).alias("part")).agg(
        F.min("start_pos").alias("panel_start"), F.max("reach").alias("panel_end")).drop("part")


def depth_tile_runs(reads: DataFrame, contigs: DataFrame, targets: DataFrame | None = None,
                    width: int = DEPTH_TILE_WIDTH, intervals: DataFrame | None = None, on_panel: bool = False,
                    part: Column | None = None, off_panel: bool = False) -> DataFrame:
    """Reads to tile runs for every sample with kept records.

    ``intervals`` replaces the covered intervals derived from ``reads`` (for
    example a sampled subset); the sample set always comes from ``reads``.
    ``on_panel`` leaves out tiles that hold no target, and most reads beside the
    targets, so that depth holds only on them; ``off_panel`` leaves out tiles that
    hold a target.  With ``part``, a condition on records, all tiles come twice: with
    the depth of all records, and with ``in_part`` for that of the records that
    meet it.
    """
    scaffold, n_reads = scaffold_pieces(kept_samples(reads), scaffold_spans(contigs, targets), width), reads.count()
    if intervals is None:
        outline = panel_outline(targets, width) if on_panel else None
        found = tile_records(spread(reads, n_reads, "chrom", _tile(F.col("start_pos"), width)), contigs, width, outline)
    else:
        found = read_pieces(intervals, contigs, width)
    if on_panel or off_panel:
        # one row per tile of the genome at most
        tiles, kept = F.broadcast(panel_tiles(targets, width)), "left_semi" if on_panel else "left_anti"
        scaffold, found = (x.join(tiles, ["chrom", "tile"], kept) for x in (scaffold, found))
    if intervals is None:
        scaffold = scaffold.drop("reads")
    # the panel meets its runs by tile, whatever their sample
    keys = ("chrom", "tile") if on_panel else ("sample", "chrom", "tile")
    dealt = deal(found.unionByName(scaffold, allowMissingColumns=intervals is None), n_reads, *keys)
    return tile_runs(pieces_in_tiles(dealt, contigs, width, part) if intervals is None else dealt)


def known_runs(runs: DataFrame, contigs: DataFrame) -> DataFrame:
    """Tile runs inside ``[0, length)`` of dictionary contigs, with ``length``."""
    known = F.broadcast(contigs.select("chrom", "length"))
    return runs.join(known, "chrom", "inner").filter(
        (F.col("start_pos") >= 0) & (F.col("end_pos") <= F.col("length")))


def maximal_runs(runs: DataFrame, contigs: DataFrame, width: int = DEPTH_TILE_WIDTH) -> DataFrame:
    """Maximal equal-depth runs per sample over every dictionary contig.

    Tile runs are maximal inside their tile, so only runs touching a tile
    edge -- at most two per tile -- are stitched per ``(sample, chrom)``.  The
    tile runs feed both the interior and the edge branch, so they are
    checkpointed once rather than recomputed from the reads.
    """
    ensure_checkpoint_dir(runs.sparkSession)
    inside = known_runs(runs, contigs).checkpoint()
    lo_edge = (F.col("start_pos") == F.col("tile") * width) & (F.col("start_pos") > 0)
    hi_edge = (F.col("end_pos") == (F.col("tile") + 1) * width) & (F.col("end_pos") < F.col("length"))
    edge = lo_edge | hi_edge
    interior = inside.filter(~edge).select("sample", "chrom", "start_pos", "end_pos", "depth")
    by_pos = Window.partitionBy("sample", "chrom").orderBy("start_pos")
    joins_prev = (F.lag("end_pos").over(by_pos) == F.col("start_pos")) & (F.lag("depth").over(by_pos) == F.col("depth"))
    at_edge = inside.filter(edge)
    stitched = (
        deal(at_edge, at_edge.count(), "sample", "chrom")
        .withColumn("grp", F.sum(F.when(F.coalesce(joins_prev, F.lit(False)), 0).otherwise(1)).over(by_pos))
        .groupBy("sample", "chrom", "grp")
        .agg(F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos"), F.first("depth").alias("depth"))
        .drop("grp")
    )
    return interior.unionByName(stitched)


def targets_by_tile(targets: DataFrame, width: int = DEPTH_TILE_WIDTH, bin_width: int = JOIN_BIN_WIDTH) -> DataFrame:
    """``(chrom, tile, bins)``: for each bin of a tile, counted from the tile's start, the targets that touch it.

    A bin without targets is NULL.  An empty target lies at its start
    (``reach = start + 1``), so it still meets exactly one run per sample.
    """
    reach = F.greatest(F.col("end_pos"), F.col("start_pos") + 1)
    lines = targets.select("chrom", F.struct("ord", "start_pos", "end_pos", reach.alias("reach")).alias("line"))
    tiled = lines.select("*", F.explode(F.sequence(_tile(F.col("line.start_pos"), width), _tile(F.col("line.reach") - 1, width))).alias("tile"))
    first = F.greatest(F.col("line.start_pos") - F.col("tile") * width, F.lit(0))
    last = F.least(F.col("line.reach") - F.col("tile") * width, F.lit(width)) - 1
    in_bin = tiled.select("*", F.explode(F.sequence(_tile(first, bin_width), _tile(last, bin_width))).alias("bin")).groupBy(
        "chrom", "tile", "bin").agg(F.collect_list("line").alias("lines"))
    found = in_bin.groupBy("chrom", "tile").agg(F.collect_list(F.struct("bin", "lines")).alias("found"))
    every = F.sequence(F.lit(0), F.lit((width - 1) // bin_width))
    return found.select("chrom", "tile", F.transform(
        every, lambda k: F.get(F.filter("found", lambda x: x["bin"] == k), F.lit(0))["lines"]).alias("bins"))


def run_target_overlaps(runs: DataFrame, targets: DataFrame, width: int = DEPTH_TILE_WIDTH,
                        bin_width: int = JOIN_BIN_WIDTH) -> DataFrame:
    """``(sample, ord, depth, start_pos, end_pos, bases)`` for each tile run
    meeting each target; ``bases`` is the overlap length (0 for the single
    row an empty target gets).

    The panel comes to the runs, one row for each tile: runs on the panel are
    dealt by tile already, so they stay where they are however large the panel
    is.  Inside a tile a run meets only the targets of its own bins.  A
    pair spanning several bins is counted only in the bin where the overlap
    starts, so no base is counted twice.
    """
    in_tile, tile_start = targets_by_tile(targets, width, bin_width), F.col("tile") * width
    met = (
        runs.select("sample", "chrom", "tile", "start_pos", "end_pos", "depth")
        .join(F.broadcast(panel_tiles(targets, width)), ["chrom", "tile"], "left_semi")
        .join(in_tile.hint("shuffle_hash"), ["chrom", "tile"])
        .select("sample", "depth", "start_pos", "end_pos", tile_start.alias("tile_start"), "bins", F.explode(F.sequence(
            _tile(F.col("start_pos") - tile_start, bin_width), _tile(F.col("end_pos") - 1 - tile_start, bin_width))).alias("bin"))
        .select("sample", "depth", "start_pos", "end_pos", "tile_start", "bin", F.explode(F.get("bins", F.col("bin").cast("int"))).alias("line"))
    )
    s = F.greatest(F.col("start_pos"), F.col("line.start_pos"))
    e = F.least(F.col("end_pos"), F.col("line.end_pos"))
    return met.filter(
        (F.col("start_pos") < F.col("line.reach")) & (F.col("line.start_pos") < F.col("end_pos"))
        & (_tile(s - F.col("tile_start"), bin_width) == F.col("bin"))
    ).select(
        "sample", "line.ord", "depth",
        s.alias("start_pos"), F.greatest(e, s).alias("end_pos"),
        F.greatest(e - s, F.lit(0)).alias("bases"),
    )


def target_depth_histogram(runs: DataFrame, targets: DataFrame, width: int = DEPTH_TILE_WIDTH,
                           bin_width: int = JOIN_BIN_WIDTH) -> DataFrame:
    """``(sample, ord, depth, bases)``: bases of each target line at each depth.

    Every (sample, target line) pair has at least one row.
    """
    return (
        run_target_overlaps(runs, targets, width, bin_width)
        .groupBy("sample", "ord", "depth").agg(F.sum("bases").alias("bases"))
    )


def threshold_counts(overlaps: DataFrame, targets: DataFrame,
                     thresholds: Sequence[int] = DEPTH_THRESHOLDS) -> DataFrame:
    """Per sample and target line: bases at depth >= t for each threshold;
    ``x0`` is the line's length (0 for empty lines).

    ``overlaps`` holds ``(sample, ord, depth, bases)`` rows: the run-target
    overlaps themselves or their per-depth histogram.  The counts are sums,
    so both give the same result; passing the overlaps needs one shuffle on
    ``(sample, ord)``, with partial sums before it.
    """
    sums = [
        F.sum(F.when(F.col("depth") >= t, F.col("bases")).otherwise(0)).alias(f"x{t}")
        for t in thresholds if t > 0
    ]
    per_target = overlaps.groupBy("sample", "ord").agg(*sums)
    lines = targets.select("ord", "chrom", "start_pos", "end_pos", F.col("name").alias("region"))
    x0 = F.greatest(F.col("end_pos") - F.col("start_pos"), F.lit(0)).alias("x0")
    counts = [x0 if t == 0 else F.col(f"x{t}") for t in thresholds]
    return per_target.join(lines, "ord", "inner").select(
        "sample", "ord", "chrom", "start_pos", "end_pos", "region", *counts)


def region_mean_depth(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Mean depth over each target line, uncovered bases counting as zero.

    Like ``threshold_counts``, it takes the overlaps or their histogram.
    """
    total = histogram.groupBy("sample", "ord").agg(F.sum(F.col("depth") * F.col("bases")).alias("sum_depth"))
    lines = targets.select("ord", "name", (F.col("end_pos") - F.col("start_pos")).alias("length"))
    return total.join(lines, "ord", "inner").select(
        "sample", "ord", F.col("name").alias("region"),
        F.when(F.col("length") > 0, F.col("sum_depth") / F.col("length")).alias("mean_depth"))


def overlap_targets(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Bases of each non-empty target line at each depth, per sample."""
    non_empty = targets.filter(F.col("end_pos") > F.col("start_pos")).select("ord")
    return histogram.join(non_empty, "ord", "left_semi").filter(F.col("bases") > 0).select(
        "sample", "ord", "depth", "bases")


def sample_target_histogram(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """``(sample, depth, bases)`` over the bases of every non-empty target line."""
    return overlap_targets(histogram, targets).groupBy("sample", "depth").agg(F.sum("bases").alias("bases"))


def coverage_uniformity(histogram: DataFrame, targets: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean target depth of each of ``samples`` and the share of target bases at
    or above a fifth of it; both are NULL without target bases."""
    hist = sample_target_histogram(histogram, targets)
    w = Window.partitionBy("sample")
    total = F.sum("bases").over(w)
    mean = F.sum(F.col("depth") * F.col("bases")).over(w) / total
    found = (
        hist.select("sample", "depth", "bases", mean.alias("mean_depth"))
        .groupBy("sample", "mean_depth")
        .agg((F.sum(F.when(F.col("depth") >= 0.2 * F.col("mean_depth"), F.col("bases")).otherwise(0))
              / F.sum("bases")).alias("uniformity"))
    )
    return samples.select("sample").join(found, "sample", "left")


def target_depth_quantiles(histogram: DataFrame, targets: DataFrame,
                           quantiles: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Per sample, depth quantiles of the target-base multiset.

    Computed exactly from the per-sample depth histogram (its size is the
    number of distinct depths), so they meet any rank tolerance.
    """
    hist = sample_target_histogram(histogram, targets)
    w = Window.partitionBy("sample").orderBy("depth")
    cum = hist.select(
        "sample", "depth",
        F.sum("bases").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("bases").over(Window.partitionBy("sample")).alias("total"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.lit(q) * F.col("total"), F.col("depth"))).alias(f"p{round(q * 100)}")
        for q in quantiles
    ]
    return cum.groupBy("sample").agg(F.max("total").alias("bases"), *picks)


def scope_lines(targets: DataFrame, contigs: DataFrame, width: int = DEPTH_TILE_WIDTH) -> DataFrame:
    """Lines whose overlaps with the runs on the panel give both scopes of ``scope_histograms``.

    Their ``ord`` names the scope and the contig: 'region' for the target
    lines, and 'global' for one more line over each tile that holds a target.
    """
    counted = targets.filter(F.col("end_pos") > F.col("start_pos")).join(contigs.select("chrom"), "chrom", "left_semi").select(
        "ord", F.struct(F.lit("region").alias("scope"), "chrom").alias("counted"))
    region = targets.join(counted, "ord").select(F.col("counted").alias("ord"), "chrom", "start_pos", "end_pos")
    tiles = panel_tiles(region, width).join(F.broadcast(contigs.select("chrom", "length")), "chrom").select(
        F.struct(F.lit("global").alias("scope"), "chrom").alias("ord"), "chrom",
        F.greatest(F.col("tile") * width, F.lit(0)).alias("start_pos"), F.least((F.col("tile") + 1) * width, "length").alias("end_pos"))
    return region.unionByName(tiles.filter(F.col("end_pos") > F.col("start_pos")))


def scope_histograms(runs: DataFrame, histogram: DataFrame, targets: DataFrame | None, contigs: DataFrame) -> DataFrame:
    """``(sample, chrom, depth, bases, scope)`` for the 'global' scope (every
    dictionary contig) and the 'region' scope (non-empty target lines on
    dictionary contigs), with ``chrom = 'total'`` rows summing each scope.

    ``histogram`` holds ``(sample, ord, depth, bases)``: run-target overlaps
    or their per-depth histogram.  Without ``targets`` it is that of
    ``scope_lines``, and ``runs`` are only those off the panel.  Per-contig and
    total rows come from one aggregation over grouping sets, so the runs are not
    computed again for the totals.
    """
    genome = known_runs(runs, contigs).select(
        "sample", F.lit("global").alias("scope"), "chrom", "depth",
        (F.col("end_pos") - F.col("start_pos")).alias("bases"))
    if targets is None:
        on_lines = histogram.select("sample", "ord.scope", "ord.chrom", "depth", "bases")
    else:
        lines = targets.filter(F.col("end_pos") > F.col("start_pos")).join(
            contigs.select("chrom"), "chrom", "left_semi").select("ord", "chrom")
        on_lines = histogram.join(lines, "ord", "inner").select(
            "sample", F.lit("region").alias("scope"), "chrom", "depth", "bases")
    keys = ["sample", "scope", "chrom", "depth"]
    sums = genome.unionByName(on_lines).groupingSets(
        [keys, ["sample", "scope", "depth"]], *keys
    ).agg(F.sum("bases").alias("bases"), F.grouping("chrom").alias("is_total"))
    return sums.filter(F.col("bases") > 0).select(
        "sample",
        F.when(F.col("is_total") == 1, F.lit("total")).otherwise(F.col("chrom")).alias("chrom"),
        "depth", "bases", "scope",
    )


def depth_distribution(scoped: DataFrame) -> DataFrame:
    """Share of bases at or above each depth 0..max per (sample, scope, chrom).

    Depths absent from a group's histogram inherit the share of the next
    present depth, generated by a bounded ``sequence`` per present depth.
    """
    g = ["sample", "scope", "chrom"]
    w = Window.partitionBy(*g).orderBy(F.col("depth").desc())
    at_least = F.sum("bases").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    below = F.lag("depth").over(Window.partitionBy(*g).orderBy("depth"))
    ranked = scoped.select(*g, "depth", at_least.alias("ge"), F.coalesce(below, F.lit(-1)).alias("prev"),
                           F.sum("bases").over(Window.partitionBy(*g)).alias("total"))
    return ranked.select(
        *g, F.explode(F.sequence(F.col("prev") + 1, F.col("depth"))).alias("depth"),
        (F.col("ge") / F.col("total")).alias("fraction"),
    )


def depth_summary(scoped: DataFrame) -> DataFrame:
    """Length, summed depth, mean, min and max depth per (sample, scope, chrom)."""
    return scoped.groupBy("sample", "scope", "chrom").agg(
        F.sum("bases").alias("length"),
        F.sum(F.col("depth") * F.col("bases")).alias("bases"),
        F.min("depth").alias("min_depth"), F.max("depth").alias("max_depth"),
    ).select("sample", "scope", "chrom", "length", "bases",
             (F.col("bases") / F.col("length")).alias("mean"), "min_depth", "max_depth")


def low_coverage_intervals(runs: DataFrame, targets: DataFrame, threshold: int = 30,
                           width: int = DEPTH_TILE_WIDTH) -> DataFrame:
    """Maximal stretches inside each non-empty target line with depth below
    ``threshold``, with their lowest depth."""
    lines = targets.filter(F.col("end_pos") > F.col("start_pos"))
    low = run_target_overlaps(runs, lines, width).filter((F.col("depth") < threshold) & (F.col("bases") > 0))
    w = Window.partitionBy("sample", "ord").orderBy("start_pos")
    fresh = F.coalesce(F.lag("end_pos").over(w) != F.col("start_pos"), F.lit(True))
    chrom = lines.select("ord", "chrom")
    return (
        low.withColumn("grp", F.sum(fresh.cast("bigint")).over(w))
        .groupBy("sample", "ord", "grp")
        .agg(F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos"),
             F.min("depth").alias("min_depth"))
        .join(chrom, "ord", "inner")
        .select("sample", "ord", "chrom", "start_pos", "end_pos", "min_depth")
    )


def pileup_hotspots(maximal: DataFrame, top: int = 10) -> DataFrame:
    """Each sample's ``top`` deepest runs (depth > 0), ranked by depth, then
    contig and start.  As the rank is limited, Spark keeps ``top`` runs of a
    sample in each task before it shuffles them."""
    order = [F.col("depth").desc(), F.col("chrom").asc(), F.col("start_pos").asc()]
    rank = F.row_number().over(Window.partitionBy("sample").orderBy(*order))
    return maximal.filter(F.col("depth") > 0).withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "sample", F.col("rank").cast("int").alias("rank"), "chrom", "start_pos", "end_pos", "depth")


def on_target_rate(intervals: DataFrame, footprint: DataFrame, samples: DataFrame, bin_width: int = JOIN_BIN_WIDTH) -> DataFrame:
    """For each of ``samples``: covered bases, those inside the merged panel, and their ratio.

    Intervals are cut at the edges of bins, and each piece meets the panel's
    disjoint intervals of its bin in one row, so both sums come from one pass.
    The ratio is NULL without covered bases.
    """
    def binned(rows: DataFrame) -> DataFrame:
        cut = rows.withColumn("bin", F.explode(F.sequence(_tile(F.col("start_pos"), bin_width), _tile(F.col("end_pos") - 1, bin_width))))
        return cut.withColumn("start_pos", F.greatest("start_pos", F.col("bin") * bin_width)).withColumn(
            "end_pos", F.least("end_pos", (F.col("bin") + 1) * bin_width))

    panel = binned(footprint.select("chrom", "start_pos", "end_pos")).groupBy("chrom", "bin").agg(
        F.collect_list(F.struct("start_pos", "end_pos")).alias("parts"))
    shared = F.aggregate(
        F.coalesce("parts", F.array()), F.lit(0).cast("bigint"),
        lambda total, x: total + F.greatest(F.least("end_pos", x["end_pos"]) - F.greatest("start_pos", x["start_pos"]), F.lit(0)))
    sums = binned(intervals.select("sample", "chrom", "start_pos", "end_pos")).join(panel, ["chrom", "bin"], "left").groupBy("sample").agg(
        F.sum(F.col("end_pos") - F.col("start_pos")).alias("aligned"), F.sum(shared).alias("inside"))
    found = samples.select("sample").join(sums, "sample", "left")
    return found.select(
        "sample", F.coalesce("aligned", F.lit(0).cast("bigint")).alias("aligned_bases"),
        F.coalesce("inside", F.lit(0).cast("bigint")).alias("on_target_bases"),
        F.try_divide(F.col("inside").cast("double"), F.col("aligned").cast("double")).alias("rate"))


def gene_mean_depth(histogram: DataFrame, annotated: DataFrame) -> DataFrame:
    """Length-weighted mean depth per sample and annotated gene."""
    from depthqc.functions import name_prefix

    lines = annotated.select(
        "ord", name_prefix("name").alias("gene"),
        F.greatest(F.col("end_pos") - F.col("start_pos"), F.lit(0)).alias("length"))
    per_line = histogram.groupBy("sample", "ord").agg(F.sum(F.col("depth") * F.col("bases")).alias("sum_depth"))
    return (
        per_line.join(lines, "ord", "inner")
        .groupBy("sample", "gene")
        .agg(F.sum("length").alias("bases"), F.sum("sum_depth").alias("sum_depth"))
        .select("sample", "gene", "bases",
                F.when(F.col("bases") > 0, F.col("sum_depth") / F.col("bases")).alias("mean_depth"))
    )


def sample_fragments(intervals: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Intervals of a random ``fraction`` of fragments (read ids) per sample.

    The choice is a hash of (sample, read_id, seed), so every record of a
    fragment is kept or dropped together and reruns draw the same subset.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64("sample", "read_id", F.lit(seed)), F.lit(scale))
    return intervals.filter(draw < F.lit(int(fraction * scale)))


def downsampled_mean_depth(histogram: DataFrame, targets: DataFrame, fraction: float) -> DataFrame:
    """Mean target depth estimated from a sampled histogram, scaled by 1/fraction."""
    lines = targets.filter(F.col("end_pos") > F.col("start_pos")).select(
        "ord", (F.col("end_pos") - F.col("start_pos")).alias("length"))
    bases = lines.agg(F.sum("length")).scalar()
    depth_sum = (
        histogram.join(lines.select("ord"), "ord", "left_semi")
        .groupBy("sample").agg(F.sum(F.col("depth") * F.col("bases")).alias("sum_depth"))
    )
    return depth_sum.select(
        "sample", bases.alias("bases"),
        (F.col("sum_depth") / F.lit(fraction) / bases).alias("est_mean_depth"))


def capture_efficiency(means: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target line, the line effect of ``ln(1 + mean_depth) ~ sample + line``.

    On the complete sample-by-line table the least-squares fit with line
    effects averaging zero is closed-form: a line's effect is its mean over
    samples minus the grand mean.
    """
    lines = targets.filter(F.col("end_pos") > F.col("start_pos")).select("ord")
    cells = means.join(lines, "ord", "left_semi").select(
        "ord", "region", F.log1p("mean_depth").alias("y"))
    grand = cells.agg(F.avg("y")).scalar()
    return (
        cells.groupBy("ord", "region").agg(F.avg("y").alias("line_mean"))
        .select("ord", "region", (F.col("line_mean") - grand).alias("efficiency"))
        .withColumn("relative", F.exp("efficiency"))
    )
