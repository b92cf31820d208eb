"""Named jobs: each takes ``(spark, table_root)`` and returns a DataFrame.

``table_root`` is the folder holding the deployment's parquet tables (see
``depthqc.sources.tables``).  Every job reads whole tables and leaves the
physical plan to Catalyst; the heavy lifting lives in ``depthqc.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthqc.functions import name_prefix
from depthqc.operators import (
    alignments, annotate, audit, cohort, cohort_depth, copy_number, depth, gtf, manifest, panel, publication, region_depth, report, risk,
    samples, sexcheck,
)
from depthqc.plans import cohort as cohort_run
from depthqc.plans.release import rebuild_panel, switch_release
from depthqc.plans.upsert import merge_batches
from depthqc.session import scratch_path, written_once
from depthqc.streaming import ingest
from depthqc.sources import read_table


def _thresholds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "threshold_counts")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest.clean_manifest(read_table(spark, root, "manifest_lines"))


# --- Reports over published threshold counts -------------------------------

def region_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and region: 30X deficit, size, status and score."""
    return report.region_report(_thresholds(spark, root), 30)


def gene_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and gene: 30X deficit, size, status and score."""
    return report.gene_report(_thresholds(spark, root), 30)


def multi_threshold_gene_report(spark: SparkSession, root: str) -> DataFrame:
    """Gene status and score at 1, 10, 20, 30 and 100X."""
    return report.multi_threshold_gene_report(_thresholds(spark, root))


def multi_threshold_region_deficit(spark: SparkSession, root: str) -> DataFrame:
    """Region deficits at 1, 10, 20, 30 and 100X in one pass."""
    return report.multi_threshold_region_deficit(_thresholds(spark, root))


def region_classification_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Classification sheet in long form: anchor regions by every sample."""
    long = report.anchored_long(written_once(region_coverage_report(spark, root)), "region", ["status"])
    return long.select("region", "sample", "status")


def region_score_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Score sheet in long form: anchor regions by every sample."""
    long = report.anchored_long(written_once(region_coverage_report(spark, root)), "region", ["score"])
    return long.select("region", "sample", "score")


def gene_status_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Gene sheets in long form, one anchor per threshold."""
    long = report.anchored_long(written_once(multi_threshold_gene_report(spark, root)), "gene_name",
                                ["status", "score"], by=["threshold"])
    return long.select("threshold", "gene_name", "sample", "status", "score")


def sample_qc_summary(spark: SparkSession, root: str) -> DataFrame:
    """One quality line per reported sample."""
    return cohort.sample_qc_summary(_thresholds(spark, root))


def recurrent_failing_regions(spark: SparkSession, root: str) -> DataFrame:
    """Regions failing 30X across samples."""
    return cohort.recurrent_failing_regions(region_coverage_report(spark, root))


def recurrent_failing_genes(spark: SparkSession, root: str) -> DataFrame:
    """Genes failing 30X across samples, ranked by failing fraction."""
    return cohort.recurrent_failing_genes(gene_coverage_report(spark, root))


def sample_coverage_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose 30X fraction is a robust-z outlier."""
    return cohort.sample_coverage_outliers(sample_qc_summary(spark, root))


def failing_exons_by_gene(spark: SparkSession, root: str) -> DataFrame:
    """Per failing sample and gene, the exons responsible."""
    return cohort.failing_exons_by_gene(region_coverage_report(spark, root))


def uncovered_targets(spark: SparkSession, root: str) -> DataFrame:
    """Targets with no read at all in a sample's current file."""
    return cohort.uncovered_targets(_thresholds(spark, root))


# --- Publication views -------------------------------------------------------

def threshold_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    return publication.threshold_file_catalog(_thresholds(spark, root))


def sample_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return publication.sample_label_conflicts(_thresholds(spark, root))


def republication_lag(spark: SparkSession, root: str) -> DataFrame:
    return publication.republication_lag(_thresholds(spark, root))


def control_sample_trend(spark: SparkSession, root: str) -> DataFrame:
    return publication.control_sample_trend(_thresholds(spark, root))


def weekly_coverage_trend(spark: SparkSession, root: str) -> DataFrame:
    return publication.weekly_coverage_trend(_thresholds(spark, root))


def batch_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    return publication.batch_coverage_summary(_thresholds(spark, root))


def rerun_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return publication.rerun_status_changes(_thresholds(spark, root))


def cohort_report_diff(spark: SparkSession, root: str) -> DataFrame:
    """Region status changes between the two publication folders written
    last (typically a batch and its re-run after a pipeline change)."""
    rows = _thresholds(spark, root)
    folders = publication.latest_folders(rows, 2)
    if len(folders) < 2:
        return publication.report_status_changes(rows, "", "")
    return publication.report_status_changes(rows, old_folder=folders[1], new_folder=folders[0])


def threshold_invariant_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.threshold_invariant_audit(_thresholds(spark, root))


def region_locus_check(spark: SparkSession, root: str) -> DataFrame:
    return audit.region_locus_check(_thresholds(spark, root))


# --- Manifest ------------------------------------------------------------------

def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return _manifest(spark, root)


def threshold_table_load(spark: SparkSession, root: str) -> DataFrame:
    """All rows of all listed files, also where a re-run gives a label a second file."""
    return manifest.load_listed_thresholds(_manifest(spark, root), _thresholds(spark, root), duplicates="keep")


def manifest_region_report(spark: SparkSession, root: str) -> DataFrame:
    return manifest.manifest_region_report(_manifest(spark, root), _thresholds(spark, root))


def stale_manifest_entries(spark: SparkSession, root: str) -> DataFrame:
    return manifest.stale_manifest_entries(_manifest(spark, root), _thresholds(spark, root))


# --- Panel annotation --------------------------------------------------------

def _targets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "targets")


def _map_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transcript_map_lines")


def annotate_targets(spark: SparkSession, root: str) -> DataFrame:
    """Named target lines with ``<gene>.<name>_<chrom>:<start>-<end>`` names."""
    return annotate.annotated_panel(_targets(spark, root), _map_lines(spark, root))


def filtered_transcript_map(spark: SparkSession, root: str) -> DataFrame:
    return annotate.filtered_transcript_map(_targets(spark, root), _map_lines(spark, root))


def gene_lookup(spark: SparkSession, root: str) -> DataFrame:
    return annotate.gene_lookup(filtered_transcript_map(spark, root))


def transcript_map_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return annotate.transcript_map_conflicts(_map_lines(spark, root))


def unmapped_target_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return annotate.unmapped_target_transcripts(_targets(spark, root), gene_lookup(spark, root))


def gene_target_catalog(spark: SparkSession, root: str) -> DataFrame:
    return annotate.gene_target_catalog(annotate_targets(spark, root))


def transcript_version_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return annotate.transcript_version_mismatches(_targets(spark, root), _map_lines(spark, root))


def gtf_transcript_map(spark: SparkSession, root: str) -> DataFrame:
    return gtf.gtf_transcript_map(read_table(spark, root, "gtf_lines"))


def gtf_record_validation(spark: SparkSession, root: str) -> DataFrame:
    return gtf.gtf_record_validation(read_table(spark, root, "gtf_lines"))


def annotation_release_diff(spark: SparkSession, root: str) -> DataFrame:
    return gtf.annotation_release_diff(read_table(spark, root, "gtf_lines"), _map_lines(spark, root))


def panel_release_switch(spark: SparkSession, root: str) -> DataFrame:
    """Publish the panel under the GTF's genes, below the shared checkpoint
    folder, and list each target's old and new region name."""
    return switch_release(spark, _targets(spark, root), _map_lines(spark, root), read_table(spark, root, "gtf_lines"),
                          scratch_path(spark, "panel-release"), "targets.bed")


def panel_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Padded coding exons of the panel's transcripts, published below the shared checkpoint folder."""
    return rebuild_panel(spark, _targets(spark, root), read_table(spark, root, "gtf_lines"), read_table(spark, root, "contigs"),
                         scratch_path(spark, "panel-rebuild"))


# --- Panel intervals -----------------------------------------------------------

def target_validation(spark: SparkSession, root: str) -> DataFrame:
    return panel.target_validation(_targets(spark, root), read_table(spark, root, "contigs"))


def target_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    return panel.target_overlap_pairs(_targets(spark, root))


def panel_footprint(spark: SparkSession, root: str) -> DataFrame:
    return panel.panel_footprint(_targets(spark, root))


def exon_overlap_clusters(spark: SparkSession, root: str) -> DataFrame:
    return panel.exon_overlap_clusters(_targets(spark, root))


# --- Reads and depth -----------------------------------------------------------

# Share of fragments kept by the quick sampled depth estimate.
DOWNSAMPLE_FRACTION = 0.1


def _reads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alignments")


def _contigs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contigs")


def _target_overlaps(spark: SparkSession, root: str, targets: DataFrame | None = None) -> DataFrame:
    targets = _targets(spark, root) if targets is None else targets
    runs = depth.depth_tile_runs(_reads(spark, root), _contigs(spark, root), targets, on_panel=True)
    return depth.run_target_overlaps(runs, targets)


def _target_histogram(spark: SparkSession, root: str, targets: DataFrame | None = None) -> DataFrame:
    targets = _targets(spark, root) if targets is None else targets
    runs = depth.depth_tile_runs(_reads(spark, root), _contigs(spark, root), targets, on_panel=True)
    return depth.target_depth_histogram(runs, targets)


def filter_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records that count toward depth."""
    return alignments.filter_alignments(_reads(spark, root))


def aligned_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Reference intervals each kept record's CIGAR covers."""
    return alignments.aligned_blocks(alignments.filter_alignments(_reads(spark, root)))


def merge_mate_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Covered intervals with proper-pair mate overlaps counted once."""
    return alignments.covered_intervals(_reads(spark, root))


def read_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    return alignments.read_flag_summary(_reads(spark, root))


def alignment_validation(spark: SparkSession, root: str) -> DataFrame:
    return alignments.alignment_validation(_reads(spark, root), _contigs(spark, root))


def depth_runs(spark: SparkSession, root: str) -> DataFrame:
    """Maximal equal-depth runs per sample over every dictionary contig."""
    contigs = _contigs(spark, root)
    runs = depth.depth_tile_runs(_reads(spark, root), contigs)
    return depth.maximal_runs(runs, contigs)


def pileup_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return depth.pileup_hotspots(depth_runs(spark, root))


def overlap_targets(spark: SparkSession, root: str) -> DataFrame:
    return depth.overlap_targets(_target_histogram(spark, root), _targets(spark, root))


def threshold_counts_from_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and target line: bases at depth >= 0, 1, 10, 20, 30, 100."""
    return depth.threshold_counts(_target_overlaps(spark, root), _targets(spark, root))


def region_mean_depth(spark: SparkSession, root: str) -> DataFrame:
    return depth.region_mean_depth(_target_overlaps(spark, root), _targets(spark, root))


def coverage_uniformity(spark: SparkSession, root: str) -> DataFrame:
    return depth.coverage_uniformity(
        _target_histogram(spark, root), _targets(spark, root), alignments.kept_samples(_reads(spark, root)))


def approx_target_depth_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return depth.target_depth_quantiles(_target_histogram(spark, root), _targets(spark, root))


def _scoped(spark: SparkSession, root: str) -> DataFrame:
    """Bases at each depth in both scopes.  Tiles on and off the panel are computed apart, so both scopes share the runs on it."""
    reads, contigs = _reads(spark, root), _contigs(spark, root)
    lines = depth.scope_lines(_targets(spark, root), contigs)
    off_panel = depth.depth_tile_runs(reads, contigs, lines, off_panel=True)
    overlaps = depth.run_target_overlaps(depth.depth_tile_runs(reads, contigs, lines, on_panel=True), lines)
    return depth.scope_histograms(off_panel, overlaps, None, contigs)


def depth_distribution(spark: SparkSession, root: str) -> DataFrame:
    return depth.depth_distribution(_scoped(spark, root))


def depth_summary(spark: SparkSession, root: str) -> DataFrame:
    return depth.depth_summary(_scoped(spark, root))


def low_coverage_intervals(spark: SparkSession, root: str) -> DataFrame:
    targets, contigs = _targets(spark, root), _contigs(spark, root)
    runs = depth.depth_tile_runs(_reads(spark, root), contigs, targets, on_panel=True)
    return depth.low_coverage_intervals(runs, targets)


def gene_mean_depth(spark: SparkSession, root: str) -> DataFrame:
    annotated = annotate_targets(spark, root)
    return depth.gene_mean_depth(_target_histogram(spark, root), annotated)


def on_target_rate(spark: SparkSession, root: str) -> DataFrame:
    footprint = panel.panel_footprint(_targets(spark, root))
    reads = _reads(spark, root)
    return depth.on_target_rate(alignments.covered_intervals(reads), footprint, alignments.kept_samples(reads))


def sample_sex_check(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, depth on chrX and chrY relative to the autosomes and the
    inferred karyotype, to catch swapped or mislabelled samples."""
    reads = _reads(spark, root)
    return sexcheck.sex_chromosome_dosage(
        alignments.covered_intervals(reads), _contigs(spark, root), alignments.kept_samples(reads),
        read_table(spark, root, "targets"))


def approx_distinct_fragments(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct read ids per sample (1% target error)."""
    from pyspark.sql import functions as F

    kept = _reads(spark, root).filter(alignments.counts_toward_depth())
    return kept.groupBy("sample").agg(
        F.approx_count_distinct("read_id", rsd=0.01).cast("double").alias("fragments"))


def downsampled_mean_depth(spark: SparkSession, root: str) -> DataFrame:
    """Mean target depth from a tenth of each sample's fragments."""
    reads, contigs, targets = _reads(spark, root), _contigs(spark, root), _targets(spark, root)
    sampled = depth.sample_fragments(alignments.covered_intervals(reads), DOWNSAMPLE_FRACTION)
    runs = depth.depth_tile_runs(reads, contigs, targets, intervals=sampled, on_panel=True)
    return depth.downsampled_mean_depth(depth.target_depth_histogram(runs, targets), targets, DOWNSAMPLE_FRACTION)


def target_capture_efficiency_model(spark: SparkSession, root: str) -> DataFrame:
    targets = _targets(spark, root)
    return depth.capture_efficiency(depth.region_mean_depth(_target_overlaps(spark, root, targets), targets), targets)


def cohort_coverage_track(spark: SparkSession, root: str) -> DataFrame:
    """In how many samples each panel base reaches 30X, as intervals."""
    reads, footprint = _reads(spark, root), panel.panel_footprint(_targets(spark, root))
    runs = depth.depth_tile_runs(reads, _contigs(spark, root), footprint, on_panel=True)
    return cohort_depth.cohort_coverage_track(runs, alignments.kept_samples(reads), footprint)


def transcript_coding_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and annotated transcript, whether all coding bases reached 30X, on the panel or not."""
    parts = cohort_depth.coding_intervals(gtf.coding_lines(read_table(spark, root, "gtf_lines")))
    return cohort_depth.transcript_coverage(_target_overlaps(spark, root, cohort_depth.distinct_intervals(parts)), parts)


def exon_copy_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and target line, depth relative to what the cohort leads one to expect."""
    return cohort_depth.exon_copy_ratios(_target_overlaps(spark, root), _targets(spark, root))


def copy_number_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, deleted and duplicated stretches of neighbouring targets."""
    return copy_number.copy_number_segments(_target_overlaps(spark, root), _targets(spark, root))


def target_gc_bias(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, target coverage by the targets' share of G and C."""
    return cohort_depth.target_gc_bias(_target_overlaps(spark, root), _targets(spark, root), read_table(spark, root, "target_sequences"))


def panel_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every sample's 30X result per transcript under the present panel and one rebuilt from the GTF."""
    targets, contigs = _targets(spark, root), _contigs(spark, root)
    rebuilt = panel.coding_panel(gtf.coding_lines(read_table(spark, root, "gtf_lines")), annotate.panel_transcripts(targets), contigs)
    lines = region_depth.panel_lines(targets.where("name is not null").withColumn("transcript_id", name_prefix("name")),
                                     rebuilt.withColumn("transcript_id", name_prefix("transcript")))
    return region_depth.panel_change(_target_overlaps(spark, root, cohort_depth.distinct_intervals(lines)), lines)


def ambiguous_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Regions that reach 30X only thanks to reads that fit several places (mapping quality 0)."""
    from pyspark.sql import functions as F

    annotated = annotate_targets(spark, root)
    runs = depth.depth_tile_runs(_reads(spark, root), _contigs(spark, root), annotated, on_panel=True, part=F.col("mapq") != 0)
    # each sample stands for two: all of its records, and those with one place
    overlaps = depth.run_target_overlaps(runs.withColumn("sample", F.struct("sample", "in_part")), annotated)
    regions = written_once(region_depth.region_depths(overlaps, annotated).withColumns({"in_part": F.col("sample.in_part"), "sample": F.col("sample.sample")}))
    return cohort_run.with_report_label(region_depth.resting_on_ambiguous_reads(regions.where("not in_part"), regions.where("in_part")))


def topup_sequencing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, regions that would reach 30X if the library were sequenced up to ten times as much."""
    annotated = annotate_targets(spark, root)
    return region_depth.topup_plan(_reads(spark, root), region_depth.region_depths(_target_overlaps(spark, root, annotated), annotated))


def base_yield_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, what became of every aligned base."""
    return region_depth.base_yield(_reads(spark, root), on_target_rate(spark, root))


# --- Submissions -------------------------------------------------------------------

def cram_sample_ids(spark: SparkSession, root: str) -> DataFrame:
    return samples.cram_sample_ids(read_table(spark, root, "sample_sheet"))


def batch_intake_summary(spark: SparkSession, root: str) -> DataFrame:
    return samples.batch_intake_summary(read_table(spark, root, "sample_sheet"))


def run_completion_check(spark: SparkSession, root: str) -> DataFrame:
    return samples.run_completion_check(
        read_table(spark, root, "sample_sheet"), _reads(spark, root),
        _thresholds(spark, root), read_table(spark, root, "manifest_lines"))


# --- Cohort runs ----------------------------------------------------------------------

def cohort_depth_qc(spark: SparkSession, root: str) -> DataFrame:
    """Reads of every sample to the 30X region report over the annotated panel."""
    return cohort_run.cohort_report(_reads(spark, root), _contigs(spark, root), _targets(spark, root),
                                    _map_lines(spark, root), by="region")


def cohort_gene_report(spark: SparkSession, root: str) -> DataFrame:
    """Reads of every sample to the 30X gene report over the annotated panel."""
    return cohort_run.cohort_report(_reads(spark, root), _contigs(spark, root), _targets(spark, root),
                                    _map_lines(spark, root), by="gene_name")


def resume_cohort_qc(spark: SparkSession, root: str) -> DataFrame:
    """The resumable cohort run, publishing into a fresh folder of the shared
    checkpoint location; returns the report rebuilt from published samples."""
    out = scratch_path(spark, "cohort-run")
    return cohort_run.run_cohort(spark, _reads(spark, root), _contigs(spark, root), _targets(spark, root),
                                 _map_lines(spark, root), out, "cohort")


def wide_classification_workbook(spark: SparkSession, root: str) -> DataFrame:
    """The classification and score sheets side by side: one row per anchor
    region, a status column and a ``score_`` column per sample."""
    sheets = cohort_run.report_sheets(written_once(region_coverage_report(spark, root)), "region")
    return sheets["classification"].join(sheets["scores"], "region", "left").orderBy("region")


def exon_failure_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed 30X failure risk of each target line from past reports."""
    return risk.failure_risk(_targets(spark, root), _thresholds(spark, root))


# --- Incremental and streaming ---------------------------------------------------------

def incremental_threshold_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge each publication folder as one batch (latest folder first) into a
    fresh cohort table and return its current rows."""
    from pyspark.sql import functions as F

    rows = _thresholds(spark, root).withColumn("folder", publication.publication_folder("file_path"))
    folders = sorted((r["folder"] for r in rows.select("folder").distinct().collect()), reverse=True)
    batches = [rows.filter(F.col("folder") == f).drop("folder") for f in folders]
    return merge_batches(spark, scratch_path(spark, "threshold-store"), batches)


def streaming_region_report(spark: SparkSession, root: str) -> DataFrame:
    folder = scratch_path(spark, "stream-region-report")
    ingest.region_report_stream(ingest.table_stream(spark, root, "threshold_counts"), folder, f"{folder}/_checkpoint")
    return ingest.read_region_report(spark, folder)


def streaming_daily_ingest(spark: SparkSession, root: str) -> DataFrame:
    folder = scratch_path(spark, "stream-daily-ingest")
    ingest.daily_ingest_stream(ingest.table_stream(spark, root, "threshold_counts"), folder, f"{folder}/_checkpoint")
    return ingest.read_daily_ingest(spark, folder)


def streaming_read_counts(spark: SparkSession, root: str) -> DataFrame:
    folder = scratch_path(spark, "stream-read-counts")
    ingest.read_counts_stream(ingest.table_stream(spark, root, "alignments"), folder, f"{folder}/_checkpoint")
    return ingest.read_read_counts(spark, folder)


def streaming_manifest_paths(spark: SparkSession, root: str) -> DataFrame:
    folder = scratch_path(spark, "stream-manifest")
    ingest.manifest_paths_stream(ingest.table_stream(spark, root, "manifest_lines"), folder, f"{folder}/_checkpoint")
    return ingest.read_manifest_paths(spark, folder)
