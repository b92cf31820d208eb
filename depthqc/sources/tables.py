"""Typed access to the tables of a coverage-QC deployment.

Every table is one parquet dataset ``<root>/<name>.parquet``.  Reference tables
(``contigs``, ``targets``, ``gtf_lines``, ``transcript_map_lines``) are shared
by every batch; batch tables (``sample_sheet``, ``alignments``,
``threshold_counts``, ``manifest_lines``) grow by whole sequencing batches.
Readers only name the columns a job needs, so Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each table, in stored order.
TABLES: dict[str, tuple[str, ...]] = {
    "contigs": ("chrom", "length"),
    "targets": ("ord", "chrom", "start_pos", "end_pos", "name", "score", "strand"),
    "target_sequences": ("ord", "sequence"),
    "gtf_lines": ("ord", "line"),
    "transcript_map_lines": ("ord", "line"),
    "sample_sheet": ("ord", "cram_path", "batch_id", "read_group", "submitted_at"),
    "alignments": ("sample", "read_id", "flag", "chrom", "start_pos", "mapq", "cigar"),
    "threshold_counts": (
        "file_path", "chrom", "start_pos", "end_pos", "region",
        "x0", "x1", "x10", "x20", "x30", "x100", "written_at",
    ),
    "manifest_lines": ("ord", "line"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its columns in the documented order."""
    df = spark.read.parquet(table_path(root, name))
    cols = TABLES.get(name)
    return df.select(*cols) if cols else df
