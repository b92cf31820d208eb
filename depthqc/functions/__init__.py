"""Column expressions shared by every job."""

from depthqc.functions.names import (
    basename,
    coverage_status,
    cram_sample_id,
    locus_name,
    name_prefix,
    prefix_gene,
    sample_label,
    score_label,
    strip_edges,
    utc_date,
    week_start,
)

__all__ = [
    "basename",
    "coverage_status",
    "cram_sample_id",
    "locus_name",
    "name_prefix",
    "prefix_gene",
    "sample_label",
    "score_label",
    "strip_edges",
    "utc_date",
    "week_start",
]
