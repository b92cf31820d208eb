"""Coverage quality control for exome sequencing cohorts, built on Spark DataFrames.

The package answers, for every sample and every exon or gene of a target panel,
whether every targeted base was read at least N times and, if not, how many bases
fell short.  It covers the whole path: annotating the target panel with gene
names, turning decoded read alignments into per-base depth and per-target
threshold counts, and reading published threshold counts into status and score
reports.

Sub-packages:

* ``functions``  -- column expressions (labels, names, statuses, scores).
* ``sources``    -- readers and writers for tables and the tool-style text files.
* ``operators``  -- DataFrame -> DataFrame building blocks (reports, annotation,
  depth, panel checks, audits, estimates).
* ``plans``      -- multi-step jobs that publish outputs (cohort runs, upserts).
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- one function per named job, taking ``(spark, table_root)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
