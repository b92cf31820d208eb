"""Naming, labelling and classification expressions.

All of these are native Column expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name suffix of a published threshold-count file.
THRESHOLDS_SUFFIX = ".thresholds.bed.gz"

# Characters stripped from both ends of manifest lines and map fields.
EDGE_WHITESPACE = " \t\r\n"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(path: Column | str) -> Column:
    """Text after the last '/' or '\\' (the whole text when neither occurs)."""
    return F.substring_index(F.substring_index(_col(path), "/", -1), "\\", -1)


def sample_label(path: Column | str) -> Column:
    """Report label of a threshold file: its basename minus every literal
    ``.thresholds.bed.gz`` (case-sensitive), so ``md_S1.thresholds.bed.gz``
    gives ``md_S1`` while other dots, spaces and ``+`` stay."""
    return F.replace(basename(path), F.lit(THRESHOLDS_SUFFIX), F.lit(""))


def cram_sample_id(path: Column | str) -> Column:
    """Sample id of an alignment file: basename after the last '/' up to its
    first dot (``/d/S1.L001.final.cram`` gives ``S1``)."""
    return F.substring_index(F.substring_index(_col(path), "/", -1), ".", 1)


def name_prefix(name: Column | str) -> Column:
    """Text before the first '.', or the whole text when there is no dot.

    On a raw target name it is the unversioned transcript id; on an annotated
    name it is the gene; on a versioned transcript it strips the version.
    """
    return F.substring_index(_col(name), ".", 1)


def strip_edges(text: Column | str, chars: str = EDGE_WHITESPACE) -> Column:
    """Remove spaces, tabs, CR and LF from both ends."""
    return F.btrim(_col(text), F.lit(chars))


def prefix_gene(name: Column | str, gene: Column | str, transcript_id: Column | str) -> Column:
    """``gene.name`` when the looked-up gene differs from the transcript id,
    otherwise the name unchanged."""
    name, gene, tid = _col(name), _col(gene), _col(transcript_id)
    return F.when(gene != tid, F.concat(gene, F.lit("."), name)).otherwise(name)


def locus_name(name: Column | str, chrom: Column | str, start: Column | str, end: Column | str) -> Column:
    """Append ``_<chrom>:<start>-<end>`` with the coordinates as written."""
    return F.concat(
        _col(name), F.lit("_"), _col(chrom), F.lit(":"),
        _col(start).cast("string"), F.lit("-"), _col(end).cast("string"),
    )


def coverage_status(deficit: Column | str) -> Column:
    """'OK' for a zero deficit, 'OUT' for a negative one, NULL otherwise."""
    d = _col(deficit)
    return F.when(d == 0, F.lit("OK")).when(d < 0, F.lit("OUT"))


def score_label(deficit: Column | str, size: Column | str) -> Column:
    """``<deficit>/<size>`` in decimal, such as ``-5/20``; NULL with a NULL deficit."""
    return F.concat(_col(deficit).cast("string"), F.lit("/"), _col(size).cast("string"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_start(ts: Column | str) -> Column:
    """Monday (UTC) of the ISO week holding the timestamp."""
    d = utc_date(ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday; Monday maps to offset 0.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
