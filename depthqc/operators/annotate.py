"""Target-panel annotation: gene names for target BED lines.

A raw target name starts with a versioned transcript (``NM_1.4_cds_1...``).
The annotation map lists ``gene;transcript`` pairs, with repeats, quoting and
version drift.  The job

1. parses and de-duplicates the map (each pair keeps its first line),
2. keeps pairs whose unversioned transcript occurs in the panel,
3. resolves one gene per transcript -- the last surviving pair wins, so
   genes A, B, A for one transcript resolve to B --
4. rewrites each named target to ``<gene>.<name>_<chrom>:<start>-<end>``
   (no gene prefix when the transcript is unmapped and names itself).

Everything here is bounded by the panel and annotation sizes; the lookup is
joined to the targets by transcript id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthqc.functions import locus_name, name_prefix, prefix_gene, strip_edges

# Characters trimmed from both ends of each map field before unquoting.
MAP_FIELD_WHITESPACE = " \t\r"


def _unquote(c: Column) -> Column:
    """Remove one enclosing pair of double quotes."""
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def parse_transcript_map(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(ord, gene, transcript)`` per parsable map line, repeats kept.

    A line splits at its first ``sep`` (``;`` in source maps, ``:`` in the
    filtered map this library writes); each field is trimmed of spaces, tabs
    and CR and loses one enclosing pair of double quotes.  Lines without
    ``sep`` or with an empty field are skipped.
    """
    text = F.col("line")
    has_sep = F.instr(text, sep) > 0
    gene = _unquote(strip_edges(F.substring_index(text, sep, 1), MAP_FIELD_WHITESPACE))
    rest = F.substring(text, F.instr(text, sep) + F.lit(len(sep)), F.length(text))
    transcript = _unquote(strip_edges(rest, MAP_FIELD_WHITESPACE))
    return (
        lines.filter(has_sep)
        .select("ord", gene.alias("gene"), transcript.alias("transcript"))
        .filter((F.col("gene") != "") & (F.col("transcript") != ""))
    )


def distinct_pairs(parsed: DataFrame) -> DataFrame:
    """Identical ``(gene, transcript)`` pairs once, at their smallest ``ord``,
    with the unversioned ``transcript_id``."""
    return (
        parsed.groupBy("gene", "transcript").agg(F.min("ord").alias("ord"))
        .withColumn("transcript_id", name_prefix("transcript"))
    )


def panel_transcripts(targets: DataFrame) -> DataFrame:
    """Distinct unversioned transcript ids named by the panel (``transcript_id``)."""
    return targets.filter(F.col("name").isNotNull()).select(
        name_prefix("name").alias("transcript_id")).distinct()


def filtered_transcript_map(targets: DataFrame, map_lines: DataFrame) -> DataFrame:
    """Distinct map pairs whose unversioned transcript is a panel transcript:
    ``(ord, gene, transcript_id)``; version-only differences stay separate rows."""
    pairs = distinct_pairs(parse_transcript_map(map_lines))
    kept = pairs.join(panel_transcripts(targets), "transcript_id", "left_semi")
    return kept.select("ord", "gene", "transcript_id")


def gene_lookup(filtered_map: DataFrame) -> DataFrame:
    """One gene per transcript id: the gene of its pair with the greatest ``ord``."""
    return filtered_map.groupBy("transcript_id").agg(F.max_by("gene", "ord").alias("gene"))


def _region_name(gene: Column) -> Column:
    """A target's name with its gene, or else its transcript id, and its locus."""
    return locus_name(prefix_gene("name", F.coalesce(gene, F.col("transcript_id")), "transcript_id"), "chrom", "start_pos", "end_pos")


def annotate_targets(targets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Named target lines with names rewritten to carry gene and locus; other columns stay."""
    named = targets.filter(F.col("name").isNotNull()).withColumn("transcript_id", name_prefix("name"))
    joined = named.join(lookup.select("transcript_id", F.col("gene").alias("_gene")), "transcript_id", "left")
    return joined.select(*(_region_name(F.col("_gene")).alias(c) if c == "name" else c for c in targets.columns))


def renamed_targets(targets: DataFrame, old_lookup: DataFrame, new_lookup: DataFrame) -> DataFrame:
    """Each named target line with its region name under two annotation releases."""
    named = targets.filter(F.col("name").isNotNull()).withColumn("transcript_id", name_prefix("name"))
    for lookup, name in ((old_lookup, "old_gene"), (new_lookup, "new_gene")):
        named = named.join(lookup.select("transcript_id", F.col("gene").alias(name)), "transcript_id", "left")
    return named.select("ord", "chrom", "start_pos", "end_pos",
                        _region_name(F.col("old_gene")).alias("old_name"), _region_name(F.col("new_gene")).alias("new_name"))


def annotated_panel(targets: DataFrame, map_lines: DataFrame) -> DataFrame:
    """Targets and map lines straight to the annotated panel."""
    return annotate_targets(targets, gene_lookup(filtered_transcript_map(targets, map_lines)))


def transcript_map_conflicts(map_lines: DataFrame) -> DataFrame:
    """Transcripts the map gives two or more genes, with the gene the lookup picks."""
    parsed = parse_transcript_map(map_lines).withColumn("transcript_id", name_prefix("transcript"))
    lines_per_tid = parsed.groupBy("transcript_id").agg(F.count(F.lit(1)).alias("n_lines"))
    pairs = distinct_pairs(parsed.drop("transcript_id"))
    per_tid = pairs.groupBy("transcript_id").agg(
        F.sort_array(F.collect_set("gene")).alias("genes"),
        F.max_by("gene", "ord").alias("chosen_gene"),
    ).filter(F.size("genes") > 1)
    return per_tid.join(lines_per_tid, "transcript_id", "inner").select(
        "transcript_id", "genes", "chosen_gene", "n_lines")


def unmapped_target_transcripts(targets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Panel transcripts without a gene, with their target lines and bases."""
    named = targets.filter(F.col("name").isNotNull()).withColumn("transcript_id", name_prefix("name"))
    return (
        named.join(lookup, "transcript_id", "left_anti")
        .groupBy("transcript_id")
        .agg(F.count(F.lit(1)).alias("n_targets"),
             F.sum(F.col("end_pos") - F.col("start_pos")).alias("bases"))
    )


def gene_target_catalog(annotated: DataFrame) -> DataFrame:
    """Per annotated gene: target lines, bases, contigs and first line."""
    return (
        annotated.withColumn("gene", name_prefix("name"))
        .groupBy("gene")
        .agg(F.count(F.lit(1)).alias("n_targets"),
             F.sum(F.col("end_pos") - F.col("start_pos")).alias("bases"),
             F.sort_array(F.collect_set("chrom")).alias("contigs"),
             F.min("ord").alias("first_ord"))
    )


def transcript_version_mismatches(targets: DataFrame, map_lines: DataFrame) -> DataFrame:
    """Panel transcripts whose versions in the BED and in the map differ."""
    bed = (
        targets.filter(F.col("name").isNotNull())
        .select(name_prefix("name").alias("transcript_id"),
                F.regexp_extract("name", r"^[^.]*\.([^_]*)", 1).alias("version"))
        .groupBy("transcript_id").agg(F.sort_array(F.collect_set("version")).alias("bed_versions"))
    )
    mapped = (
        parse_transcript_map(map_lines)
        .select(name_prefix("transcript").alias("transcript_id"),
                F.regexp_extract("transcript", r"^[^.]*\.(.*)$", 1).alias("version"))
        .groupBy("transcript_id").agg(F.sort_array(F.collect_set("version")).alias("map_versions"))
    )
    return bed.join(mapped, "transcript_id", "inner").filter(F.col("bed_versions") != F.col("map_versions"))
