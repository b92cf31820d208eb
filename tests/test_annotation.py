"""Panel annotation on a hand-worked case and map-parsing edge cases."""

from __future__ import annotations

from depthqc.operators import annotate

TARGET_SCHEMA = "ord bigint, chrom string, start_pos bigint, end_pos bigint, name string, score string, strand string"
TARGETS = [
    (1, "chr1", 100, 110, "NM_1.4_cds_1", "0", "+"),
    (2, "chr1", 200, 220, "NM_1.4_cds_2", "0", "+"),
    (3, "chr2", 50, 60, "NM_2.1_cds_1", "0", "-"),
    (4, "chr2", 70, 75, "NM_9.1_cds_1", "0", "+"),
    (5, "chr2", 80, 90, None, "0", "+"),
    (6, "chr10", 5, 15, "NM_3.1_cds_1", "0", "+"),
]
# Quoting, padding and version drift as they appear in map text.
MAP_LINES = [
    (1, '"GA";"NM_1.2"'),
    (2, "GA;NM_1.3"),
    (3, ' "OLD";"NM_2.1" '),
    (4, '"GB";"NM_2.1"\r'),
    (5, "OLD;NM_2.1"),
    (6, "NM_3;NM_3.1"),
    (7, "GX;XM_7.1"),
    (8, "no separator here"),
    (9, '"";"NM_1.9"'),
]


def _inputs(spark):
    return (spark.createDataFrame(TARGETS, TARGET_SCHEMA),
            spark.createDataFrame(MAP_LINES, "ord bigint, line string"))


def test_filtered_map_keeps_version_variants(spark):
    targets, lines = _inputs(spark)
    got = sorted(tuple(r) for r in annotate.filtered_transcript_map(targets, lines).collect())
    assert got == [(1, "GA", "NM_1"), (2, "GA", "NM_1"), (3, "OLD", "NM_2"), (4, "GB", "NM_2"), (6, "NM_3", "NM_3")]


def test_lookup_last_surviving_pair_wins(spark):
    targets, lines = _inputs(spark)
    lookup = annotate.gene_lookup(annotate.filtered_transcript_map(targets, lines))
    assert dict((r["transcript_id"], r["gene"]) for r in lookup.collect()) == {
        "NM_1": "GA", "NM_2": "GB", "NM_3": "NM_3"}


def test_annotated_names(spark):
    targets, lines = _inputs(spark)
    got = sorted((r["ord"], r["name"]) for r in annotate.annotated_panel(targets, lines).collect())
    assert got == [
        (1, "GA.NM_1.4_cds_1_chr1:100-110"),
        (2, "GA.NM_1.4_cds_2_chr1:200-220"),
        (3, "GB.NM_2.1_cds_1_chr2:50-60"),
        (4, "NM_9.1_cds_1_chr2:70-75"),
        (6, "NM_3.1_cds_1_chr10:5-15"),
    ]


def test_conflicts_and_unmapped(spark):
    targets, lines = _inputs(spark)
    conflicts = {r["transcript_id"]: (r["genes"], r["chosen_gene"], r["n_lines"])
                 for r in annotate.transcript_map_conflicts(lines).collect()}
    assert conflicts == {"NM_2": (["GB", "OLD"], "GB", 3)}
    lookup = annotate.gene_lookup(annotate.filtered_transcript_map(targets, lines))
    unmapped = [tuple(r) for r in annotate.unmapped_target_transcripts(targets, lookup).collect()]
    assert unmapped == [("NM_9", 1, 5)]
