"""Readers and writers: the parquet tables of a deployment and the text files
the depth tool and the annotation scripts exchange."""

from depthqc.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
