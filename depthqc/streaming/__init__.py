"""Structured Streaming jobs: reports and counters kept current while files
and records keep arriving.

Each job reads a table folder as a file stream, checkpoints its progress in
the shared checkpoint folder, and writes through ``foreachBatch`` into
datasets whose updates are idempotent, so a restarted query neither loses
nor double-counts rows.
"""
