"""Structured Streaming versions of the loads and lookups.

Every stream reads new files from a landing folder, keeps its progress in a
checkpoint folder and writes through a sink that is safe to replay, so a stopped
query restarted with the same checkpoint neither loses nor repeats rows:

- ``journal_load``: directory lines to the triple table (file sink, state dedupe).
- ``ranking_assignments``: ranking records to the assignment table (file sink).
- ``catalogue_upsert``: directory lines merged into the catalogue per micro-batch.
- ``lookup_resolution``: lookup keys answered against a fixed enriched catalogue.
"""
