"""Structured Streaming jobs that keep readiness tables current as record
versions arrive.

Each job reads an extract folder as a file stream and upserts every
micro-batch into a table with ``foreachBatch``.  Upserts keep, per id, the
version with the latest ``extracted_at`` (ties resolved by the whole row), so a
late or repeated row never rolls a record back and re-running a micro-batch
after a failure writes the same table.  Progress lives in a checkpoint folder
beside the tables, so a restarted job resumes without loss or duplicates.
"""
