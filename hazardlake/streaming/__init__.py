"""Structured Streaming jobs: flood alerts, warning changes, emergency
messages with the earthquake-triggered refresh, and revised gauge readings.

Every stream reads landed files, runs micro-batches through ``foreachBatch``
with the same DataFrame functions as its batch twin, and writes outputs
partitioned by batch id, so a replayed batch overwrites its own rows and a
restart from the checkpoint never applies a batch twice.
"""
