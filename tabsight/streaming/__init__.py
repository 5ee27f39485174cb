"""Incremental versions of the stateful reports (Structured Streaming).

Each stream keeps its running state in Spark's state store under a
checkpoint folder and writes what every micro-batch changed to a keyed
change table: batch ``N`` goes to ``<table>/batch_id=N`` and is overwritten
if the batch is replayed after a restart, so nothing is lost or repeated.
The table's current content is the latest change of every key.
"""
