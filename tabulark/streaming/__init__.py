"""Structured Streaming jobs over the intake feed, restartable from their checkpoints.

Every job reads a stream, keeps its state in Spark's state store (RocksDB when configured by
:func:`tabulark.session.build_session`) under a checkpoint folder, and writes through
``foreachBatch`` sinks that are idempotent per batch id, so a stop at any point and a restart
neither lose nor repeat rows.
"""
