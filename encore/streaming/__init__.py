"""Incremental jobs on Structured Streaming.

Every job writes each micro-batch into its own folder ``batch_id=<n>`` with
overwrite. The checkpoint records which input files each batch covers, so a
batch that is run again after a failure or restart reads the same input and
replaces its own earlier output: no row is lost or written twice. Stateful
aggregates keep their running counts in the checkpoint's state store, and
since no watermark is set, late plays update them like any other.
"""
