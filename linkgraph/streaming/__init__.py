"""Structured Streaming jobs over the link event stream.

Every job reads the events with ``readStream`` and writes through
``foreachBatch`` with a checkpoint location, so a restart neither loses nor
repeats a micro-batch: each micro-batch writes its own ``epoch=<n>`` folder
with overwrite semantics, and a replayed epoch replaces its earlier output.
"""
