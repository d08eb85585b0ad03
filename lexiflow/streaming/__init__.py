"""Structured Streaming jobs of the classifier.

Every job reads its topics from the earliest record with a declared schema,
keeps its position (and any state) in its own checkpoint, and writes with an
exactly-once sink: the Parquet file sink for appends, or ``foreachBatch``
writes that overwrite a folder named after the micro-batch, so a replayed batch
replaces what it wrote before instead of adding to it.
"""
