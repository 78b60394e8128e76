"""Structured Streaming jobs over the click topic.

Every job reads the topic with ``sources.stream.read_click_stream``, decodes
it with the same column expressions as the batch jobs, removes copies of a
message with keyed streaming de-duplication, and writes through
``foreachBatch`` sinks that are idempotent per batch id, so a restart from the
checkpoint never writes a batch twice.
"""
