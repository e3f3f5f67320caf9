"""Structured Streaming: topic sources, decoding, keyed velocity state, scoring
and checkpointed sinks."""
