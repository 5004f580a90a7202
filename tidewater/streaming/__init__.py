"""Structured Streaming: topic sources and sinks, decoders, keyed state."""
