"""Readers and decoders for landed provider responses, and file sinks."""
