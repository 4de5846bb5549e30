"""Typed table scans, raw payload flattening and sinks."""
