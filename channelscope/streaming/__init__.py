"""Structured Streaming jobs that keep published outputs current as runs land."""

from channelscope.streaming.refresh import ManifestRefresh, manifest_stream

__all__ = ["ManifestRefresh", "manifest_stream"]
