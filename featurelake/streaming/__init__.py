"""Structured Streaming versions of the landing and refine stages."""

from featurelake.streaming.jobs import (
    DedupeStream,
    GoldStream,
    PagesStream,
    SilverStream,
    bronze_stream,
    pages_stream,
    winners,
)

__all__ = ["DedupeStream", "GoldStream", "PagesStream", "SilverStream", "bronze_stream", "pages_stream", "winners"]
