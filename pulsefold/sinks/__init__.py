"""Writers of per-recording files."""

__all__ = []
