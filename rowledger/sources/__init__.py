"""Numbered-row sources and the connector formats (``sequence`` and ``trace``)."""

__all__ = []
