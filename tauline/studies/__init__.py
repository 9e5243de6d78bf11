"""Reusable pipelines for the two end-to-end studies. Each step runs at most once and writes its results."""

__all__ = []
