"""Composed jobs: the query surface, the warehouse build and export, and per-query entry points."""
