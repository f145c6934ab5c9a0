"""Composed jobs and per-dataset entry points."""
