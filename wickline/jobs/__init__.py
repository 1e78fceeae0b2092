"""Batch jobs for a market store. Each is safe to rerun, even after an interrupted run."""
