"""Composite plans: the refine chain, the stage jobs, replay, incremental refine, queries."""
