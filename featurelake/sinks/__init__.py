"""Sinks: catalog tables of the three layers, their writes and the consumer view."""

from featurelake.sinks.tables import Lakehouse, workspace_root

__all__ = ["Lakehouse", "workspace_root"]
