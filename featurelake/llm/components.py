"""Connected components, as the near-duplicate operators use them."""

from featurelake.operators.components import connected_components

__all__ = ["connected_components"]
