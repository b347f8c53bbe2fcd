"""featurelake: a bronze / silver / gold refinery for paged JSON feature feeds, built on Spark.

Raw feature records are landed from a paged feature service into an append-only bronze
history, flattened and canonicalised, reduced to the latest version of each business key,
checked by declarative quality rules, split into accepted and quarantined rows, and merged
into a published gold table behind a consumer view.  Every step is a DataFrame -> DataFrame
function so that Catalyst plans the whole chain and the work scales with the cluster.
"""

from featurelake.config import CHAPTERS, Product, Run

__all__ = ["CHAPTERS", "Product", "Run"]
