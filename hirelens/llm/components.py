"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelens.llm.common import written
from hirelens.operators import components


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node on an edge (a, b), with each step's links written to the shared folder."""
    return components.connected_components(edges, lambda links: written(links, "links"))
