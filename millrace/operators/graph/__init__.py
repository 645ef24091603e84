"""Graph algorithms implemented as iterative DataFrame joins.

Edges are rows with the columns ``src`` and ``dst``. A row with one null endpoint is not an edge, but still
declares its other endpoint as a vertex.
"""

from millrace.operators.graph.communities import label_propagation
from millrace.operators.graph.components import connected_components
from millrace.operators.graph.pagerank import pagerank
from millrace.operators.graph.paths import (
    cheapest_routes,
    nearest_starts,
    shortest_paths,
)
from millrace.operators.graph.property_graph import Graph
from millrace.operators.graph.strong_components import strong_components
from millrace.operators.graph.triangles import triangle_counts

__all__ = [
    "Graph",
    "cheapest_routes",
    "connected_components",
    "label_propagation",
    "nearest_starts",
    "pagerank",
    "shortest_paths",
    "strong_components",
    "triangle_counts",
]
