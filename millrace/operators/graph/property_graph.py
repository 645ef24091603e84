"""A directed property graph with vertex and edge attributes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.operators.joins import Lookup


@dataclass(frozen=True)
class Graph:
    """A directed multigraph. ``vertices`` is unique by ``id``; ``edges`` run from ``src`` to ``dst`` and may repeat."""

    vertices: DataFrame
    edges: DataFrame

    def self_loops(self) -> DataFrame:
        """Return the edges whose source and destination are the same vertex."""
        return self.edges.filter(col("src") == col("dst"))

    def enriched_edges(self) -> DataFrame:
        """Join each edge to the attributes of both endpoints, as ``src_<name>`` and ``dst_<name>``."""
        attributes = self.vertices.drop("id").columns
        vertices = Lookup.of(self.vertices.select("id", *attributes))
        enriched = self.edges
        for endpoint in ("src", "dst"):
            prefixed = [f"{endpoint}_{name}" for name in attributes]
            enriched = (
                vertices.named(endpoint, *prefixed)
                .join_to(enriched, [endpoint], "left")
                .select(*enriched.columns, *prefixed)
            )
        return enriched
