"""Edge preparation for iterative message-passing algorithms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from millrace.operators.joins import HotKeys, fits_in_memory
from millrace.session import get_shuffle_partitions
from millrace.sources.workspace import materialize_with_metrics

# Iterations chained in one query plan before the state is materialized. The links are shuffled once per plan,
# and losing an executor forces at most this many iterations to be recomputed.
ITERATIONS_PER_PLAN = 10

# Minimum out-degree at which a vertex may be treated as a hot key and split across tasks.
HUB_DEGREE = 10_000

# Conservative size estimate for one vertex's state in a hash table.
_STATE_BYTES = 256


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single scan."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(
        inline(array(forward, backward)), *edges.drop("src", "dst").columns
    )


class Links:
    """The materialized edges of a graph, plus a synthetic self-loop for every vertex.

    The synthetic self-loop has a null ``weight`` and carries the vertex's state into the next iteration.
    This keeps each iteration to one join and one aggregation, and retains vertices with no incoming edges.
    """

    def __init__(self, edges: DataFrame, weight: Column, hub_degree: int = HUB_DEGREE):
        """``edges`` must have one row per vertex pair. Rows with a null ``weight`` only declare vertices."""
        edge = when(weight.isNotNull(), _link_struct("src", "dst", weight))
        self_loops = (
            _link_struct(endpoint, endpoint, lit(None)) for endpoint in ("src", "dst")
        )
        links = (
            edges.select(inline(array(edge, *self_loops)))
            .dropna(subset=["sender", "id"])
            .distinct()
        )
        self._links, metrics = materialize_with_metrics(
            links, vertices=count_if(isnull("weight"))
        )

        self.vertex_count: int = metrics["vertices"]
        self._hubs = HotKeys(["sender"])
        if self.vertex_count > hub_degree:
            self._hubs = HotKeys.of(self._links, "sender", min_rows=hub_degree)
        # A shuffle hash join avoids sorting the links in every iteration, but cannot spill to disk.
        bytes_per_task = (
            self.vertex_count
            * _STATE_BYTES
            / get_shuffle_partitions(edges.sparkSession)
        )
        self._strategy = (
            "shuffle_hash"
            if fits_in_memory(edges.sparkSession, bytes_per_task)
            else "merge"
        )

    def vertices(self) -> DataFrame:
        """Return the ``id`` of every vertex."""
        return self._links.filter(isnull("weight")).select("id")

    def out_weights(self) -> DataFrame:
        """Return each vertex's total outgoing edge weight, or null if it has no outgoing edges."""
        return self._links.groupBy(col("sender").alias("id")).agg(
            F.sum("weight").alias("out_weight")
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Send each vertex's state along its links, adding ``sender`` and ``weight``. ``id`` becomes the receiver."""
        return self._hubs.join(
            self._links,
            state.withColumnRenamed("id", "sender"),
            ["id"],
            strategy=self._strategy,
        )


def _link_struct(sender: str, receiver: str, weight: Column) -> Column:
    return struct(
        col(sender).alias("sender"), col(receiver).alias("id"), weight.alias("weight")
    )
