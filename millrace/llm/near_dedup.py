"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Identical texts collapse into one node. Nodes whose signatures match in an LSH band are candidates, and get an edge if
their exact weighted Jaccard similarity meets the threshold. Two passes preserve each bucket's connectivity without
expanding it into all pairs:

1. Compare every node with the hub of each of its buckets. The hub is the lowest-weight node, which has the fewest
   rare shingles and so is the closest to a common original. A hub and the nodes of all its buckets form a star.
2. If a star still spans multiple clusters, reduce each node to its diff against the hub. Since the hub has the lowest
   weight, a node that did not match it can only match another node through shingles both have in excess of the hub.
   Nodes that cannot share any are pruned, and those outside the largest cluster probe an inverted index of the rest.

Both passes partition a star into tiles of bounded size, and each tile emits only the edges that merge two clusters.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm import arrays
from millrace.llm.frames import (
    pack_rows,
    eager_shuffle_cleanup,
    has_duplicate_ids,
    text,
    unpack_rows,
)
from millrace.llm.weighted_minhash import (
    ENTRY_DTYPE,
    SimilarityConfig,
    build_minhash_vectors,
    stretch,
)
from millrace.llm.words import CHUNK_BYTES
from millrace.operators.graph.components import connected_components
from millrace.operators.joins import salted_join
from millrace.operators.tasks import in_parts
from millrace.sources.workspace import materialize, materialize_with_metrics, release

_TILE_KEY = ("hub", "tile_row", "tile_column")
_EDGE_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})
_DIFFERENCE_SCHEMA = pa.schema(
    {
        "hub": pa.int64(),
        "node": pa.int64(),
        "label": pa.int64(),
        "outside": pa.bool_(),
        "need": pa.float64(),
        "entries": pa.binary(),
    }
)

# Approximate memory overhead of a node in a task, excluding its entries.
_NODE_BYTES = 512

# In hub comparisons an extra tile costs only one more copy of the hub, so shrink tiles by this factor to balance load.
_HUB_TILE_DIVISOR = 64


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each connected component of similar texts, and a ``kept`` flag.

    A shingle is a word n-gram, tokenised on ASCII whitespace with A-Z lower-cased. Its weight in a text is its term
    frequency times ``1 - ln((1 + n) / (1 + N) + smoothing)``, where ``n`` of the corpus's ``N`` distinct texts contain
    it. ``block_bytes`` is roughly how much data a task holds in memory at once and does not affect the result.

    A text shorter than a shingle is treated as a single shingle, so all null, empty and blank texts form one cluster.
    The document whose id is the ``class_id`` is marked ``kept``, including any duplicate rows. If different texts
    share that id, the one with the smallest SHA-256 is kept. Null ids sort last, so a cluster with only null ids has
    a null ``class_id``. Empty input produces empty output. Output columns overwrite input columns of the same name.
    """
    doc_id = col("row.doc_id").cast("bigint")
    rows = pack_rows(docs).select(
        "row", doc_id.alias("id"), _digest(text()).alias("digest")
    )
    distinct_texts = (
        rows.groupBy(text().alias("text"))
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {"digest": _digest(col("text")), "node": monotonically_increasing_id()}
        )
        .withColumn("stretch", stretch(col("node"), col("text"), block_bytes))
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        texts, metrics = materialize_with_metrics(
            distinct_texts, count=count("*"), size=F.sum(octet_length("text"))
        )
        num_blocks = (metrics["size"] or 0) // block_bytes + 1
        vectors = build_minhash_vectors(texts, metrics["count"], num_blocks, similarity)
        clusters = materialize(
            _assign_cluster_leaders(
                texts, _cluster_nodes(vectors, similarity, block_bytes)
            )
        )
        release(texts, vectors)
        rows = salted_join(rows, clusters, ["digest"], salt="id", how="left")

    is_singleton = col("leads").isNull()
    output_columns = {
        "class_id": when(is_singleton, col("id")).otherwise(col("leader_id")),
        "kept": is_singleton | (col("leads") & col("id").eqNullSafe(col("leader_id"))),
    }
    return unpack_rows(rows.withColumns(output_columns), *output_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` cluster, even if the kept row is duplicated."""
    kept_docs = find_near_duplicates(docs, similarity).where("kept")
    return (
        kept_docs.dropDuplicates(["doc_id", "text"])
        if has_duplicate_ids(docs)
        else kept_docs
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _assign_cluster_leaders(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``digest``, the cluster's ``leader_id`` and a ``leads`` flag for each text with duplicates or edges."""
    clustered = materialize(
        texts.join(labels, "node", "left")
        .where("copies > 1 OR label IS NOT NULL")
        .select("digest", "first_id", coalesce("label", "node").alias("label"))
    )
    sort_key = struct(col("first_id").isNull(), "first_id", "digest")
    leaders = clustered.groupBy("label").agg(F.min(sort_key).alias("leader"))
    with_leaders = salted_join(clustered, leaders, ["label"], salt="digest")
    return with_leaders.selectExpr(
        "digest", "leader.first_id AS leader_id", "digest = leader.digest AS leads"
    )


def _cluster_nodes(
    vectors: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return the cluster ``label`` of each ``node`` that has at least one edge."""

    def label_components(edges: DataFrame) -> DataFrame:
        return materialize(
            connected_components(edges).selectExpr("id AS node", "component AS label")
        )

    stars = materialize(_build_candidate_stars(vectors))
    # Two nodes are similar if the weighted overlap of their entries is at least the sum of their ``need`` values.
    vectors = vectors.select(
        "node", "entries", (col("weight") * similarity.min_overlap).alias("need")
    )
    hub_comparisons = _build_hub_comparisons(
        stars.select("hub", "node", "size"), vectors, tile_bytes
    )
    hub_edges = materialize(
        _map_tiles(
            hub_comparisons.withColumn("label", col("node")), _links, _EDGE_SCHEMA
        )
    )
    labels = label_components(hub_edges)
    unresolved, metrics = materialize_with_metrics(
        _find_unresolved_members(stars, labels), count=count_if("outside")
    )
    if metrics["count"]:
        differences = materialize(
            _map_tiles(
                _build_hub_comparisons(unresolved, vectors, tile_bytes),
                _diff_against_hubs,
                _DIFFERENCE_SCHEMA,
            )
        )
        tiling_columns = {
            "asks": col("outside"),
            "answers": lit(True),
            "size": octet_length("entries") + _NODE_BYTES,
        }
        member_edges = materialize(
            _map_tiles(
                _with_tile_grid(differences.withColumns(tiling_columns), tile_bytes),
                _links,
                _EDGE_SCHEMA,
            )
        )
        if not member_edges.isEmpty():
            labels = label_components(hub_edges.unionByName(member_edges))
        release(differences, member_edges)
    release(stars, hub_edges, unresolved)
    return labels


def _build_candidate_stars(vectors: DataFrame) -> DataFrame:
    """Return the distinct (``hub``, ``node``) candidate pairs across all LSH buckets, excluding self-pairs."""
    node_columns = ["node", "weight", "reach", "size"]
    # Break weight ties by signature, because node ids depend on the partitioning.
    hub_sort_key = col("weight") * (1 + xxhash64("bands") * 2.0**-90)
    sized_vectors = vectors.withColumns(
        {"size": octet_length("entries"), "lightness": hub_sort_key}
    )
    node_bands = sized_vectors.select(
        *node_columns, "lightness", explode("bands").alias("band")
    )
    hubs = node_bands.groupBy("band").agg(
        min_by("node", "lightness").alias("hub"), count("*").alias("nodes")
    )
    members = salted_join(node_bands, hubs.where("nodes > 1"), ["band"], salt="node")
    return members.where("node != hub").select("hub", *node_columns).distinct()


def _find_unresolved_members(stars: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-cluster stars with their ``label``, flagging those ``outside`` the largest cluster."""
    members = stars.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    multi_cluster_stars = (
        members.groupBy("hub", "label")
        .agg(F.sum("size").alias("size"), F.min("weight").alias("weight"))
        .groupBy("hub")
        .agg(
            max_by("label", "size").alias("largest"),
            F.min("weight").alias("lightest"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    candidates = salted_join(members, multi_cluster_stars, ["hub"], salt="node").where(
        "reach >= lightest"
    )
    return candidates.selectExpr(
        "hub", "node", "size", "label", "label != largest AS outside"
    )


def _build_hub_comparisons(
    members: DataFrame, vectors: DataFrame, tile_bytes: int
) -> DataFrame:
    """Add a tile grid and vectors to each star, with the hub on the probe side and ``members`` on the build side."""
    hubs = members.selectExpr("hub", "hub AS node", "1 AS size").distinct()
    is_hub = col("node") == col("hub")
    nodes = members.unionByName(hubs, allowMissingColumns=True).withColumns(
        {"asks": is_hub, "answers": ~is_hub}
    )
    return _with_tile_grid(nodes, tile_bytes // _HUB_TILE_DIVISOR + 1).join(
        vectors, "node"
    )


def _with_tile_grid(nodes: DataFrame, tile_bytes: int) -> DataFrame:
    """Add each star's ``height`` and ``width`` in tiles, sized by its probe (``asks``) and build (``answers``) side."""

    def count_tiles(side: str) -> Column:
        return ceil(F.sum(when(col(side), col("size"))) / tile_bytes)

    grid_shapes = (
        nodes.groupBy("hub")
        .agg(count_tiles("asks").alias("height"), count_tiles("answers").alias("width"))
        .dropna()
    )
    return salted_join(nodes, grid_shapes, ["hub"], salt="node")


def _map_tiles(
    nodes_with_grid: DataFrame,
    func: Callable[[list, list], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each tile's probe-side and build-side nodes, skipping tiles where either side is empty."""

    def process_tiles(nodes: Iterable[dict]) -> Iterator[dict]:
        for _, tile in groupby(nodes, itemgetter(*_TILE_KEY)):
            sides = {
                is_probe: list(side)
                for is_probe, side in groupby(tile, itemgetter("asking"))
            }
            if len(sides) == 2:
                yield from func(sides[True], sides[False])

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = process_tiles(node for batch in batches for node in batch.to_pylist())
        for chunk in in_parts(
            rows, CHUNK_BYTES, lambda row: _NODE_BYTES + len(row.get("entries", b""))
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    tiled = nodes_with_grid.select("*", inline(_assign_tiles())).drop(
        "size", "asks", "answers", "height", "width"
    )
    return (
        tiled.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "asking")
        .mapInArrow(process_partition, from_arrow_schema(schema))
    )


def _assign_tiles() -> Column:
    """Replicate probe nodes across a grid row and build nodes down a column, so each pair shares exactly one tile."""

    def make_assignment(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("tile_row"),
            column.alias("tile_column"),
            lit(is_probe).alias("asking"),
        )

    def tile_indices(dimension: str, side: str) -> Column:
        return when(col(side), sequence(lit(0), col(dimension) - 1)).otherwise(array())

    node_row, node_column = (
        pmod(xxhash64("node"), col(dimension)) for dimension in ("height", "width")
    )
    return concat(
        transform(
            tile_indices("width", "asks"),
            lambda column: make_assignment(node_row, column, True),
        ),
        transform(
            tile_indices("height", "answers"),
            lambda row: make_assignment(row, node_column, False),
        ),
    )


def _links(askers: list[dict], answers: list[dict]) -> Iterator[dict]:
    """Yield enough edges between cluster labels to connect all similar pairs.

    Each node in ``askers`` probes an inverted index of ``answers``, so only shared entries are compared.
    """
    labels, min_overlaps = (
        np.array([node[field] for node in answers + askers])
        for field in ("label", "need")
    )
    entries = np.frombuffer(b"".join(node["entries"] for node in answers), ENTRY_DTYPE)
    num_indexed = len(answers)
    node_indices = np.arange(num_indexed).repeat(
        [len(node["entries"]) // ENTRY_DTYPE.itemsize for node in answers]
    )
    order = entries["name"].argsort()
    keys = entries["name"][order]
    weights = entries["weight"][order]
    node_indices = node_indices[order]

    for probe_index, node in enumerate(askers, num_indexed):
        probe_entries = np.frombuffer(node["entries"], ENTRY_DTYPE)
        starts, ends = (
            keys.searchsorted(probe_entries["name"], side) for side in ("left", "right")
        )
        entry_indices, offsets = arrays.segment_indices(ends - starts)
        matches = starts[entry_indices] + offsets
        overlaps = np.bincount(
            node_indices[matches],
            np.minimum(probe_entries["weight"][entry_indices], weights[matches]),
            num_indexed,
        )
        matched_labels = labels[:num_indexed][
            (overlaps >= min_overlaps[:num_indexed] + min_overlaps[probe_index])
            & (labels[:num_indexed] != labels[probe_index])
        ]
        if len(matched_labels):
            yield from (
                {"src": labels[probe_index], "dst": label}
                for label in np.unique(matched_labels)
            )
            labels[np.isin(labels, matched_labels)] = labels[probe_index]


def _diff_against_hubs(hubs: list[dict], members: list[dict]) -> Iterator[dict]:
    """Yield each member with its entries replaced by its diff against the hub, skipping members with no excess weight.

    Excess weights keep their keys, while deficits are stored under the bitwise complement of the key.

    The overlap of two members is the hub's weight, minus each member's deficit, plus the overlap of their diffs. The
    first two terms are folded into ``need``, so diffs can be compared the same way as full vectors.
    """
    hub_entries = np.frombuffer(hubs[0]["entries"], ENTRY_DTYPE)
    half_hub_weight = hub_entries["weight"].sum(dtype=float) / 2
    for node in members:
        node_entries = np.frombuffer(node["entries"], ENTRY_DTYPE)
        keys, key_indices = np.unique(
            np.append(node_entries["name"], hub_entries["name"]), return_inverse=True
        )
        deltas = np.bincount(
            key_indices, np.append(node_entries["weight"], -hub_entries["weight"])
        )
        if (deltas > 0).any():
            entries = np.empty(len(keys), ENTRY_DTYPE)
            entries["name"], entries["weight"] = np.where(
                deltas > 0, keys, ~keys
            ), np.abs(deltas)
            min_overlap = node["need"] - half_hub_weight - deltas[deltas < 0].sum()
            yield node | {
                "need": min_overlap,
                "entries": entries.compress(deltas != 0).tobytes(),
            }
