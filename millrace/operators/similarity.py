"""The exact nearest neighbours of sets by Jaccard similarity, without listing pairs.

Sets are dealt into tiles. A task receives the baskets of its tile's members, that is the sets each of them
is in, counts one set's overlaps at a time, and passes on only the partners that can be among the best.
Baskets are the bulk of the shuffle, so a set travels in them as a four-byte code from which its size and its
tile follow. A large set is split over several tiles. Members of very many sets are kept out of the baskets
and added afterwards, wherever bounds show that they can change a list.

A basket is copied to every tile that it touches, so there are as few tiles as memory allows. A task must hold
either its tile's baskets or, while they stream past, one counter per set of the tile and partner. The counters
don't grow with the members, so for a given number of sets the shuffle is linear in the input.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from millrace.operators.joins import Lookup, lookup_join
from millrace.operators.ordered import with_prefix_sum
from millrace.operators.ranking import top_k_per_group
from millrace.operators.tasks import in_parts, runs_in_tasks
from millrace.session import get_shuffle_partitions
from millrace.sources.workspace import materialize, materialize_with_metrics

# The most sets in a basket, and about the most basket entries or counters that a task holds in memory.
MAX_BASKET = 20_000
MAX_ENTRIES = 20_000_000

_PAIR = ["item", "partner", "size", "partner_size"]
_PAIRS_PER_BATCH = 100_000

# A set's code, the sorted codes in some of its baskets, its own included, and in how many of them each is.
_Overlaps = Iterable[tuple[int, np.ndarray, np.ndarray]]


def most_similar_sets(
    memberships: DataFrame,
    k: int,
    min_size: int,
    max_basket: int = MAX_BASKET,
    max_entries: int = MAX_ENTRIES,
) -> DataFrame:
    """For each set of at least ``min_size`` members, the ``k`` such sets that are most like it.

    ``memberships`` has two columns, a set's id and a member. The result has the columns ``item``, ``place``,
    ``partner``, ``common`` and ``similarity``; ties go to the lower partner. ``max_basket`` and ``max_entries``
    only decide how the work is divided.
    """
    entries = materialize(memberships.toDF("item", "member").distinct())
    sets = _encode_sets(
        entries.groupBy("item")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    entries = sets.join_to(entries, ["item"])

    length = col("count")
    in_baskets = when(length <= max_basket, length)
    members, measured = materialize_with_metrics(
        entries.groupBy("member").count().filter(length > 1),
        busy=count_if(length > max_basket),
        entries=nvl(F.sum(in_baskets), lit(1)),
        tiles=_estimate_tile_count(in_baskets, max_entries / 2),
    )
    tiling = _Tiling.of(sets, measured["entries"], measured["tiles"], max_entries)
    division = sets, tiling, max_entries
    if measured["busy"]:
        slices = ceil(length / max_basket).alias("slices")
        busy = Lookup.of(members.filter(length > max_basket).select("member", slices))
        overlaps = _compute_basket_overlaps(
            busy.join_to(entries, ["member"], "left_anti"), k, *division
        )
        overlaps = _add_hot_member_overlaps(
            materialize(overlaps), materialize(busy.join_to(entries, ["member"])), k
        )
    else:
        overlaps = _compute_basket_overlaps(entries, k, *division)
    return _top_k_partners(overlaps, k).select(
        "item", "place", "partner", "common", "similarity"
    )


def _encode_sets(sizes: DataFrame) -> Lookup:
    """Each ``item`` and its ``size`` with a ``code``, which numbers the sets from the smallest to the largest."""
    chunk = struct(
        "size", pmod(xxhash64("item"), lit(get_shuffle_partitions(sizes.sparkSession)))
    )
    numbered = with_prefix_sum(sizes, ["item"], chunk, lit(1), "code")
    return Lookup.of(numbered.select("item", "size", col("code").cast("int")))


@dataclass(frozen=True)
class _Tiling:
    """How codes are dealt to ``tiles``. A set with more members than a tile's ``share`` is split into such parts.

    If ``counters_fit``, a task has room to count all overlaps of its tile at once.
    """

    tiles: int
    share: float
    counters_fit: bool
    sizes: np.ndarray
    last_codes: np.ndarray

    @classmethod
    def of(
        cls, sets: Lookup, entries: int, tiles_for_baskets: int, max_counters: int
    ) -> "_Tiling":
        """Sets with n entries in all have under sqrt(2n) different sizes, so those can be collected."""
        steps = np.array(
            sorted(sets.table.groupBy("size").agg(F.max("code")).collect()), np.int64
        ).reshape(-1, 2)
        tiles_for_counters = sets.measured["rows"] ** 2 // max_counters + 1
        tiles = max(
            min(tiles_for_baskets, tiles_for_counters),
            get_shuffle_partitions(sets.table.sparkSession),
        )
        return cls(tiles, entries / tiles, tiles >= tiles_for_counters, *steps.T)

    def size(self, codes: np.ndarray) -> np.ndarray:
        return self.sizes[self.last_codes.searchsorted(codes)]

    def home(self) -> Column:
        """The tile of an entry with the columns ``code``, ``size`` and its member's ``salt``."""
        return (col("code") + col("salt") % ceil(col("size") / self.share)) % self.tiles

    def homes(self, codes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """``home`` for arrays."""
        return (
            codes + salts % np.ceil(self.size(codes) / self.share).astype(np.int64)
        ) % self.tiles


def _estimate_tile_count(length: Column, tile_entries: float) -> Column:
    """The aggregate for the tiles it takes to hold all baskets. One is sent to at most as many tiles as it has sets."""
    return when(
        F.sum(length) > tile_entries, ceil(F.sum(length * length) / tile_entries)
    ).otherwise(1)


@runs_in_tasks
def _jaccard(common, size, partner_size):
    """The intersection over the union, of columns and of arrays alike."""
    return common / (size + partner_size - common)


def _similarity(common: Column) -> Column:
    return _jaccard(common, col("size"), col("partner_size"))


def _top_k_partners(overlaps: DataFrame, k: int) -> DataFrame:
    scored = overlaps.withColumn("similarity", _similarity(col("common")))
    return top_k_per_group(scored, ["item"], [desc("similarity"), "partner"], k)


def _sum_overlaps(overlaps: DataFrame) -> DataFrame:
    return overlaps.groupBy(_PAIR).agg(F.sum("common").alias("common"))


def _compute_basket_overlaps(
    entries: DataFrame, k: int, sets: Lookup, tiling: _Tiling, max_entries: int
) -> DataFrame:
    def contenders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = in_parts(
            batches, max_entries, size=lambda batch: len(batch["codes"].flatten())
        )
        overlaps = (
            found
            for held in parts
            for found in _compute_tile_overlaps(pa.Table.from_batches(held), tiling)
        )
        if tiling.counters_fit:
            overlaps = _accumulate_overlaps(overlaps, tiling.last_codes[-1] + 1)
        for found in in_parts(
            _prune_candidate_pairs(overlaps, k, tiling),
            _PAIRS_PER_BATCH,
            size=lambda pairs: len(pairs[0]),
        ):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*found))),
                ["code", "partner_code", "common"],
            )

    coded = (
        entries.withColumn("salt", pmod(F.hash("member"), lit(2**31 - 1)))
        .groupBy("member", "salt")
        .agg(
            collect_list("code").alias("codes"),
            collect_set(tiling.home()).alias("tiles"),
        )
        .filter("size(codes) > 1")
        .select(explode("tiles").alias("tile"), "salt", "codes")
        .groupBy("tile")
        .applyInArrow(contenders, "code int, partner_code int, common long")
    )
    overlaps = materialize(
        coded.groupBy("code", "partner_code").agg(F.sum("common").alias("common"))
    )
    partners = sets.named("partner", "partner_size", "partner_code")
    return partners.join_to(sets.join_to(overlaps, ["code"]), ["partner_code"]).select(
        *_PAIR, "common"
    )


@runs_in_tasks
def _compute_tile_overlaps(tile: pa.Table, tiling: _Tiling) -> _Overlaps:
    """The overlaps that some baskets of a ``tile`` show for its sets."""
    baskets = tile["codes"].combine_chunks()
    codes = baskets.flatten().to_numpy()
    rows = baskets.value_parent_indices().to_numpy()
    own = np.flatnonzero(
        tiling.homes(codes, tile["salt"].to_numpy()[rows]) == tile["tile"][0].as_py()
    )
    own = own[codes[own].argsort()]
    own_codes, starts = np.unique(codes[own], return_index=True)
    for code, members in zip(own_codes, np.split(rows[own], starts[1:])):
        yield code, *np.unique(
            baskets.take(members).flatten().to_numpy(), return_counts=True
        )


@runs_in_tasks
def _accumulate_overlaps(overlaps: _Overlaps, sets: int) -> _Overlaps:
    counters = defaultdict(lambda: np.zeros(sets, np.int64))
    for code, partners, common in overlaps:
        counters[code][partners] += common
    for code, common in counters.items():
        yield code, np.flatnonzero(common).astype(np.int32), common[common > 0]


@runs_in_tasks
def _prune_candidate_pairs(
    overlaps: _Overlaps, k: int, tiling: _Tiling
) -> Iterator[tuple[np.ndarray, ...]]:
    """Each set's pairs, without the partners that would miss the best ``k`` even with all of its other members."""
    for code, met, counts in overlaps:
        partners = met[met != code]
        common = counts[met != code]
        counted = counts.max()
        size = tiling.size(code)
        partner_sizes = tiling.size(partners)
        at_least = _jaccard(common, size, partner_sizes)
        at_most = _jaccard(
            np.minimum(common + size - counted, partner_sizes), size, partner_sizes
        )
        kept = at_most >= (np.partition(at_least, -k)[-k] if len(partners) > k else 0)
        yield np.full(kept.sum(), code), partners[kept], common[kept]


def _add_hot_member_overlaps(overlaps: DataFrame, busy: DataFrame, k: int) -> DataFrame:
    """Add the entries of ``busy`` members to all overlaps that could be among an item's best ``k``.

    The k-th similarity without them is a ``bar`` that the true one cannot be below, and they can add no
    more than the item's ``slack``, its number of busy members, to any overlap.
    """
    bars = (
        _top_k_partners(overlaps, k)
        .filter(col("place") == k)
        .select("item", col("similarity").alias("bar"))
    )
    bounds = Lookup.of(
        busy.groupBy("item").agg(count("*").alias("slack")).join(bars, "item", "left")
    )
    at_most = _similarity(least(col("common") + col("slack"), "partner_size"))
    contenders = bounds.join_to(overlaps, ["item"], "left").filter(
        isnull("bar") | (at_most >= col("bar"))
    )
    within_reach = bounds.join_to(busy, ["item"]).filter(
        "bar IS NULL OR slack / size >= bar"
    )
    candidates = materialize(
        _sum_overlaps(
            contenders.select(*_PAIR, "common").union(
                _find_hot_only_candidates(within_reach, busy, k)
            )
        )
    )

    lists = Lookup.of(busy.groupBy("item").agg(collect_list("member")))
    for side in ("item", "partner"):
        candidates = lists.named(side, f"busy_in_{side}").join_to(
            candidates, [side], "left"
        )
    shared = nvl(array_size(array_intersect("busy_in_item", "busy_in_partner")), lit(0))
    return candidates.select(*_PAIR, (col("common") + shared).alias("common"))


def _find_hot_only_candidates(entries: DataFrame, busy: DataFrame, k: int) -> DataFrame:
    """For the items of some busy ``entries``, the partners that could rank by shared busy members alone.

    Among sets with the same busy members, told by a 128-bit fingerprint, the smaller is always the more similar.
    So only the first ``k`` besides the item itself are needed, and one member of every set yields just that many.
    """
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "member")) for seed in (1, 2))
    ).alias("fingerprint")
    smallest = top_k_per_group(
        busy.groupBy("item", "size").agg(fingerprint),
        ["fingerprint"],
        ["size", "item"],
        k + 1,
    )
    partners = (
        lookup_join(busy, smallest.select("item"), ["item"])
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .selectExpr("member", "slice", "item AS partner", "size AS partner_size")
    )
    return (
        entries.withColumn("slice", pmod(xxhash64("item"), "slices"))
        .join(partners, ["member", "slice"])
        .filter("item != partner")
        .select(*_PAIR, lit(0).alias("common"))
    )
