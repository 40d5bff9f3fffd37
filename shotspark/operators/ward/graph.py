"""Exact merges along a graph of nearest neighbours, which is kept from sweep to sweep.

A sweep has three parts:

1. The clusters that lack a list of their nearest neighbours search for it in the cells around them.
2. Each cluster is copied to the cells of its neighbours. A task then sees its cell with a rim, and
   the lists tell it how near anything unseen can be. It merges for as many rounds as it can prove.
3. All these merges belong to the one exact tree, so the tasks' results nest within each other, and
   each cluster joins the largest that was found for it.

A cluster keeps its list, and doesn't search again, until it merges or sees one of its neighbours
merge. An entry may grow old unseen, but merging never lowers a cost, so it remains a lower bound.

The lighter a cluster is, the further off it can lie at the same cost, so a single outlier would
send every heavy cluster to every cell. Hence the few lightest travel with the tasks and meet each
searcher at home, and searches reach only as far as the others can lie. A large table has more
outliers than can travel, so each box of the grid also knows its least size: a search enters it only
if a cluster that light could be near enough.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shotspark.functions.values import alias_columns
from shotspark.operators.grid import (
    Batches,
    Grid,
    ShrinkRadiusFn,
    iter_cell_groups,
    with_arrays,
)
from shotspark.operators.ward import local
from shotspark.operators.ward.levels import (
    Level,
    batch_to_clusters,
    merges_to_batch,
    level_schema,
)
from shotspark.schemas import BIGINT, BOOLEAN, DOUBLE, struct

# Longer lists prove more merges in a sweep, and are copied to more cells.
LIST_LENGTH = 24
# Above so many clusters, moving long lists costs more than the few sweeps that they save.
MANY_CLUSTERS = 16_384
SHORT_LIST_LENGTH = 8
# Searches reach a little further than needed, and proofs stop a little short.
_MARGIN = 1 + 1e-9
_OFFERS = struct(offers=ArrayType(struct(cost=DOUBLE, name=BIGINT, cell=BIGINT)))


def sweep(
    level: Level, grid: Grid, max_height: float, list_length: int, most_light: int
) -> Level:
    """Make merges of the exact tree up to ``max_height``.

    If the step before made none, all clusters search afresh, and then every mutually nearest pair
    is merged at the least. No more than ``most_light`` clusters are sent to all tasks; with 0, the
    boxes aren't weighed either, and every search allows for the lightest cluster of all.
    """
    light, heavy_size = _collect_smallest_clusters(level, grid, most_light)
    work = _CellWork(level.axes, max_height**2, list_length, light, heavy_size)
    clusters = level.unsettled_clusters("neighbours")
    trusts_lists = level.merged > 0
    is_informed = col("neighbours").isNotNull() & lit(trusts_lists)
    box_sizes = grid.least_per_box(clusters, "size") if most_light else None
    searchers = clusters.withColumn("searches", ~is_informed)
    copies = _search_neighbours(
        searchers, grid, work, _make_shrink_radius_fn(box_sizes, heavy_size)
    )
    if trusts_lists and level.informed:
        to_nearest = _search_radius(
            col("neighbours.costs")[0], col("size"), level.smallest
        )
        informed = clusters.filter(is_informed).withColumn("radius", to_nearest)
        informed = grid.send(
            informed, shrink=_make_shrink_radius_fn(box_sizes, level.smallest)
        )
        copies = copies.unionByName(informed.drop("radius"))

    findings = struct(
        outcome=level_schema(level.axes), members=BIGINT, list_holds=BOOLEAN
    )
    schema = StructType([*copies.schema, *findings]).toNullable()
    return level.followed_by(
        _resolve_merge_proposals(
            grid.deal(copies).mapInArrow(work.merge, schema), level.axes
        )
    )


def _collect_smallest_clusters(
    level: Level, grid: Grid, most: int
) -> tuple[list[pa.RecordBatch], int]:
    """Up to ``most`` clusters, each with its ``cell``, and a size that all others have at least."""
    if not most:
        return [], level.smallest
    first = level.unsettled_clusters().orderBy("size", "name").limit(most + 1)
    rows = grid.send(first).drop("visiting").toArrow()
    sizes = rows["size"].to_numpy()
    return rows.filter(sizes < sizes.max()).to_batches(), int(sizes.max())


def _search_radius(cost, size, other_size: int):
    """How far off, for arrays or columns, a cluster of ``other_size`` or more can cost so much."""
    return _MARGIN * (cost / local.ward_cost_factor(size, other_size)) ** 0.5


def _make_shrink_radius_fn(
    box_sizes: np.ndarray | None, assumed_size: int
) -> ShrinkRadiusFn | None:
    """Shrinks radii that allow for clusters of ``assumed_size`` to what each box really holds."""

    def shrink(
        batch: pa.RecordBatch, rows: np.ndarray, boxes: np.ndarray
    ) -> np.ndarray:
        size = batch["size"].to_numpy()[rows]
        least = np.maximum(box_sizes[boxes], assumed_size)
        return np.sqrt(
            local.ward_cost_factor(size, assumed_size)
            / local.ward_cost_factor(size, least)
        )

    return None if box_sizes is None else shrink


def _search_neighbours(
    clusters: DataFrame, grid: Grid, work: "_CellWork", shrink: ShrinkRadiusFn | None
) -> DataFrame:
    """Each cluster that ``searches`` with its ``neighbours``, in its own cell and in theirs."""
    blank = dict.fromkeys(["reach", "radius"], lit(-1.0))
    at_home = grid.deal(grid.send(clusters.drop("neighbours").withColumns(blank)))
    travellers = grid.send(at_home, work.look_around, shrink)
    with_offers = StructType([*travellers.schema, *_OFFERS])
    visits = grid.deal(travellers).mapInArrow(work.offer, with_offers)

    own = F.struct("size", "height", *work.axes, "reach", col("cell").alias("home"))
    best = F.slice(sort_array(flatten(collect_list("offers"))), 1, work.list_length)
    found = visits.groupBy("name").agg(
        *alias_columns(
            own=F.first(when(~col("visiting"), own), ignorenulls=True), best=best
        )
    )
    reach = coalesce(get("best.cost", work.list_length - 1), "reach")
    neighbours = F.struct(
        *alias_columns(names=col("best.name"), costs=col("best.cost"), reach=reach)
    )
    cells = explode(array_union(array("home"), "best.cell"))
    return (
        found.select("name", "own.*", "best")
        .withColumns({"neighbours": neighbours, "cell": cells})
        .withColumn("visiting", col("cell") != col("home"))
        .drop("reach", "home", "best")
    )


def _resolve_merge_proposals(proposals: DataFrame, axes: Sequence[str]) -> DataFrame:
    """The rows of the next level, from what each task has made of each copy.

    Among costs that differ only by rounding, two tasks can disagree. So a new cluster stands only
    if all its members choose it, which the very largest always are; the others wait for a sweep.
    """
    itself = alias_columns(into=col("name"), left=col("name"))
    unchanged = F.struct("name", *itself, "size", "height", *axes).alias("unchanged")
    # Only news is shuffled: no outcome without a merge, and no list that is already out of date.
    has_merged = col("members") > 1
    holds = col("list_holds")
    outcome = when(has_merged, col("outcome")).alias("outcome")
    neighbours = when(~has_merged & ~holds.eqNullSafe(False), col("neighbours"))
    before = when(~col("visiting"), F.struct(unchanged, neighbours.alias("neighbours")))
    news = proposals.filter(~col("visiting") | has_merged | holds.isNotNull())
    chosen = news.groupBy("name").agg(
        F.max(F.struct("members", "cell", outcome)).alias("best"),
        F.first(before, ignorenulls=True).alias("before"),
        bool_and("list_holds").alias("list_holds"),
    )
    members = col("best.members")
    alike = Window.partitionBy("best.cell", coalesce("best.outcome.into", "name"))
    stands = (members > 1) & (F.count("*").over(alike) == members)
    row = when(stands, col("best.outcome")).otherwise(col("before.unchanged"))
    kept = when((members == 1) & col("list_holds"), col("before.neighbours"))
    return chosen.select(*alias_columns(row=row, neighbours=kept)).select(
        "row.*", "neighbours"
    )


@dataclass(frozen=True)
class _CellWork:
    """What tasks do with the cells that ``Grid.deal`` has given them.

    ``light`` holds all clusters below ``heavy_size``, wherever they are.
    """

    axes: Sequence[str]
    max_cost: float
    list_length: int
    light: Sequence[pa.RecordBatch]
    heavy_size: int

    def look_around(self, batches: Batches) -> Batches:
        """Set how far each cluster searches: no further than its own cell fills its list."""
        for residents, _ in iter_cell_groups(batches):
            hosts = batch_to_clusters(residents := residents.sort_by("name"), self.axes)
            rows = np.flatnonzero(residents["searches"].to_numpy(zero_copy_only=False))
            count = max(min(self.list_length, len(residents) - 1), 1)
            last = local.find_nearest_clusters(
                hosts.take(rows), hosts, count, self.max_cost
            )[1][:, -1]
            reach, radius = np.full((2, len(residents)), -1.0)
            reach[rows] = np.minimum(last, self.max_cost)
            radius[rows] = _search_radius(
                reach[rows], hosts.size[rows], self.heavy_size
            )
            yield with_arrays(residents, reach=reach, radius=radius)

    def offer(self, batches: Batches) -> Batches:
        """Add to each searching cluster a cell's ``offers``: its nearest heavy residents in reach.

        A cluster's own cell also offers it the light ones.
        """
        columns = ["name", "size", "height", *self.axes, "cell"]
        for residents, visitors in iter_cell_groups(batches):
            is_heavy = residents["size"].to_numpy() >= self.heavy_size
            heavy = residents.select(columns).filter(is_heavy)
            at_home = pa.concat_batches(
                [heavy, *(some.cast(heavy.schema) for some in self.light)]
            )
            yield self._with_offers(residents.filter(residents["searches"]), at_home)
            if len(heavy):
                yield from (self._with_offers(batch, heavy) for batch in visitors)

    def _with_offers(
        self, seekers: pa.RecordBatch, offered: pa.RecordBatch
    ) -> pa.RecordBatch:
        hosts = batch_to_clusters(offered := offered.sort_by("name"), self.axes)
        asking = batch_to_clusters(seekers, self.axes)
        reach = seekers["reach"].to_numpy()
        found, costs = local.find_nearest_clusters(
            asking, hosts, self.list_length, reach
        )
        in_reach = (costs <= reach[:, None]) & np.isfinite(costs)
        counts = in_reach.sum(axis=1)
        rows = found[in_reach]
        names = hosts.name[rows]
        cells = offered["cell"].take(rows)
        entries = pa.record_batch(
            {"cost": costs[in_reach], "name": names, "cell": cells}
        )
        offers = pa.ListArray.from_arrays(
            np.append(0, counts.cumsum()), entries.to_struct_array()
        )
        is_useful = (counts > 0) | ~seekers["visiting"].to_numpy(zero_copy_only=False)
        return with_arrays(seekers, offers=offers).filter(is_useful)

    def merge(self, batches: Batches) -> Batches:
        """Add to each copy its ``outcome`` here, and the number of ``members`` that share it.

        ``list_holds`` is false if a listed neighbour merges here, and else true if the nearest is
        here as it was listed, or null.
        """
        for residents, visitors in iter_cell_groups(batches):
            copies = pa.concat_batches([residents, *visitors]).sort_by("name")
            clusters = batch_to_clusters(copies, self.axes)
            outlook, (lister, listed) = _build_neighbour_bounds(
                clusters, copies["neighbours"]
            )
            merges = local.agglomerate(clusters, self.max_cost, outlook)
            rows = np.arange(len(copies))
            roots = merges.roots()
            members = np.bincount(roots)[roots]
            holds = ~np.isin(rows, lister[members[listed] > 1])
            misses_nearest = (outlook.partner == rows) & np.isfinite(outlook.cost)
            yield with_arrays(
                copies,
                outcome=merges_to_batch(clusters, merges, self.axes).to_struct_array(),
                members=members,
                list_holds=pa.array(holds, mask=holds & misses_nearest),
            )


def _build_neighbour_bounds(
    clusters: local.Clusters, neighbours: pa.Array
) -> tuple[local.NeighbourBounds, np.ndarray]:
    """What the lists of some clusters say about all others, and the edges among them, by row."""
    names, costs, reach = neighbours.flatten()
    owner = names.value_parent_indices().to_numpy()
    lengths = names.value_lengths().to_numpy()
    names = names.flatten().to_numpy()
    costs = costs.flatten().to_numpy()
    listed = np.searchsorted(clusters.name, names).clip(max=len(clusters.name) - 1)
    is_seen = clusters.name[listed] == names
    unseen = reach.to_numpy().copy()
    np.minimum.at(unseen, owner[~is_seen], costs[~is_seen])

    partner = np.arange(len(lengths))
    cost = np.full(len(lengths), np.inf)
    first = (lengths.cumsum() - lengths)[lengths > 0]
    cost[owner[first]] = costs[first]
    # A neighbour that has absorbed another has kept its name, but not its cost.
    now = local.merge_costs(clusters.take(owner[first]), clusters.take(listed[first]))
    intact = first[is_seen[first] & (now == costs[first])]
    partner[owner[intact]] = listed[intact]
    return (
        local.NeighbourBounds(partner, cost, unseen / _MARGIN),
        np.stack([owner, listed])[:, is_seen],
    )
