"""Shard assignment by weighted hashing over a hierarchy of regions, racks and shards (CRUSH, Weil et al., 2006).

Each level uses weighted rendezvous hashing (CRUSH's straw selection): every child is scored by a
hash of its name and the row id, scaled by its weight, and the row goes to the highest score.
Scores are independent, so a weight change only moves rows into or out of the reweighted subtrees.

Increasing a region's weight for a new shard would also move rows to that region's existing shards.
Added capacity therefore forms a new *generation*, which is scored separately. Rows then move only
to new shards, and every shard still receives a share proportional to its weight.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.llm.rows import field, unwrap_rows, wrap_rows
from lexmine.operators.ordering import with_row_number

_LEVEL_TYPE = "array<array<struct<name: string, weight: double, node: int>>>"


@dataclass(frozen=True)
class Shard:
    """A shard's location in the hierarchy and its weight. A weight of 0 drains the shard."""

    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class Topology:
    """An ordered list of shards, each identified by its 0-based index."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or min(weights) < 0:
            raise ValueError("weights must be at least 0, and one must be more")

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> Topology:
        """Build an equal-weight topology from the number of regions, racks per region and shards per rack."""
        locations = (
            (f"region-{region}", f"rack-{rack}")
            for region in range(regions)
            for rack in range(racks)
        )
        return cls([Shard(*location) for location in locations for _ in range(shards)])

    def grown(self, region: str, rack: str, weight: float = 1.0) -> Topology:
        """Return a copy with one more shard. Rows move from all existing shards to it, never between them."""
        generation = max(shard.generation for shard in self.shards) + 1
        return Topology([*self.shards, Shard(region, rack, weight, generation)])

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard id for an integer key. All null keys map to the same shard."""
        key, node = (F.col(key) if isinstance(key, str) else key).cast("long"), F.lit(0)

        def score_child(child: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(child["name"], key), 12) + 0.5
            ) / 2.0**52
            return F.struct(
                (F.ln(uniform) / child["weight"]).alias("length"),
                child["node"].alias("node"),
            )

        for level in self._levels():
            node = F.array_max(
                F.transform(
                    F.get(F.from_json(F.lit(json.dumps(level)), _LEVEL_TYPE), node),
                    score_child,
                )
            )["node"]
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """Return the nodes of the region, rack and shard levels, each grouped by parent node."""
        active_shards = {
            shard_id: shard
            for shard_id, shard in enumerate(self.shards)
            if shard.weight
        }
        parents = dict.fromkeys(active_shards, 0)
        levels = []
        for depth in (2, 3, 4):
            children: dict[str, dict] = {}
            level: list[list[dict]] = [[] for _ in range(max(parents.values()) + 1)]
            for shard_id, shard in active_shards.items():
                name = json.dumps(
                    [shard.generation, shard.region, shard.rack, shard_id][:depth]
                )
                if name not in children:
                    children[name] = {
                        "name": name,
                        "weight": 0.0,
                        "node": shard_id if depth == 4 else len(children),
                    }
                    level[parents[shard_id]].append(children[name])
                children[name]["weight"] += shard.weight
                parents[shard_id] = children[name]["node"]
            levels.append(level)
        return levels


def assign_slots(
    docs: DataFrame, topology: Topology, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based row number within the shard, ordered by id.

    The shard depends only on the id, so null, empty and very long texts need no special handling.
    Rows with the same id get consecutive slots in one shard, ordered by content hash; null ids are
    treated as equal and sort last. Existing ``shard`` and ``slot`` columns are overwritten and all
    other columns are preserved. Empty input produces empty output.
    """
    # The salt lets range partitioning split a heavily duplicated row across partitions.
    tiebreakers = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "salt": F.spark_partition_id(),
    }
    rows = wrap_rows(docs).withColumns(
        {"shard": topology.shard_of(field(id_col)), "id": field(id_col), **tiebreakers}
    )
    numbered = with_row_number(
        rows, [F.col("id").asc_nulls_last(), *tiebreakers], ["shard"]
    )
    return unwrap_rows(
        numbered, {"shard": F.col("shard"), "slot": F.col("position") - 1}
    )


def write_shards(
    docs: DataFrame, path: str, topology: Topology, id_col: str = "doc_id"
) -> DataFrame:
    """Write the output of ``assign_slots`` to a new path as Parquet partitioned by shard, and read it back."""
    sharded = assign_slots(docs, topology, id_col)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
