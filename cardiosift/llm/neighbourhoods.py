"""Co-locate items that share a hash bucket, without enumerating pairs or capping bucket sizes.

A cluster of near-duplicates shares dozens of buckets, so comparing bucket by bucket would repeat the same work dozens
of times. Instead, each bucket has a *leader*, its best-connected member, and each item is a *resident* of one
*home group*, keyed by the best-connected leader among its buckets. An item finds all its candidates by *probing* the
few home groups that occur in its buckets. A group's residents and probes are partitioned into *tiles* of bounded size,
which a task processes one at a time.

Aggregates are materialized before they are joined back. Both sides of the join are then plain shuffles, so adaptive
query execution (AQE) can split the skewed partition of a hot bucket or home group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, mode, struct

from cardiosift.llm.tasks import Columns, ddl_to_arrow_schema, build_record_batch
from cardiosift.sources.scratch import materialize

TILE = ("home", "slot", "lane")


@dataclass(frozen=True)
class Neighbourhoods:
    """Bucket memberships, leaders and home groups, restricted to buckets with two or more members.

    `members` has the columns `bucket` and `id`, and `leaders` has `bucket` and `leader`. `items` has `id`, `home` and
    `closest`, the leader that the item shares the most buckets with.
    """

    members: DataFrame
    leaders: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, entries: DataFrame) -> Neighbourhoods:
        """Build neighbourhoods from (`bucket`, `id`) rows, with a fixed number of buckets per item."""
        bucket_sizes = materialize(entries.groupBy("bucket").count().where("count > 1"))
        connectivity = F.sum("count").over(Window.partitionBy("id"))
        members = materialize(
            entries.join(bucket_sizes, "bucket").select(
                "bucket", "id", connectivity.alias("reach")
            )
        )
        leaders = materialize(
            members.groupBy("bucket").agg(F.max(struct("reach", "id")).alias("best"))
        )
        joined = members.drop("reach").join(leaders, "bucket")
        items = joined.groupBy("id").agg(
            F.max("best")["id"].alias("home"), mode("best.id", True).alias("closest")
        )
        return cls(
            members.drop("reach"),
            leaders.selectExpr("bucket", "best.id AS leader"),
            materialize(items),
        )

    def visits(self, probes: DataFrame) -> DataFrame:
        """Return one (`id`, `home`) row per home group in each probe's buckets. `probes` should be materialized."""
        bucket_homes = materialize(
            self.members.join(self.items, "id").select("bucket", "home").distinct()
        )
        return probes.join(bucket_homes, "bucket").select("id", "home").distinct()


def assign_tiles(
    residents: DataFrame, probes: DataFrame, payload: DataFrame, capacity: int
) -> DataFrame:
    """Assign rows to tiles so that every resident-probe pair within a home group appears in exactly one tile.

    `residents` and `probes` need `id`, `home` and `weight`. Each group's residents are hash-partitioned into slots and
    its probes into lanes, each with a total weight of about `capacity`. A tile is one (slot, lane) combination.
    The result has the `TILE` columns, `is_resident`, and the `payload` columns joined on `id`.
    """
    rows = residents.withColumn("is_resident", lit(True))
    rows = materialize(rows.unionByName(probes.withColumn("is_resident", lit(False))))
    grid_sizes = rows.groupBy("home").agg(
        expr(f"ceil(sum(weight) FILTER (WHERE is_resident) / {capacity}) AS slots"),
        expr(f"ceil(sum(weight) FILTER (WHERE NOT is_resident) / {capacity}) AS lanes"),
    )
    with_payload = rows.join(
        materialize(grid_sizes.where("slots > 0 AND lanes > 0")), "home"
    ).join(payload, "id")
    replicated = with_payload.withColumn(
        "across", expr("explode(sequence(0, if(is_resident, lanes, slots) - 1))")
    )
    tile_cols = {
        "slot": expr("if(is_resident, pmod(xxhash64(id), slots), across)"),
        "lane": expr("if(is_resident, across, pmod(xxhash64(id), lanes))"),
    }
    return replicated.withColumns(tile_cols).drop("weight", "slots", "lanes", "across")


def map_tiles(
    tiles: DataFrame, compare_fn: Callable[[pa.RecordBatch, int], Columns], schema: str
) -> DataFrame:
    """Call `compare_fn` on each tile, passing its rows (residents first) and the number of residents."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def compare_tile(tile: pa.Table) -> pa.Table:
        (batch,) = (
            tile.sort_by([("is_resident", "descending")]).combine_chunks().to_batches()
        )
        return pa.table(
            build_record_batch(
                compare_fn(batch, batch["is_resident"].true_count), arrow_schema
            )
        )

    return tiles.groupBy(*TILE).applyInArrow(compare_tile, schema)
