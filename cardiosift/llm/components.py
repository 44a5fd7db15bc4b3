"""Find the connected components of an arbitrarily large graph by repeated local contraction.

Each task contracts its edges into star graphs. A node that belongs to several stars creates bridge edges between their
roots. These edges form a smaller graph, which is contracted recursively until it fits in one task. Roots are chosen by
a hash that is reseeded at each level, so even long paths lose a constant fraction of their nodes per level (compare
Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). Every level is
materialized in the shared scratch directory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from cardiosift.llm.ragged import splitmix64
from cardiosift.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `id` and `component_id`, the minimum reachable id, for each node in the edge list (`id`, `other`)."""
    roots_df = materialize(
        _find_component_roots(links.select("id", "other"), links_per_task, level=0)
    )
    component_ids_df = materialize(
        roots_df.groupBy("centre").agg(F.min("id").alias("component_id"))
    )
    return roots_df.join(component_ids_df, "centre").select("id", "component_id")


def find_min_reachable_nodes(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node from 0 to `count` - 1, return the minimum node reachable via the undirected edges (`src`, `dst`)."""
    parents = np.arange(count)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents


def _find_component_roots(
    links: DataFrame, links_per_task: int, level: int
) -> DataFrame:
    """Map each node's `id` to `centre`, the root shared by all nodes in its component."""
    stars_df = materialize(_contract_to_stars(links, links_per_task, level))
    local_roots_df = materialize(
        stars_df.groupBy("id").agg(min_by("centre", "priority").alias("chosen"))
    )
    bridge_nodes_df = stars_df.join(local_roots_df, "id").where("centre != chosen")
    bridges_df = materialize(
        bridge_nodes_df.selectExpr("centre AS id", "chosen AS other").distinct()
    )
    num_partitions = math.ceil(bridges_df.count() / links_per_task)
    if num_partitions > 1:
        merged_df = _find_component_roots(
            bridges_df.repartition(num_partitions, "id").sortWithinPartitions("id"),
            links_per_task,
            level + 1,
        )
    else:
        merged_df = _contract_to_stars(
            bridges_df.coalesce(1), links_per_task, level + 1
        )
    remapped_df = local_roots_df.join(
        merged_df.selectExpr("id AS chosen", "centre"), "chosen", "left"
    )
    return remapped_df.selectExpr("id", "coalesce(centre, chosen) AS centre")


def _contract_to_stars(links: DataFrame, links_per_task: int, level: int) -> DataFrame:
    """Contract chunks of about `links_per_task` edges. A local component's `centre` is its lowest-`priority` node."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in ("id", "other") for batch in chunk]
        )
        priorities = splitmix64(splitmix64(endpoints) + np.uint64(level)).view(np.int64)
        priorities, first_indices, nodes = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        roots = find_min_reachable_nodes(len(first_indices), *nodes.reshape(2, -1))
        return pa.record_batch(
            {
                "id": endpoints[first_indices],
                "centre": endpoints[first_indices[roots]],
                "priority": priorities[roots],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += len(batch)
            if num_edges >= links_per_task:
                yield contract_chunk(chunk)
                chunk, num_edges = [], 0
        if chunk:
            yield contract_chunk(chunk)

    return links.mapInArrow(contract_partition, "id long, centre long, priority long")
