"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Unit vectors with cosine similarity `c` have distance `sqrt(2 - 2c)`. Each hash table projects a unit vector onto random
Gaussian directions and quantizes the results into cells; vectors with the same label and cells share a bucket. Vectors
that share a bucket in any table are compared in a tile (see `neighbourhoods`), where one matrix product gives their
exact cosine similarities. A tile emits link counts and connectivity per vector, never the individual pairs.

Large clusters of near-duplicates skip pairwise comparison. By the triangle inequality, vectors within half the
threshold angle of a common centre are all linked to each other, so one exact cosine per vector is enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cardiosift.errors import InputError
from cardiosift.llm.components import connected_components, find_min_reachable_nodes
from cardiosift.llm.neighbourhoods import Neighbourhoods, map_tiles, assign_tiles
from cardiosift.llm.ragged import Ragged, splitmix64
from cardiosift.llm.tasks import with_arrow_columns
from cardiosift.llm.words import factorize_tuples
from cardiosift.session import session_settings
from cardiosift.sources.scratch import materialize

# Cell width as a multiple of the distance between a pair at the threshold, as recommended in the paper.
CELL_WIDTH = 4.0
# Target random collisions per vector and table. Lower values need more tables, higher values more comparisons.
CHANCE_MEETINGS = 1 / 16
# Above this many residents, finding a home group's dense core is cheaper than comparing all pairs.
CROWDED_HOME = 128

# Every table joined here grows with the number of vectors. Spark decides to broadcast based on compressed size, but id
# tables expand tenfold or more when collected for a broadcast.
_NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

_USABLE = """
    id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""


@dataclass(frozen=True)
class StableHashing:
    """LSH tables in which a pair with similarity `min_cosine` or higher collides with probability at least `recall`.

    Each increment of `projections` per table reduces collisions between unrelated vectors, but needs about 25% more
    tables for the same recall. By default, `suited_to` derives it from the size of the largest label. `tile_vectors`
    bounds the memory used per task.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    projections: int | None = None
    tile_vectors: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise InputError("The cosine and the recall must lie between 0 and 1.")

    @property
    def width(self) -> float:
        return CELL_WIDTH * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def tables(self) -> int:
        return math.ceil(
            math.log(1 - self.recall)
            / math.log(1 - _collision_probability(CELL_WIDTH) ** self.projections)
        )

    def suited_to(self, n_vectors: int) -> StableHashing:
        """Return a copy with `projections`, if unset, high enough to separate `n_vectors` orthogonal vectors."""
        needed = math.log(CHANCE_MEETINGS / max(n_vectors, 1)) / math.log(
            _collision_probability(self.width / math.sqrt(2))
        )
        return replace(self, projections=self.projections or math.ceil(needed))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return one bucket key per hash table for each row of the matrix."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        n_hashes = self.tables * self.projections
        directions = rng.standard_normal((vectors.shape[1], n_hashes))
        vectors, norms = _rescale_vectors(vectors)
        cells = np.floor(
            (vectors / norms[:, None]) @ directions / self.width + rng.random(n_hashes)
        ).astype(np.int64)
        terms = cells.view(np.uint64) * (
            splitmix64(np.arange(1, n_hashes + 1)) | np.uint64(1)
        )
        return terms.reshape(len(vectors), self.tables, -1).sum(axis=2).view(np.int64)


def find_similar_embeddings(
    embeddings: DataFrame, lsh: StableHashing | None = None
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two rows are linked if they have the same `label` and their `embedding` vectors have the same dimension and a cosine
    similarity of at least `lsh.min_cosine`, in double precision. `n_links` counts the other rows linked directly.
    `component_id` is the smallest id in the connected component, and `kept` is true for rows with that id.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or contains a null or
    non-finite value. Rows with a null id have no component and are kept. Duplicate rows are linked to each other,
    and rows with the same id belong to the same component.
    """
    lsh = lsh or StableHashing()
    renamed = embeddings.selectExpr(
        "bigint(vec_id) AS id", "string(label) AS label", "embedding AS vector"
    )
    with_digest = renamed.withColumn(
        "digest",
        expr(f"if({_USABLE}, unhex(md5(to_json(struct(label, vector)))), NULL)"),
    )
    rows = materialize(with_digest)
    valid_rows = rows.where("digest IS NOT NULL")
    agg_exprs = (
        "min(id) AS id",
        "count(*) AS copies",
        "first(label) AS label",
        "first(vector) AS vector",
    )
    deduped = materialize(valid_rows.groupBy("digest").agg(*map(expr, agg_exprs)))

    [max_label_size] = deduped.groupBy("label").count().agg(F.max("count")).first()
    dup_edges = valid_rows.join(
        deduped.selectExpr("digest", "id AS other"), "digest"
    ).select("id", "other")
    dup_counts = deduped.where("copies > 1").selectExpr("digest", "copies - 1 AS links")
    with session_settings(embeddings.sparkSession, _NO_BROADCASTS):
        links = materialize(
            _find_similarity_links(deduped, lsh.suited_to(max_label_size or 0))
        )
        components = materialize(
            connected_components(
                links.select("id", "other").union(dup_edges).where("id != other")
            )
        )
    link_counts = (
        links.select("digest", "links")
        .union(dup_counts)
        .groupBy("digest")
        .agg(F.sum("links").alias("links"))
    )
    return (
        rows.join(materialize(link_counts).hint("merge"), "digest", "left")
        .join(components.hint("merge"), "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
            "coalesce(component_id = id, true) AS kept",
        )
    )


def _find_similarity_links(deduped: DataFrame, lsh: StableHashing) -> DataFrame:
    """Return a link count and a connected `other` id for each vector, per tile or dense core in which it has links."""

    def hash_vectors(list_array: pa.Array) -> dict:
        keys = np.zeros((len(list_array), lsh.tables), np.int64)
        for rows, vectors in _group_by_dimension(list_array):
            keys[rows] = lsh.buckets(vectors)
        return {
            "keys": Ragged(
                lsh.tables * np.arange(len(keys) + 1), keys.ravel()
            ).to_arrow()
        }

    hashed = with_arrow_columns(
        deduped, hash_vectors, "keys array<long>", deduped.vector, slice_bytes=1 << 17
    )
    keys = hashed.selectExpr(
        "id", "label", "size(vector) AS length", "posexplode(keys) AS (table_no, cells)"
    )
    neighbourhoods = Neighbourhoods.of(
        keys.selectExpr("xxhash64(label, length, table_no, cells) AS bucket", "id")
    )

    cores = _find_dense_cores(deduped, neighbourhoods.items, lsh)
    core_sizes = materialize(cores.groupBy("home").agg(F.sum("copies").alias("size")))
    core_links = cores.join(core_sizes, "home").selectExpr(
        "digest", "id", "size - copies AS links", "home AS other"
    )

    flagged = neighbourhoods.items.join(
        cores.selectExpr("id", "true AS in_core"), "id", "left"
    )
    residents = flagged.selectExpr(
        "id", "home", "home AS own_home", "in_core IS TRUE AS in_core", "1 AS weight"
    )
    # For a pair in different home groups, only the vector with the larger `home` probes the other's group.
    candidates = neighbourhoods.visits(neighbourhoods.members).join(
        residents.drop("home"), "id"
    )
    probes = candidates.where("home < own_home OR home = own_home AND NOT in_core")
    tiles = assign_tiles(residents, probes, deduped, lsh.tile_vectors)
    compare_fn = partial(_compare_tile, min_cosine=lsh.min_cosine)
    return map_tiles(
        tiles, compare_fn, "digest binary, id long, links long, other long"
    ).union(core_links)


def _find_dense_cores(
    deduped: DataFrame, items: DataFrame, lsh: StableHashing
) -> DataFrame:
    """Return the residents of large home groups that lie within half the threshold angle of their group's leader."""
    min_cosine = math.cos(math.acos(lsh.min_cosine) / 2) + 1e-9

    def flag_core_members(vectors: pa.Array, centre_vectors: pa.Array) -> dict:
        cosines = np.zeros(len(vectors))
        for (rows, left), (_, right) in zip(
            _group_by_dimension(vectors),
            _group_by_dimension(centre_vectors),
            strict=True,
        ):
            (left, left_norms), (right, right_norms) = _rescale_vectors(
                left
            ), _rescale_vectors(right)
            cosines[rows] = (left * right).sum(axis=1) / (left_norms * right_norms)
        return {"in_core": cosines >= min_cosine}

    # Ids that map to multiple vectors are excluded from cores and compared in tiles instead.
    duplicate_ids = deduped.groupBy("id").count().where("count > 1")
    group_sizes = items.groupBy(col("home").alias("id")).count()
    large_groups = group_sizes.where(col("count") > min(CROWDED_HOME, lsh.tile_vectors))
    leaders = deduped.join(large_groups.join(duplicate_ids, "id", "left_anti"), "id")
    centres = materialize(leaders.selectExpr("id AS home", "label", "vector AS centre"))
    paired = (
        items.join(centres, "home")
        .join(duplicate_ids, "id", "left_anti")
        .join(deduped, ["id", "label"])
    )
    paired = paired.where("size(vector) = size(centre)")
    flagged = with_arrow_columns(
        paired, flag_core_members, "in_core boolean", paired.vector, paired.centre
    )
    return materialize(
        flagged.where("in_core").select("digest", "id", "home", "copies")
    )


def _compare_tile(tile: pa.RecordBatch, n_residents: int, min_cosine: float) -> dict:
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = Ragged.of_lists(tile["vector"])
    block_ids = factorize_tuples(
        tile["label"].dictionary_encode().indices.to_numpy(), vectors.lengths
    )
    pairs = []
    for block_id in range(block_ids.max() + 1):
        rows = np.flatnonzero(block_ids == block_id)
        matrix, norms = _rescale_vectors(
            vectors.take(rows).values.reshape(len(rows), -1)
        )
        split = np.searchsorted(rows, n_residents)
        cosines = (
            matrix[:split] @ matrix[split:].T / np.outer(norms[:split], norms[split:])
        )
        residents, probes = np.nonzero(cosines >= min_cosine)
        pairs.append(np.stack([rows[residents], rows[split + probes]]))
    residents, probes = np.concatenate(pairs, axis=1)

    # Two vectors in the same home group probe each other unless one is in its core, so count each pair only once.
    digest_ranks = pc.rank(tile["digest"], tiebreaker="min").to_numpy()
    is_cross_group = tile["own_home"].to_numpy() != tile["home"].to_numpy()
    in_core = tile["in_core"].to_numpy(zero_copy_only=False)
    pair_mask = (
        is_cross_group[probes]
        | in_core[residents]
        | (digest_ranks[probes] > digest_ranks[residents])
    )
    residents = residents[pair_mask]
    probes = probes[pair_mask]
    link_counts = np.bincount(residents, copies[probes], len(ids)) + np.bincount(
        probes, copies[residents], len(ids)
    )
    root_ids = ids[find_min_reachable_nodes(len(ids), residents, probes)]
    has_links = link_counts > 0
    return {
        "digest": tile["digest"].filter(has_links),
        "id": ids[has_links],
        "links": link_counts[has_links].astype(np.int64),
        "other": root_ids[has_links],
    }


def _group_by_dimension(
    list_array: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension."""
    vectors = Ragged.of_lists(list_array)
    for dim in np.unique(vectors.lengths):
        rows = np.flatnonzero(vectors.lengths == dim)
        yield rows, vectors.take(rows).values.reshape(-1, dim)


def _collision_probability(width: float) -> float:
    """Return the probability that two points collide in one projection, given cells `width` times their distance."""
    return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (
        1 - math.exp(-(width**2) / 2)
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 rows and their norms, each scaled by a power of two so squaring can't overflow or underflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
