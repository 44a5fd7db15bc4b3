"""Near-duplicate detection with HyperMinHash: LSH banding, filtering by estimated Jaccard, then exact verification.

1. Sketch each text and deduplicate texts with identical shingle sets.
2. Hash bands of registers into the LSH buckets used by `neighbourhoods`.
3. Compare each text with the bucket leader it shares the most bands with. This resolves a near-duplicate cluster
   of any size with one comparison per member.
4. Compare bucket members that are still not connected to their leader with all other members of the bucket.
   Bucket sizes are never capped, and only pairs that are already connected are skipped.

In steps 3 and 4, a full text is shuffled to a tile only if that tile contains a sufficiently similar sketch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, row_number, struct, to_json

from cardiosift.errors import InputError
from cardiosift.llm import hyperminhash
from cardiosift.llm.components import connected_components, find_min_reachable_nodes
from cardiosift.llm.hyperminhash import (
    REGISTERS,
    estimate_jaccard,
    set_digests,
    shingle_hashes,
    shingle_sets,
    sketch,
)
from cardiosift.llm.neighbourhoods import TILE, Neighbourhoods, map_tiles, assign_tiles
from cardiosift.llm.ragged import Ragged, lengths_to_offsets
from cardiosift.llm.tasks import unique_column_name, sanitized_text, with_arrow_columns
from cardiosift.operators.joins import broadcast_ids_if_small
from cardiosift.sources.scratch import materialize

# Per-document overhead, in shingles, counted towards tile capacity to limit the number of documents per tile.
DOCUMENT_WEIGHT = 500

_SCREENED = "home long, slot long, lane long, is_resident boolean, id long, partners array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `min_percent`.

    `miss_rate` bounds the false negative rate of banding and of the estimate, separately, for pairs exactly at the
    threshold. More similar pairs are missed far less often. `tile_shingles` limits task memory without affecting results.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_rate: float = 2e-5
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise InputError(
                "Shingles need a word at least, and the similarity must be from 1 to 100 percent."
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and `kept` is true for rows with that id.
    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size forms a
    single shingle. Null texts and texts without words match nothing. Rows sharing an id are treated as one document
    with the matches of all its texts. Rows with a null id have no component and are kept.
    """
    similarity = similarity or SimilarityConfig()
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    sketches = materialize(_compute_sketches(texts, similarity.shingle_words))
    valid = sketches.where("id IS NOT NULL AND n_shingles > 0")
    distinct = materialize(
        valid.groupBy("digest", "n_shingles").agg(
            F.min("id").alias("id"), first("registers").alias("registers")
        )
    )
    canonical = distinct.selectExpr("digest", "n_shingles", "id AS other")
    exact_edges = (
        valid.join(canonical, ["digest", "n_shingles"])
        .where("id != other")
        .select("id", "other")
    )
    components = connected_components(
        exact_edges.union(
            _find_duplicate_links(distinct.drop("digest"), texts, similarity)
        )
    )
    return sketches.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component_id, id) AS component_id",
        "coalesce(component_id = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, deduplicated by id and text."""
    id_counts = find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.where("doc_id IS NOT NULL AND (count > 1 OR NOT kept)")
    )
    unique_docs = docs.join(
        broadcast_ids_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_docs = docs.join(
        broadcast_ids_if_small(duplicate_ids.where("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id", "text").orderBy(
        to_json(struct("*").dropFields("text"))
    )
    deduplicated = (
        repeated_docs.withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )
    return unique_docs.unionByName(deduplicated).to(docs.schema)


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict:
        hashes = shingle_hashes(batch, shingle_words)
        digests, registers = (
            [row.tobytes() for row in rows]
            for rows in (set_digests(hashes), sketch(hashes))
        )
        return {"n_shingles": hashes.lengths, "digest": digests, "registers": registers}

    return with_arrow_columns(
        texts,
        sketch_batch,
        "n_shingles long, digest binary, registers binary",
        sanitized_text(),
    ).drop("text")


def _find_duplicate_links(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`id`, `other`) that give the same components as comparing all pairs in each bucket."""
    threshold = similarity.min_percent / 100
    width = hyperminhash.band_width(threshold, similarity.miss_rate)
    bands = sketches.withColumn(
        "band", expr(f"explode(sequence(0, {REGISTERS // width - 1}))")
    )
    bucket_expr = f"xxhash64(band, substring(registers, {2 * width} * band + 1, {2 * width})) AS bucket"
    buckets = Neighbourhoods.of(bands.selectExpr(bucket_expr, "id"))

    candidate_ids = broadcast_ids_if_small(buckets.items.select("id"))
    sketches = materialize(sketches.join(candidate_ids, "id", "left_semi"))
    texts = materialize(
        texts.join(candidate_ids, "id", "left_semi")
        .select("id", sanitized_text())
        .distinct()
    )
    items = buckets.items.join(
        sketches.selectExpr("id", f"n_shingles + {DOCUMENT_WEIGHT} AS weight"), "id"
    )
    screen = partial(
        _screen_candidates,
        width=width,
        lowest=hyperminhash.min_jaccard_estimate(threshold, similarity.miss_rate),
    )

    def find_edges(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
        screened = map_tiles(
            assign_tiles(build_side, probe_side, sketches, similarity.tile_shingles),
            screen,
            _SCREENED,
        )
        return map_tiles(
            screened.join(texts, "id"),
            partial(_verify_candidates, similarity=similarity),
            "id long, other long",
        )

    # `circle` is a cluster id: items that share it are already known to be connected.
    non_leaders = items.where("closest != id").selectExpr(
        "id", "closest AS home", "weight", "id AS circle"
    )
    leader_edges = materialize(
        find_edges(
            items.selectExpr("id", "id AS home", "weight", "id AS circle"), non_leaders
        )
    )
    clustered = items.join(leader_edges, "id", "left").selectExpr(
        "id", "home", "weight", "coalesce(other, id) AS circle"
    )
    clustered = materialize(clustered)

    leader_clusters = buckets.leaders.join(
        clustered.selectExpr("id AS leader", "circle AS leading"), "leader"
    )
    unmatched = (
        buckets.members.join(clustered, "id")
        .join(leader_clusters, "bucket")
        .where("circle != leading")
    )
    probes = buckets.visits(materialize(unmatched.select("bucket", "id"))).join(
        clustered.drop("home"), "id"
    )
    return leader_edges.union(materialize(find_edges(clustered, probes)))


def _screen_candidates(
    tile: pa.RecordBatch, n_build_rows: int, width: int, lowest: float
) -> dict:
    """Return the rows in candidate pairs, listing each probe row's candidates in `partners`.

    Candidates are build-side rows from other clusters with a shared band and a Jaccard estimate of at least `lowest`.
    """
    registers = (
        Ragged.of_bytes(tile["registers"]).values.view("<u2").reshape(-1, REGISTERS)
    )
    ids, cluster_ids, sizes = (
        tile[name].to_numpy() for name in ("id", "circle", "n_shingles")
    )
    bands = registers[:, : REGISTERS - REGISTERS % width].reshape(len(ids), -1, width)
    # Put build-side rows on the last axis so that each comparison scans contiguous memory.
    build_bands = np.ascontiguousarray(bands[:n_build_rows].transpose(2, 1, 0))
    candidates = [ids[:0]] * len(ids)
    keep_mask = np.zeros(len(ids), bool)
    for probe in range(n_build_rows, len(ids)):
        shares_band = (
            (build_bands == bands[probe].T[:, :, None]).all(axis=0).any(axis=0)
        )
        rows = np.flatnonzero(
            shares_band & (cluster_ids[:n_build_rows] != cluster_ids[probe])
        )
        if len(rows):
            rows = rows[
                estimate_jaccard(
                    registers[probe], sizes[probe], registers[rows], sizes[rows]
                )
                >= lowest
            ]
            candidates[probe], keep_mask[rows], keep_mask[probe] = (
                ids[rows],
                True,
                len(rows) > 0,
            )
    candidate_lists = Ragged(
        lengths_to_offsets([len(matches) for matches in candidates]),
        np.concatenate(candidates),
    ).to_arrow()
    screened = (
        tile.select([*TILE, "is_resident", "id"])
        .append_column("partners", candidate_lists)
        .filter(keep_mask)
    )
    return dict(zip(screened.column_names, screened.columns, strict=True))


def _verify_candidates(
    tile: pa.RecordBatch, n_build_rows: int, similarity: SimilarityConfig
) -> dict:
    """Verify candidates by exact Jaccard similarity and link each match to its component's first build-side row."""
    ids = tile["id"].to_numpy()
    candidates = Ragged.of_lists(tile["partners"])
    shingles = shingle_sets(tile["text"], similarity.shingle_words)
    sizes = shingles.lengths
    in_probe = np.zeros(len(shingles.values), bool)
    matches = []
    for probe in range(n_build_rows, len(ids)):
        rows = np.flatnonzero(np.isin(ids[:n_build_rows], candidates[probe]))
        others = shingles.take(rows)
        in_probe[shingles[probe]] = True
        intersection = others.sums(in_probe[others.values])
        in_probe[shingles[probe]] = False
        union = sizes[probe] + sizes[rows] - intersection
        matches.append(
            rows[
                (intersection > 0)
                & (100 * intersection >= similarity.min_percent * union)
            ]
        )
    probe_rows = np.repeat(
        np.arange(n_build_rows, len(ids)), [len(rows) for rows in matches]
    )
    others = ids[
        find_min_reachable_nodes(len(ids), probe_rows, np.concatenate(matches))
    ]
    return {"id": ids[ids != others], "other": others[ids != others]}
