"""Tests for text and embedding near-duplicate detection against brute-force references, and for skew handling."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cardiosift.llm import (
    components,
    embedding_dedup,
    hyperminhash,
    neighbourhoods,
    text_dedup,
)
from cardiosift.llm.components import connected_components
from cardiosift.llm.embedding_dedup import StableHashing, find_similar_embeddings
from cardiosift.llm.neighbourhoods import TILE, Neighbourhoods, map_tiles, assign_tiles
from cardiosift.llm.ragged import Ragged, lengths_to_offsets, splitmix64
from cardiosift.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from cardiosift.operators import joins
from cardiosift.sources.scratch import materialize
from tests.compare import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_texts,
)


def replace_random_words(rng, text, probability):
    return " ".join(
        f"x{rng.random()}" if rng.random() < probability else word
        for word in text.split()
    )


def numbered_words(start, stop):
    return " ".join(f"n{i}" for i in range(start, stop))


def sketch_ranges(*ranges):
    hash_sets = [splitmix64(np.arange(1 + start, 1 + stop)) for start, stop in ranges]
    return hyperminhash.sketch(
        Ragged(
            lengths_to_offsets([len(hashes) for hashes in hash_sets]),
            np.concatenate(hash_sets),
        )
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the number of rows passed to `map_tiles` in each comparison round."""
    row_counts = []
    for module in (text_dedup, embedding_dedup):
        monkeypatch.setattr(
            module,
            "map_tiles",
            lambda *args: row_counts.append(args[0].count()) or map_tiles(*args),
        )
    return row_counts


def test_multilevel_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(-150, 150)] + [
        (2**62, node) for node in range(1000, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges_df = spark.createDataFrame(edges, "id long, other long").repartition(5)
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        connected_components(edges_df, links_per_task=60), expected.items()
    )


def test_hot_bucket_is_split_across_tiles_without_losing_candidate_pairs(spark):
    rng = random.Random(0)
    entries = [(-1, item) for item in range(100)] + [
        (rng.randrange(200), item // 2) for item in range(600)
    ]
    index = Neighbourhoods.of(spark.createDataFrame(entries, "bucket long, id long"))
    tile_inputs = (
        df.selectExpr("id", "home", "1 AS weight")
        for df in (index.items, index.visits(index.members))
    )
    tiles = assign_tiles(*tile_inputs, spark.range(300), capacity=10).toPandas()
    assert tiles.groupby(list(TILE)).size().max() < 40
    candidate_pairs = tiles[tiles.is_resident].merge(
        tiles[~tiles.is_resident], on=list(TILE)
    )[["id_x", "id_y"]]
    assert not candidate_pairs.duplicated().any()
    same_bucket_pairs = {
        (a[1], b[1]) for a, b in combinations(entries, 2) if a[0] == b[0]
    }
    assert same_bucket_pairs <= set(map(tuple, candidate_pairs.to_numpy()))


def test_shingle_hashes_and_sets_have_exact_counts():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    expected = [len(brute_force.shingles(text)) for text in EDGE_CASE_TEXTS]
    assert hyperminhash.shingle_hashes(texts, 5).lengths.tolist() == expected
    assert hyperminhash.shingle_sets(texts, 5).lengths.tolist() == expected


@pytest.mark.parametrize("size", [7, 70, 700, 7000])
def test_jaccard_estimates_are_unbiased_and_lsh_finds_pairs_at_threshold(size):
    starts = range(0, 300 * 2 * size, 2 * size)
    left, right = (
        sketch_ranges(*((start + shift, start + shift + size) for start in starts))
        for shift in (0, size // 7)
    )
    pairs = zip(left, right[:, None], strict=True)
    estimates = np.concatenate(
        [hyperminhash.estimate_jaccard(a, size, b, np.array([size])) for a, b in pairs]
    )
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.min() >= hyperminhash.min_jaccard_estimate(
        0.75, SimilarityConfig.miss_rate
    )
    width = hyperminhash.band_width(0.75, SimilarityConfig.miss_rate)
    assert (left == right).reshape(300, -1, width).all(axis=2).any(axis=1).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketch_ranges(
        *((start, start + 3000) for start in range(0, 900_000, 3000))
    )
    collisions = np.mean(
        [np.count_nonzero(a == b) for a, b in combinations(registers, 2)]
    )
    assert hyperminhash.expected_collisions(3000, np.array([3000]))[0] == pytest.approx(
        collisions, rel=0.1
    )


@pytest.mark.parametrize("as_for_large_data", [False, True])
def test_near_duplicate_clusters_match_brute_force(
    spark, monkeypatch, as_for_large_data
):
    rng = random.Random(1)
    base = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "a\nB ",
        *generate_texts(20),
        *[base] * 40,
    ]
    texts += [replace_random_words(rng, base, rng.random() * 0.07) for _ in range(120)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    texts += [numbered_words(start, start + 100) for start in range(0, 400, 10)]
    # Threshold boundary cases: these pairs share exactly 75 and 74 of 100 shingles.
    texts += [
        numbered_words(*bounds)
        for bounds in ((1000, 1079), (1000, 1104), (2000, 2078), (2000, 2104))
    ]
    rng.shuffle(texts)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0 if as_for_large_data else 10**6)
    config = SimilarityConfig(tile_shingles=10_000) if as_for_large_data else None
    result_df = find_near_duplicates(documents(spark, texts).repartition(3), config)
    assert_same_rows(result_df, brute_force.near_duplicates(dict(enumerate(texts))))


def test_compares_long_texts_in_full_and_removes_duplicate_rows(spark):
    first, second = generate_texts(2)
    same_prefix = LONG_TEXT[:200_000] + numbered_words(0, 30_000)
    rows = [
        (1, LONG_TEXT),
        (2, f"{LONG_TEXT} end"),
        (3, same_prefix),
        (4, first),
        (4, first),
        (4, second),
        (5, second),
    ]
    rows += [(None, first), (6, None), (7, None)]
    docs = documents(
        spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row in rows if row[0] not in (2, 5)},
    )


def test_work_scales_linearly_with_near_duplicate_cluster_size(spark, seats):
    [base] = generate_texts(1, words=200)
    docs = documents(spark, [f"{base} {i}" for i in range(2000)])
    result_df = find_near_duplicates(docs, SimilarityConfig(tile_shingles=20_000))
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, 2000)])
    assert sum(seats) < 3 * 2000


def test_dense_embedding_cluster_is_counted_without_pairwise_comparisons(spark, seats):
    df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(1, 2, 3 + id / 30000) AS embedding", "0 AS label"
    )
    result_df = find_similar_embeddings(df, StableHashing(tile_vectors=50))
    assert_same_rows(
        result_df.groupBy("n_links", "component_id").count(), [(2999, 0, 3000)]
    )
    assert seats == [0]


@pytest.mark.parametrize("vectors", [1000, 100_000])
def test_lsh_meets_recall_at_threshold_and_separates_unrelated_vectors(vectors):
    rng = np.random.default_rng(0)
    lsh = StableHashing().suited_to(vectors)
    base, orthogonal = np.linalg.qr(rng.normal(size=(3000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    assert (lsh.buckets(base) == lsh.buckets(5 * similar)).any(axis=1).mean() >= 0.995
    assert (lsh.buckets(base) == lsh.buckets(orthogonal)).any(axis=1).mean() <= 0.01


@pytest.mark.parametrize("tile_vectors", [16, 1024])
def test_embedding_degrees_and_clusters_match_brute_force(spark, tile_vectors):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    vectors = [centre + rng.normal(size=16) * rng.uniform(0, 0.5) for _ in range(120)]
    vectors += [
        *[centre] * 60,
        3 * centre,
        -centre,
        centre[:8],
        centre[:8],
        *rng.normal(size=(80, 16)),
    ]
    vectors += [
        np.array([math.cos(step / 4), math.sin(step / 4)]) for step in range(12)
    ]
    rows = [(vector.tolist(), int(rng.random() < 0.2)) for vector in vectors]
    invalid_vectors = (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    )
    rows += [(vector, 0) for vector in invalid_vectors * 2] + [
        (centre.tolist(), None)
    ] * 2
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(rows)), rows, strict=True)
    ]
    rows += rows[:5]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    result_df = find_similar_embeddings(df, StableHashing(tile_vectors=tile_vectors))
    assert_same_rows(result_df, brute_force.similar_embeddings(rows))


def test_handles_extreme_magnitudes_null_ids_and_conflicting_column_names(spark):
    rows = [
        (1, [1e300, 2e300], "a"),
        (2, [1e-300, 2e-300], "a"),
        (None, [1.0, 2.0], "a"),
    ]
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )
    result_df = find_similar_embeddings(
        df.selectExpr("*", "0 AS id", "0 AS vector", "0 AS digest", "0 AS kept")
    )
    assert_same_rows(
        result_df, [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]
    )


def test_does_not_broadcast_tables_that_scale_with_vector_count(
    spark, monkeypatch, capsys
):
    plans = []
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def capture_plan(df):
        # Adaptive query execution only finalizes the plan when the query runs.
        df.collect()
        plans.append(physical_plan(df, capsys))
        return materialize(df)

    for module in (components, embedding_dedup, neighbourhoods):
        monkeypatch.setattr(module, "materialize", capture_plan)
    df = spark.range(6).selectExpr(
        "id AS vec_id", "array(1, id / 100) AS embedding", "id % 2 AS label"
    )
    assert_same_rows(
        capture_plan(find_similar_embeddings(df)),
        [(i, 2, i % 2, i < 2) for i in range(6)],
    )
    assert not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
