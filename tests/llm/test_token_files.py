"""Round-trip and random-access tests for directly addressable codes and token files."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardiosift.llm.addressable import AddressableCodes
from cardiosift.llm.token_files import (
    Shard,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from cardiosift.operators import running
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_texts,
    tokenizer_path,
)


@pytest.mark.parametrize("count", [0, 1, 63, 64, 511, 512, 513, 200_000])
def test_codes_support_full_decode_and_random_access(count):
    rng = np.random.default_rng(count)
    values = rng.integers(1 << 18, size=count)
    codes = AddressableCodes.of_arrays(AddressableCodes.encode(values).to_arrays())
    positions = rng.permutation(count)
    assert np.array_equal(codes.decode(), values)
    assert np.array_equal(codes.at(positions), values[positions])


def test_full_shard_compresses_frequent_ids_regardless_of_magnitude():
    values = 49_000 - np.random.default_rng(0).zipf(1.3, 4 << 20) % 49_000
    assert 8 * sum(
        array.nbytes for array in AddressableCodes.encode(values).to_arrays().values()
    ) < 12 * len(values)


def test_round_trip_preserves_document_order_across_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 2)
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *generate_texts(30),
        LONG_TEXT,
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(-9, len(texts) - 12), 2**62, 2**62]
    docs = documents(spark, texts[::-1], doc_id=doc_ids[::-1]).repartition(3)
    output_dir = f"{tmp_path}/token files"
    edition = write_token_files(
        docs, output_dir, tokenizer_path(), end_id=2, tokens_per_shard=500
    )
    assert edition.read("shards").count() > 3
    # Simulate a truncated file left behind by a task that failed mid-write.
    orphan_file = Path(edition.path, "tokens", "000000-00000-lost.dac")
    orphan_file.write_bytes(b"cut short")

    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = [
        np.array([*tokenizer.encode(text or "").ids, 2], "<u4") for text in texts
    ]
    offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    expected = [
        (doc_id, start, len(ids), ids.tobytes())
        for doc_id, start, ids in zip(doc_ids, offsets, encoded)
    ]
    assert [
        tuple(row)
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ] == expected

    token_ids = np.concatenate(encoded).tolist()
    valid_positions = {
        *range(0, len(token_ids), 997),
        *offsets[:-1],
        len(token_ids) - 1,
    }
    positions_df = spark.createDataFrame(
        [(pos,) for pos in (*valid_positions, 0, -1, len(token_ids), None)],
        "position long",
    )
    assert_same_rows(
        lookup_tokens(positions_df, output_dir),
        [(pos, token_ids[pos]) for pos in valid_positions],
    )
    with pytest.raises(OSError, match="no token shard"):
        Shard.open(orphan_file.as_uri())
