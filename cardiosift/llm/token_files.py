"""Store a tokenized corpus as binary shards of directly addressable codes (DACs) for random access by token position.

    <output_path>/edition-00000001/tokens/*.dac    shard files; documents never span shards
    <output_path>/edition-00000001/shards/         Parquet index: `file`, `start` and `n_tokens` of each shard

A shard contains the 8 magic bytes `TOKDAC01`, the header length as a little-endian 64-bit integer, a JSON header, and
the arrays that the header lists by name, dtype and length. Each section is padded to a multiple of 8 bytes.

Each task attempt writes uniquely named files, and only those listed in the `shards` table, which Spark commits, belong
to the corpus. Executor loss and speculative execution therefore cannot corrupt it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from cardiosift.llm.addressable import AddressableCodes
from cardiosift.llm.pretokens import EncodingCache, TokenizerFile
from cardiosift.llm.ragged import Ragged
from cardiosift.llm.tasks import (
    ddl_to_arrow_schema,
    build_record_batch,
    share,
    slice_batch,
    sanitized_text,
)
from cardiosift.operators.running import RangeBounds, running_totals
from cardiosift.sources.folders import HadoopDirectory
from cardiosift.sources.scratch import materialize
from cardiosift.sources.store import Edition, SnapshotStore

MAGIC = b"TOKDAC01"
# Bin size for the range join: positions are matched to shards by an equi-join on bins of this many tokens.
TOKENS_PER_RANGE = 1 << 20


@dataclass(frozen=True)
class Shard:
    """A shard of tokenized documents. Document `i` spans `offsets[i]` to `offsets[i + 1]` (exclusive) in `codes`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    codes: AddressableCodes

    def write(self, uri: str) -> None:
        arrays = {
            "doc_ids": self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            "null_ids": self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            "offsets": self.offsets.astype("<i8"),
            **self.codes.to_arrays(),
        }
        header = json.dumps(
            [[name, values.dtype.str, len(values)] for name, values in arrays.items()]
        ).encode()
        fs, path = FileSystem.from_uri(uri)
        with fs.open_output_stream(path) as stream:
            stream.write(MAGIC + len(header).to_bytes(8, "little"))
            for section in (header, *(values.tobytes() for values in arrays.values())):
                stream.write(section + bytes(-len(section) % 8))

    @classmethod
    def open(cls, uri: str) -> Shard:
        """Memory-map a local shard or read a remote one into memory, without decoding its tokens."""
        fs, path = FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        ) as stream:
            content = stream.read_buffer()
        if content[:8].to_pybytes() != MAGIC:
            raise OSError(f"{uri} is no token shard.")
        offset = 16 + int.from_bytes(content[8:16].to_pybytes(), "little")
        arrays = {}
        for name, dtype, length in json.loads(content[16:offset].to_pybytes()):
            offset += -offset % 8
            arrays[name] = np.frombuffer(content, dtype, length, offset)
            offset += arrays[name].nbytes
        doc_ids = pa.array(arrays["doc_ids"], mask=arrays["null_ids"])
        return cls(doc_ids, arrays["offsets"], AddressableCodes.of_arrays(arrays))


def write_token_files(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = 4 << 20,
) -> Edition:
    """Encode each text with the `tokenizers` library, append `end_id`, and publish the token ids sorted by `doc_id`.

    Null and empty texts are stored as just `end_id`. Null document ids sort first, and rows sharing an id are all
    stored, ordered by text hash. A shard is flushed once it holds at least `tokens_per_shard` tokens.
    """
    spark = docs.sparkSession
    tokenizer = share(spark, TokenizerFile(tokenizer_path))
    cache = EncodingCache()
    snapshot = SnapshotStore(spark, output_path).draft()
    tokens_dir = HadoopDirectory(spark, f"{snapshot.path}/tokens")
    tokens_dir.create()
    tokens_uri = tokens_dir.uri

    def encode(texts: pa.Array) -> Ragged:
        ids = cache.encode(tokenizer.value.split(texts), tokenizer.value.encode)
        return Ragged(
            ids.offsets + np.arange(len(ids) + 1),
            np.insert(ids.values, ids.offsets[1:], end_id),
        )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for shard_number, shard in enumerate(
            _build_shards(batches, encode, tokens_per_shard)
        ):
            filename = f"{partition_id:06d}-{shard_number:05d}-{attempt_id}.dac"
            shard.write(f"{tokens_uri}/{filename}")
            entry = {
                "file": filename,
                "place": partition_id << 24 | shard_number,
                "n_tokens": shard.codes.count,
            }
            yield pa.RecordBatch.from_pylist([entry])

    # Sorting by the text hash as well lets range partitioning split rows that share an id.
    sorted_docs = docs.select(sanitized_text(), col("doc_id").cast("long")).orderBy(
        "doc_id", xxhash64("text")
    )
    manifest = materialize(
        sorted_docs.mapInArrow(write_shards, "file string, place long, n_tokens long")
    )
    with_offsets = running_totals(
        manifest, [], ["n_tokens"], RangeBounds.balanced(manifest, "place")
    )
    snapshot.write(
        "shards",
        with_offsets.selectExpr(
            "file", "n_tokens_through - n_tokens AS start", "n_tokens"
        ),
    )
    return snapshot.publish(end_id=end_id)


def read_token_files(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each stored document's `doc_id`, corpus offset (`start`), `n_tokens` and `ids` as little-endian uint32."""
    shards, tokens_uri = _read_shard_index(spark, corpus_path)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    arrow_schema = ddl_to_arrow_schema(schema)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.open(f"{tokens_uri}/{entry['file']}")
            buffers = [
                None,
                pa.py_buffer(4 * shard.offsets),
                pa.py_buffer(shard.codes.decode()),
            ]
            columns = {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(shard.doc_ids), buffers
                ),
            }
            yield build_record_batch(columns, arrow_schema)

    return shards.repartition(
        4 * spark.sparkContext.defaultParallelism, "start"
    ).mapInArrow(read_shards, schema)


def lookup_tokens(positions: DataFrame, corpus_path: str) -> DataFrame:
    """Return `position` and `token_id` for each distinct `position`, dropping null and out-of-range positions."""
    shards, tokens_uri = _read_shard_index(positions.sparkSession, corpus_path)

    def lookup_in_shard(group: pa.Table) -> pa.Table:
        codes = Shard.open(f"{tokens_uri}/{group['file'][0]}").codes
        token_ids = codes.at(group["position"].to_numpy() - group["start"].to_numpy())
        return pa.table(
            {"position": group["position"], "token_id": token_ids.astype(np.int64)}
        )

    first_bin, last_bin = (
        f"({position}) DIV {TOKENS_PER_RANGE}"
        for position in ("start", "start + n_tokens - 1")
    )
    shard_bins = shards.withColumn(
        "stretch", expr(f"explode(sequence({first_bin}, {last_bin}))")
    )
    distinct = positions.selectExpr("bigint(position) AS position").distinct()
    candidates = distinct.withColumn(
        "stretch", expr(f"position DIV {TOKENS_PER_RANGE}")
    ).join(shard_bins, "stretch")
    matched = candidates.where("position >= start AND position < start + n_tokens")
    return matched.groupBy("stretch", "file").applyInArrow(
        lookup_in_shard, "position long, token_id long"
    )


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], Ragged],
    shard_size: int,
) -> Iterator[Shard]:
    doc_ids, token_chunks = [], []

    def flush() -> Shard:
        token_ids = token_chunks[0].followed_by(*token_chunks[1:])
        shard_doc_ids = pa.concat_arrays(doc_ids)
        doc_ids.clear()
        token_chunks.clear()
        return Shard(
            shard_doc_ids, token_ids.offsets, AddressableCodes.encode(token_ids.values)
        )

    for batch in batches:
        for batch_slice in slice_batch(batch):
            doc_ids.append(batch_slice["doc_id"])
            token_chunks.append(encode(batch_slice["text"]))
            if sum(len(chunk.values) for chunk in token_chunks) >= shard_size:
                yield flush()
    if token_chunks:
        yield flush()


def _read_shard_index(spark: SparkSession, corpus_path: str) -> tuple[DataFrame, str]:
    snapshot = SnapshotStore(spark, corpus_path).require_latest()
    return (
        snapshot.read("shards"),
        HadoopDirectory(spark, f"{snapshot.path}/tokens").uri,
    )
