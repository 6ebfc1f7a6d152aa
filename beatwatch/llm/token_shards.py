"""Binary shard storage for a tokenised corpus, with support for reads, counts and searches.

A directory contains ``shards/*.wm`` and the Parquet table ``manifest``. Only files in the manifest
are read, and Spark commits it after all shards are written. A retried task rewrites the same files,
each to a unique temporary path that is then renamed, so a lost executor leaves no partial shard.

A shard file is ``MAGIC`` followed by one checksummed Zstandard frame of little-endian values:

- four uint64 counts: tokens, bit planes, documents, and leading documents with a null id;
- an int64 id for each document, then an int64 token count for each document;
- the bit planes of the wavelet matrix, each padded to a block boundary.
"""

import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from beatwatch.llm.batches import (
    to_list_array,
    map_batches,
    sizes_to_offsets,
    pack_token_ids,
    cache_per_worker,
    slice_batches,
)
from beatwatch.llm.findings import materialize_with_join_hint
from beatwatch.llm.pieces import TEXT_SLICE_BYTES, PieceEncoder, read_tokenizer_json
from beatwatch.llm.wavelet import BitPlane, WaveletMatrix, plane_bytes
from beatwatch.sources import files

MAGIC = b"WAVELET1"
MANIFEST_SCHEMA = "file string, part bigint, start_in_part bigint, n_tokens bigint, n_documents bigint"

_HEADER_FORMAT = "<4Q"


@dataclass(frozen=True)
class Shard:
    """The token ids of consecutive documents, with the start offset of each document."""

    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialise the shard to its file format."""
        planes = [plane.packed for plane in self.matrix.planes]
        header = (
            self.matrix.size,
            len(planes),
            len(self.doc_ids),
            self.doc_ids.null_count,
        )
        doc_table = np.concatenate(
            [self.doc_ids.fill_null(0), np.diff(self.offsets)]
        ).astype("<i8")
        payload = b"".join(
            [struct.pack(_HEADER_FORMAT, *header), doc_table.tobytes(), *planes]
        )
        return MAGIC + zstandard.ZstdCompressor(write_checksum=True).compress(payload)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise a shard from its file contents."""
        if not data.startswith(MAGIC):
            raise ValueError("not a token shard")
        payload = zstandard.decompress(data[len(MAGIC) :])
        n_tokens, n_planes, n_documents, n_null_ids = struct.unpack_from(
            _HEADER_FORMAT, payload
        )
        body = memoryview(payload)[struct.calcsize(_HEADER_FORMAT) :]
        doc_table = np.frombuffer(body, "<i8", 2 * n_documents)
        doc_ids, lengths = doc_table.reshape(2, n_documents)
        packed = np.frombuffer(body[doc_table.nbytes :], np.uint8).reshape(
            n_planes, plane_bytes(n_tokens)
        )
        planes = [BitPlane(row.tobytes(), n_tokens) for row in packed]
        doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)
        return cls(doc_ids, sizes_to_offsets(lengths), WaveletMatrix(planes))


@dataclass(frozen=True)
class TokenShards:
    """Shards in ``folder``, which must be accessible to all executors (shared disk, HDFS, S3, GCS)."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        eos_id: int,
        tokenizer_file: str | None = None,
        shard_tokens: int = 2**22,
    ) -> None:
        """Tokenise each text in full, append ``eos_id`` and write shards by ascending ``doc_id``.

        A shard ends with the document that brings it to at least ``shard_tokens`` tokens. Null and
        empty texts are stored as just ``eos_id``. Every row is written: null ids sort first, and
        ties are broken by text hash. Other columns are ignored. The directory must be empty.
        """
        if eos_id < 0 or shard_tokens < 1:
            raise ValueError(
                "the end id must not be negative, and a shard needs room for an id"
            )
        if files.list_names(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} is not empty")
        get_encoder = cache_per_worker(
            self.spark, _build_library_encoder, read_tokenizer_json(tokenizer_file)
        )
        shard_dir = self._shard_folder()
        files.make_folder(self.spark, shard_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            start = 0
            encoded = (
                pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": get_encoder().encode(batch["text"]),
                    }
                )
                for batch in slice_batches(batches, "text", TEXT_SLICE_BYTES)
            )
            for index, rows in enumerate(_split_into_shards(encoded, shard_tokens)):
                shard = _build_shard(rows, eos_id)
                file_name = f"{partition_id:06d}-{index:05d}.wm"
                _write_file(f"{shard_dir}/{file_name}", shard.to_bytes())
                location = {
                    "file": [file_name],
                    "part": [partition_id],
                    "start_in_part": [start],
                }
                sizes = {"n_tokens": [shard.matrix.size], "n_documents": [len(rows)]}
                yield pa.record_batch(location | sizes)
                start += shard.matrix.size

        sort_keys = col("doc_id"), xxhash64("text")
        texts = documents.select(col("doc_id").cast("bigint"), "text")
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        map_batches(sorted_texts, write_partition, MANIFEST_SCHEMA).write.parquet(
            f"{self.folder}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return one row per shard, with its global token offset as ``start``."""
        shards = self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )
        # Aggregate first so the running sum processes one row per partition instead of per shard.
        partition_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        start_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
        partition_offsets = materialize_with_join_hint(
            partition_sizes.select("part", start_offset.alias("start"))
        )
        shards = shards.join(partition_offsets, "part")
        return shards.withColumn("start", col("start") + col("start_in_part"))

    def documents(self, packed: bool = False) -> DataFrame:
        """Read each stored document's ``doc_id``, ``start`` offset in the corpus and ``token_ids``.

        Token ids are an array or, if ``packed``, a binary column of little-endian uint32 values.
        """

        def read_documents(shard: Shard, start: int) -> dict:
            ids = to_list_array(shard.matrix.all_ids(), shard.offsets)
            ids = pack_token_ids(ids) if packed else ids
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.offsets[:-1],
                "token_ids": ids,
            }

        schema = f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
        return self._ask(self.manifest(), read_documents, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each corpus ``position`` in ``[start, end)``."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start, shard_start), min(end, shard_start + shard.matrix.size)
            )
            return {
                "position": positions,
                "token_id": shard.matrix.access(positions - shard_start),
            }

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return self._ask(
            self.manifest().filter(overlaps),
            read_range,
            "position bigint, token_id int",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token_id`` in the corpus."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: int) -> dict:
            token_counts = [shard.matrix.count(token_id) for token_id in distinct_ids]
            return {
                "token_id": np.int32(distinct_ids),
                "occurrences": np.int64(token_counts),
            }

        shard_counts = self._ask(
            self.manifest(), count_tokens, "token_id int, occurrences bigint"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Find each corpus ``position`` of a token, with its ``doc_id`` and document ``offset``."""

        def locate_token(shard: Shard, start: int) -> dict:
            positions = shard.matrix.locate(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            return {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        return self._ask(
            self.manifest(),
            locate_token,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _shard_folder(self) -> str:
        return files.qualify_path(self.spark, f"{self.folder}/shards")

    def _ask(
        self, shards: DataFrame, map_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        """Apply ``map_fn`` to each shard and its start offset, loading one shard at a time."""
        shard_dir = self._shard_folder()

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard.from_bytes(_read_file(f"{shard_dir}/{entry['file']}"))
                    yield pa.record_batch(map_fn(shard, entry["start"]))

        # Set the partition count explicitly, or Spark coalesces the small manifest into one task.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            shards.select("file", "start")
            .repartition(n_partitions, "file")
            .mapInArrow(map_partition, schema)
        )


def _build_library_encoder(definition: str) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        """Encode all pieces independently in one call, then split the ids by token byte length."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        ids = np.int32(tokenizer.encode_batch_fast([pieces], **options)[0].ids)
        byte_offsets = sizes_to_offsets([len(piece.encode()) for piece in pieces])
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(byte_lengths[ids]), byte_offsets)
        )

    return PieceEncoder(encode_pieces)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of documents per shard. Shard boundaries do not depend on input batching."""
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                len(batch),
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard(rows: pa.RecordBatch, eos_id: int) -> Shard:
    lengths = rows["ids"].value_lengths().to_numpy()
    ids = np.insert(rows["ids"].flatten().to_numpy(), np.cumsum(lengths), eos_id)
    return Shard(rows["doc_id"], sizes_to_offsets(lengths + 1), WaveletMatrix.of(ids))


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file(uri: str, content: bytes) -> None:
    file_system, path = _resolve_file_system(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def _read_file(uri: str) -> bytes:
    file_system, path = _resolve_file_system(uri)
    with file_system.open_input_file(path) as stream:
        return stream.read()
