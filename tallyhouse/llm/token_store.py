"""Binary storage for tokenized corpora, with random access to individual documents.

A store is a directory containing:

- ``shards/*.bin``: one zstandard frame per document, holding its token ids as little-endian unsigned integers. Reading
  the shards in file name order yields the documents in ascending id order.
- ``dictionary.zstd``: the compression dictionary shared by all frames. It is trained on serialized token ids, so even
  short documents compress well on their own.
- ``index``: a Parquet table with each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, and the
  ``shard``, ``offset`` and ``length`` of its frame.
- ``manifest.json``: the token id dtype and the SHA-256 hashes of the dictionary and tokenizer. It is written last, so
  its presence marks the store as complete.

Each task attempt writes its shard under a unique name, and only the attempt that Spark commits is added to the index.
Losing an executor can therefore leave an orphaned file, but cannot corrupt the store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from hashlib import sha256
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length, spark_partition_id

from tallyhouse.llm import ragged
from tallyhouse.llm.corpus import bounded_sample, select_with_key
from tallyhouse.llm.token_ids import token_encoder
from tallyhouse.llm.word_codes import CHUNK_BYTES, read_model
from tallyhouse.llm.workers import map_batches, ship_library
from tallyhouse.session import materialize
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.records import from_records

INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint, length bigint"

_TOKEN_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class CompressionConfig:
    """Settings for the zstandard compression level and dictionary size.

    The dictionary is trained on up to ``sample_documents`` documents of at most ``sample_bytes`` bytes each, since
    short documents benefit from it most. The sample affects only the compression ratio.
    """

    level: int = 3
    dictionary_bytes: int = 2**17
    sample_documents: int = 2000
    sample_bytes: int = 2**12


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a token store."""

    id_type: str
    end_id: int
    dictionary_sha256: str
    tokenizer_sha256: str
    n_tokens: int


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
) -> Manifest:
    """Tokenize each ``text`` in full, append ``end_id``, and write a store to ``folder``, which must not exist.

    Null text is treated as empty and produces only the end id. All rows are written, including duplicates. Rows with
    a null ``doc_id`` sort last, and ties are broken by a hash of the text. Other columns are not read, and empty input
    produces an empty store. The folder must be accessible to both Spark and PyArrow from every executor.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    tokenizer = read_model(spark, tokenizer_path)
    id_type = (
        "<u2" if max(token_encoder(tokenizer).greatest_id, end_id) < 2**16 else "<u4"
    )
    serializer = _Serializer(tokenizer, end_id, id_type)
    dictionary = _train_dictionary(docs, serializer, compression)
    fs.create(f"{folder}/dictionary.zstd", dictionary)

    entries = materialize(
        _write_shards(
            docs, _shard_folder(spark, folder), serializer, dictionary, compression
        ),
        "ids",
    )
    sizes = dict(sorted(entries.groupBy("shard").sum("n_tokens").collect()))
    # One row per shard, so at most one per shuffle partition.
    offsets = [
        {"shard": name, "first": offset}
        for name, offset in zip(sizes, accumulate(sizes.values(), initial=0))
    ]
    index = entries.join(
        broadcast(from_records(spark, "shard string, first bigint", offsets)), "shard"
    )
    index.withColumn("start", col("start") + col("first")).select(
        entries.columns
    ).write.parquet(f"{folder}/index")

    hashes = sha256(dictionary).hexdigest(), sha256(tokenizer).hexdigest()
    manifest = Manifest(id_type, end_id, *hashes, sum(sizes.values()))
    fs.publish(
        f"{folder}/manifest.json", json.dumps(asdict(manifest), indent=2).encode()
    )
    return manifest


def read_tokens(
    spark: SparkSession,
    folder: str,
    where: Column | str | None = None,
    *,
    as_bytes: bool = False,
) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of the documents in a store.

    ``where`` is a predicate on the index, such as ``doc_id = 7``; only the frames of matching documents are read. Ids
    are returned as an array or, with ``as_bytes``, as one binary value of little-endian unsigned 32-bit integers.
    Reading fails if the dictionary hash does not match the manifest or if a frame fails its checksum.
    """
    fs = HadoopFileSystem(spark, folder)
    manifest = Manifest(**json.loads(fs.read(f"{folder}/manifest.json")))
    dictionary = fs.read(f"{folder}/dictionary.zstd")
    if sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its documents were compressed with"
        )
    shards_uri = _shard_folder(spark, folder)

    def read_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for chunk in ragged.chunk_slices(
            batch["n_tokens"].to_numpy(), _TOKEN_BATCH_SIZE
        ):
            documents = [
                decompressor.decompress(frame)
                for frame in _read_frames(batch[chunk], shards_uri)
            ]
            raw_ids = np.frombuffer(b"".join(documents), manifest.id_type)
            counts = (
                np.array([len(document) for document in documents]) // raw_ids.itemsize
            )
            ids = raw_ids.astype("<i4")
            offsets = ragged.sizes_to_offsets(counts)
            column = (
                ragged.to_bytes(ids, 4 * offsets).cast(pa.binary())
                if as_bytes
                else ragged.to_lists(ids, offsets)
            )
            rows = (
                batch[chunk]
                .select(["doc_id", "start"])
                .append_column("n_tokens", pa.array(counts))
            )
            yield rows.append_column("ids", column)

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    filtered = index if where is None else index.filter(where)
    # The index is much smaller than the data it references, so partitioning by its size would give too few tasks.
    partitioned = filtered.repartitionByRange(
        len(index.inputFiles()) or 1, "start"
    ).sortWithinPartitions("start")
    id_type = "binary" if as_bytes else "array<int>"
    return map_batches(
        partitioned,
        read_batch,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {id_type}",
    )


@dataclass(frozen=True)
class _Serializer:
    tokenizer: bytes
    end_id: int
    id_type: str

    def documents(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids in the storage dtype, with the end id appended."""
        ids, offsets = ragged.from_lists(token_encoder(self.tokenizer).encode(texts))
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        doc_offsets = (offsets + np.arange(len(offsets))).tolist()
        return [
            terminated_ids[start:end]
            for start, end in zip(doc_offsets, doc_offsets[1:])
        ]


def _train_dictionary(
    docs: DataFrame, serializer: _Serializer, compression: CompressionConfig
) -> bytes:
    short_docs = docs.select("doc_id", "text").filter(
        octet_length("text") <= compression.sample_bytes
    )
    texts = (
        bounded_sample(short_docs, compression.sample_documents)
        .toArrow()["text"]
        .combine_chunks()
    )
    samples = [document.tobytes() for document in serializer.documents(texts)]
    try:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, samples, level=compression.level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to using the samples as a raw content dictionary.
        return b"".join(samples)[: compression.dictionary_bytes]


def _write_shards(
    docs: DataFrame,
    shards_uri: str,
    serializer: _Serializer,
    dictionary: bytes,
    compression: CompressionConfig,
) -> DataFrame:
    """Write one shard per document id range and return the index entries, with ``start`` relative to the shard."""
    broadcast_serializer = docs.sparkSession.sparkContext.broadcast(serializer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in ragged.text_chunk_slices(batch["text"], CHUNK_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression.level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        shard_name = f"{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.bin"
        fs, path = FileSystem.from_uri(shards_uri)
        fs.create_dir(path)
        token_offset = 0
        with fs.open_output_stream(f"{path}/{shard_name}", compression=None) as shard:
            for chunk in chain([first_chunk], chunks):
                documents = broadcast_serializer.value.documents(chunk["text"])
                frames = [compressor.compress(document) for document in documents]
                counts, lengths = np.array(list(map(len, documents))), np.array(
                    list(map(len, frames))
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": token_offset + ragged.sizes_to_offsets(counts)[:-1],
                        "n_tokens": counts,
                        "shard": pa.repeat(shard_name, len(chunk)),
                        "offset": shard.tell() + ragged.sizes_to_offsets(lengths)[:-1],
                        "length": lengths,
                    }
                )
                shard.write(b"".join(frames))
                token_offset += counts.sum()

    df = select_with_key(
        docs, col("doc_id").cast("bigint"), "text", spark_partition_id().alias("origin")
    )
    ship_library(docs.sparkSession)
    # The last sort key lets the range partitioner split a large group of duplicate rows.
    return (
        df.orderBy("doc", "version", "origin")
        .select("doc_id", "text")
        .mapInArrow(write_partition, INDEX_SCHEMA)
    )


def _read_frames(entries: pa.RecordBatch, shards_uri: str) -> Iterator[bytes]:
    """Yield the compressed frame for each index entry. Contiguous frames are fetched in a single read."""
    fs, path = FileSystem.from_uri(shards_uri)
    offsets = entries["offset"].to_pylist()
    lengths = entries["length"].to_pylist()
    # Within a run of contiguous frames, the offset minus the total length of the preceding frames is constant.
    deltas = [
        offset - preceding
        for offset, preceding in zip(offsets, accumulate(lengths, initial=0))
    ]
    runs = groupby(
        zip(entries["shard"].to_pylist(), deltas, offsets, lengths),
        key=lambda entry: entry[:2],
    )
    for (shard_name, _), run in runs:
        _, _, starts, sizes = zip(*run)
        with fs.open_input_file(f"{path}/{shard_name}") as shard:
            reader = pa.BufferReader(shard.read_at(sum(sizes), starts[0]))
        yield from map(reader.read, sizes)


def _shard_folder(spark: SparkSession, folder: str) -> str:
    """Return the shard directory URI for PyArrow, which uses ``s3`` instead of Hadoop's ``s3a`` scheme."""
    uri = HadoopFileSystem(spark, folder).uri(f"{folder}/shards")
    return uri.replace("s3a://", "s3://", 1)
