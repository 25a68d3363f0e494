"""Read and write token ids as compact binary shards, in document order.

Directory layout::

    shards/*.s8b   frames, each containing complete documents encoded with Simple-8b
    index/         Parquet, one row per frame: shard, offset, n_bytes, n_ids and start
    tokens.json    format name and end-of-document token id; written last as a commit marker

A frame is little-endian: ``S8B1``, the CRC-32 of the body, the lengths of its eight arrays as
64-bit integers, then the arrays, each padded to an 8-byte boundary. See ``_ARRAY_DTYPES``.

Each task attempt writes a uniquely named shard, and only the attempt that Spark commits is indexed.
Readers use the index, so an executor failure cannot produce duplicate or partial documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, lengths_to_offsets, slice_batches
from tillhouse.llm.corpus import doc_id, materialise, normalised_text
from tillhouse.llm.encoders import library_encoder
from tillhouse.llm.simple8b import PackedIds
from tillhouse.operators.joins import repartition_for_fan_out
from tillhouse.operators.ordering import running_sum, with_ordered_scans
from tillhouse.operators.workers import Batches, map_batches
from tillhouse.sources.files import HadoopFileSystem, join_path, writer

_MAGIC = b"S8B1"
# The arrays in a frame and their dtypes: three of document metadata, then the PackedIds fields.
_ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "id_is_null": "?",
    "lengths": "<i8",
    "words": "<u8",
    "ranked": "<u4",
    "escaped": "<u4",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
}
_FRAME_TEXT_BYTES = 2 << 20
_INDEX_SCHEMA = "shard string, offset long, n_bytes long, n_ids long, start long"


class CorruptShardError(ValueError):
    """Raised when a shard fails its integrity check."""


def write_tokens(
    docs: DataFrame, tokenizer: Path | str, folder: str, end_id: int
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the ids by ascending ``doc_id``.

    ``folder`` must be new and accessible to all executors through PyArrow: a shared mount, HDFS,
    S3 or GCS. Null or empty text produces only ``end_id``. Null ids sort first, ties are broken by
    the CRC-32 of the text, and duplicate rows are preserved. Empty input produces a folder with no
    shards. Other columns are ignored.
    """
    fs = HadoopFileSystem(docs.sparkSession)
    marker_path = join_path(folder, "tokens.json")
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    sorted_docs = docs.select(doc_id(), normalised_text()).orderBy(
        "doc_id", F.crc32("text")
    )
    write = partial(
        _write_shard, Path(tokenizer).read_bytes(), end_id, _shard_folder(folder)
    )
    schema = "part int, shard string, offset long, n_bytes long, n_ids long"
    frames = materialise(map_batches(sorted_docs, write, schema))

    index = with_ordered_scans(
        frames, ["part", "offset"], start=running_sum("n_ids")
    ).drop("part")
    index = index.withColumn("start", F.col("start") - F.col("n_ids"))
    writer(index).parquet(join_path(folder, "index"))
    fs.publish_json(marker_path, {"format": _MAGIC.decode(), "end_id": end_id})


def read_tokens(spark: SparkSession, folder: str, raw: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and ``token_ids``.

    Token ids are returned as an array, or as little-endian 32-bit integer bytes if ``raw`` is set.
    Raises an error if the write was incomplete or a frame is truncated or corrupt.
    """
    if not HadoopFileSystem(spark).exists(join_path(folder, "tokens.json")):
        raise FileNotFoundError(f"{folder} holds no finished token shards")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(join_path(folder, "index"))
    return map_batches(
        repartition_for_fan_out(index, "start"),
        partial(_read_frames, _shard_folder(folder), raw),
        f"doc_id long, start long, token_ids {'binary' if raw else 'array<int>'}",
    )


def serialise_frame(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Serialise the concatenated token ids of a batch of documents into one frame."""
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    arrays = [doc_ids.fill_null(0).to_numpy(), is_null, lengths, *PackedIds.of(ids)]
    parts = [np.array([len(values) for values in arrays], "<i8").tobytes()]
    parts += [
        values.astype(dtype).tobytes()
        for values, dtype in zip(arrays, _ARRAY_DTYPES.values())
    ]
    body = b"".join(part + bytes(-len(part) % 8) for part in parts)
    return _frame_header(body) + body


def parse_frame(frame: bytes) -> tuple[pa.Array, PackedIds, np.ndarray]:
    """Parse a frame into document ids, packed token ids and per-document token counts."""
    if frame[:8] != _frame_header(frame[8:]):
        raise CorruptShardError("a frame of token ids is cut off or altered")
    arrays, offset = [], 8 + 8 * len(_ARRAY_DTYPES)
    for dtype, length in zip(
        _ARRAY_DTYPES.values(), np.frombuffer(frame, "<i8", len(_ARRAY_DTYPES), 8)
    ):
        arrays.append(np.frombuffer(frame, dtype, length, offset))
        offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
    doc_ids, is_null, lengths, *packed = arrays
    return pa.array(doc_ids, mask=is_null), PackedIds(*packed), lengths


def _frame_header(body: bytes) -> bytes:
    return _MAGIC + zlib.crc32(body).to_bytes(4, "little")


def _shard_folder(folder: str) -> str:
    folder = str(folder)
    return join_path(folder if ":/" in folder else os.path.abspath(folder), "shards")


def _write_shard(
    definition: bytes, end_id: int, folder: str, batches: Batches
) -> Iterator:
    partition_id = TaskContext.get().partitionId()
    shard_name = f"{partition_id:06d}-{uuid.uuid4().hex}.s8b"
    stream = None
    fs, path = FileSystem.from_uri(folder)
    with ExitStack() as stack:
        for batch in slice_batches(batches, size=_FRAME_TEXT_BYTES):
            if stream is None:
                fs.create_dir(path)
                stream = stack.enter_context(
                    fs.open_output_stream(join_path(path, shard_name))
                )
            ids, doc_offsets = library_encoder(definition).encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            frame, offset = (
                serialise_frame(batch["doc_id"], ids, np.diff(doc_offsets) + 1),
                stream.tell(),
            )
            stream.write(frame)
            yield [partition_id], [shard_name], [offset], [len(frame)], [len(ids)]


def _read_frames(folder: str, raw: bool, batches: Batches) -> Iterator:
    fs, path = FileSystem.from_uri(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(join_path(path, entry["shard"])) as shard:
            doc_ids, packed, lengths = parse_frame(
                shard.read_at(entry["n_bytes"], entry["offset"])
            )
        ids, doc_offsets = packed.ids(), lengths_to_offsets(lengths)
        if raw:
            doc_tokens = [
                part.tobytes()
                for part in np.split(ids.astype("<u4"), doc_offsets[1:-1])
            ]
        else:
            doc_tokens = to_list_array(ids, doc_offsets)
        yield doc_ids, entry["start"] + doc_offsets[:-1], doc_tokens
