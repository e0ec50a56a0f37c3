"""Write and read a corpus as a single ordered stream of token ids, sharded across files.

The output folder contains ``.planes`` files (see ``bit_planes``) and a Parquet ``manifest`` with
one row per file. Spark commits the manifest after the last file, and readers ignore unlisted files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.arrays import to_binary_array, to_list_array
from playmart.llm.bit_planes import BlockLayout, PlaneReader, PlaneWriter
from playmart.llm.encoder import Encoder, load_tokenizer, read_definition
from playmart.llm.task_files import create_file, task_file_name
from playmart.llm.tasks import map_batches, slice_batches, slice_by_size, sanitize_text
from playmart.session import get_shuffle_partitions
from playmart.sources.files import HadoopFileSystem
from playmart.sources.task_files import open_file

_MANIFEST_SCHEMA = "file string, documents bigint, tokens bigint, bytes bigint"
_TOKENS_PER_BATCH = 2**21


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id: str = "doc_id",
    text: str = "text",
    plane_bits: int = 8,
    block_tokens: int = 2**18,
    file_tokens: int = 2**27,
) -> DataFrame:
    """Tokenize ``documents`` into the new or empty ``folder``, and return its manifest.

    Documents are written in ascending order of integer id, each terminated by ``end_id``. Null or
    empty text produces only ``end_id``. Rows with duplicate ids are all written, ordered by a hash
    of their text. Rows with a null id are dropped. Other columns are not read.

    Args:
        plane_bits: 8 for byte planes, 1 for bit planes.
        block_tokens: number of token ids per chunk, the smallest unit a read decompresses.
        file_tokens: token count at which a task rolls over to a new file.
    """
    spark = documents.sparkSession
    definition = read_definition(spark, tokenizer_path)
    max_token_id = max(end_id, *load_tokenizer(definition).get_vocab().values())
    layout = BlockLayout(block_tokens, (max_token_id.bit_length() + 7) // 8, plane_bits)
    encoder = spark.sparkContext.broadcast(Encoder(definition))
    fs = HadoopFileSystem(spark, folder)
    fs.make_empty_folder(folder)
    folder_uri = fs.arrow_uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return _write_files(
            _encode_batches(batches, encoder, end_id), folder_uri, layout, file_tokens
        )

    texts_df = documents.select(
        F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")
    )
    sort_keys = ["id", F.xxhash64("text")]
    # Sort before tokenizing: range partitioning samples its input, so upstream steps run twice.
    sorted_df = (
        texts_df.filter("id IS NOT NULL")
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("id", sanitize_text("text").alias("text"))
    )
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's name, document, token and byte counts, and global ``start`` offset."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("file"))
    return manifest_df.withColumn("start", cumulative_tokens - F.col("tokens"))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each stored document's doc_id, start (global token offset), n_tokens and token_ids.

    Token ids include the end id. They are returned as an array or, if ``packed``, as binary
    little-endian uint32 values. A truncated file or corrupt chunk fails the job.
    """
    folder_uri = HadoopFileSystem(spark, folder).arrow_uri(folder)
    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark)
    )
    token_ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {token_ids_type}"
    return map_batches(manifest_df, partial(_read_files, folder_uri, packed), schema)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int
) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        ids, offsets = encoder.value.encode(batch["text"])
        yield batch["id"].to_numpy(), np.diff(offsets) + 1, np.insert(
            ids, offsets[1:], end_id
        )


def _write_files(
    encoded_batches: Iterator[tuple],
    folder_uri: str,
    layout: BlockLayout,
    file_tokens: int,
) -> Iterator[dict]:
    for file_index, first_batch in enumerate(encoded_batches):
        name = task_file_name(file_index, ".planes")
        with create_file(folder_uri, name) as output:
            writer = PlaneWriter(output, layout)
            for batch in chain([first_batch], encoded_batches):
                writer.add(*batch)
                if writer.tokens >= file_tokens:
                    break
            writer.finish()
            entry = {"documents": [writer.documents], "tokens": [writer.tokens]}
            entry |= {"file": [name], "bytes": [output.tell()]}
        yield entry


def _read_files(
    folder_uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder_uri}/{entry['file']}") as source:
            reader = PlaneReader(source)
            for doc_slice in slice_by_size(np.diff(reader.bounds), _TOKENS_PER_BATCH):
                offsets = reader.bounds[doc_slice.start : doc_slice.stop + 1]
                ids, local_offsets = (
                    reader.read(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                yield {
                    "doc_id": reader.document_ids[doc_slice],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": (
                        to_binary_array(ids, 4 * local_offsets)
                        if packed
                        else to_list_array(ids, local_offsets)
                    ),
                }
