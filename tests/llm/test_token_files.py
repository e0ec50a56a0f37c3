import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from playmart.llm import corpus, queries
from playmart.llm.bit_planes import BlockLayout, PlaneReader, PlaneWriter
from playmart.llm.encoder import tokenizer_file
from playmart.llm.task_files import create_file
from playmart.llm.token_files import read_token_files, write_token_files
from tests.helpers import settings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted_by,
    prose,
)
from tests.llm.oracles import reference_token_ids

VOCABULARY = corpus.WORD_VOCABULARY


def serialize_tokens(ids, layout):
    output = pa.BufferOutputStream()
    writer = PlaneWriter(output, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.add(np.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return output.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(("id_bytes", "tokens"), [(1, 0), (2, 100), (3, 101), (4, 999)])
def test_range_reads_return_written_ids(plane_bits, id_bytes, tokens):
    rng = np.random.default_rng(tokens)
    ids = rng.integers(256**id_bytes, size=tokens)
    reader = PlaneReader(
        pa.BufferReader(serialize_tokens(ids, BlockLayout(50, id_bytes, plane_bits)))
    )
    assert reader.document_ids.tolist() == [0, 1, 2] and reader.bounds[-1] == tokens
    for start, stop in [(0, tokens), *np.sort(rng.integers(tokens + 1, size=(30, 2)))]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_constant_planes_compress_to_negligible_size(plane_bits):
    ids = np.random.default_rng(0).integers(256, size=100_000)
    assert len(serialize_tokens(ids, BlockLayout(2**16, 4, plane_bits))) < 1.02 * len(
        ids
    )


def test_rejects_corrupt_files_and_out_of_range_ids():
    data = serialize_tokens(np.arange(300), BlockLayout(256, 2, 8))
    # Deliberately corrupted copies.
    with pytest.raises(ValueError, match="not a whole token file"):
        PlaneReader(pa.BufferReader(data[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(data[:100] + b"\0" + data[101:])).read(0, 1)
    with pytest.raises(ValueError, match="does not fit"):
        serialize_tokens(np.arange(300), BlockLayout(256, 1, 8))


def test_documents_round_trip_as_single_stream_across_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose(0, 100_000)]
    rows = [(25 - n, text) for n, text in enumerate(texts)] + [(2**40, "twice")] * 2
    docs_df = make_df(spark, [*rows, (None, "no id")], "doc_id bigint, text string")
    docs_df = docs_df.withColumns({"id": F.lit("x"), "start": F.lit(None).cast("int")})
    output_dir = str(tmp_path / "token files")
    tokenizer_path = tokenizer_file(VOCABULARY)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    with settings(spark, small_batch_conf | {"spark.sql.shuffle.partitions": "3"}):
        options = {"plane_bits": 1, "block_tokens": 1000, "file_tokens": 700}
        manifest_df = write_token_files(
            docs_df, output_dir, tokenizer_path, 70_000, **options
        )
    assert manifest_df.count() > 6

    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = reference_token_ids(VOCABULARY, text) + [70_000]
        expected.append(
            dict(doc_id=doc_id, start=start, n_tokens=len(ids), token_ids=ids)
        )
        start += len(ids)
    assert collect_sorted_by(read_token_files(spark, output_dir), "start") == expected
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_path, 1)


def test_empty_input_writes_empty_stream(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(VOCABULARY), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_create_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(KeyboardInterrupt), create_file(
        tmp_path.as_uri(), "ids"
    ) as output:
        output.write(b"half")
        raise KeyboardInterrupt
    assert not (tmp_path / "ids").exists()
    for _ in range(2):
        with create_file(tmp_path.as_uri(), "ids") as output:
            output.write(b"whole")
    assert (tmp_path / "ids").read_bytes() == b"whole"


def test_sample_offsets_and_checksums_match_reference(spark, sample_dir):
    expected, start = [], 0
    for row in collect_sorted_by(corpus.read_table(spark, sample_dir, "documents")):
        ids = np.array(reference_token_ids(VOCABULARY, row["text"]) + [1], "<u4")
        expected.append([row["doc_id"], start, len(ids), zlib.crc32(ids)])
        start += len(ids)
    actual = collect_sorted_by(queries.token_file_round_trip(spark, sample_dir))
    assert [list(row.values()) for row in actual] == expected
