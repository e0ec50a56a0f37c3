import pytest
from pyspark.sql import functions as F

from playmart.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    add_computed_columns,
    map_batches,
)

ROWS, ROW_BYTES = 400, 2**16


@pytest.fixture
def texts(spark):
    """Yield three batches of text in one partition, with the session's batch byte limit unset."""
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    text = F.rpad(F.col("id").cast("string"), ROW_BYTES, "x")
    yield spark.range(ROWS, numPartitions=1).select(text.alias("text"))
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def test_add_computed_columns_limits_batch_bytes(texts):
    def measure_batch(batch):
        return {"held": [batch.get_total_buffer_size()] * len(batch)}

    sizes_df = add_computed_columns(
        texts, [F.col("text")], measure_batch, "held bigint"
    )
    row_count, max_batch_bytes = sizes_df.agg(F.count("*"), F.max("held")).first()
    assert row_count == ROWS
    assert max_batch_bytes <= BATCH_BYTES + 2 * ROW_BYTES


def test_map_batches_respects_session_batch_byte_limit(spark, texts):
    def measure_batches(batches):
        return ({"rows": [len(batch)], "held": [batch.nbytes]} for batch in batches)

    spark.conf.set(BATCH_BYTES_CONFIG_KEY, 2**20)
    sizes_df = map_batches(texts, measure_batches, "rows bigint, held bigint")
    row_count, max_batch_bytes = sizes_df.agg(F.sum("rows"), F.max("held")).first()
    assert row_count == ROWS
    assert max_batch_bytes <= 2**20 + 2 * ROW_BYTES
