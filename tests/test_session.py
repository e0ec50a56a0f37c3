from playmart.session import LISTING_PARALLELISM_SETTING, get_shuffle_partitions


def test_file_listing_parallelism_matches_session_parallelism(spark):
    expected_parallelism = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    assert int(spark.conf.get(LISTING_PARALLELISM_SETTING)) == expected_parallelism
