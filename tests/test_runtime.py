from rollgap.runtime import materialize, materialize_with_count
from tests.tables import get_parquet_codecs, collect_sorted


def test_materialized_tables_use_zstd_compression(spark):
    df = spark.range(100)
    for materialized_df in (materialize(df), materialize_with_count(df)[0]):
        assert get_parquet_codecs(materialized_df) == {"ZSTD"} and collect_sorted(
            materialized_df
        ) == collect_sorted(df)
