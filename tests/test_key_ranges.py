from rollgap.sources.key_ranges import read_ranges, write_ranges
from tests.tables import get_parquet_codecs, collect_sorted


def test_ranges_round_trip_with_snappy_compression(spark, tmp_path):
    df = spark.range(100)
    path = str(tmp_path / "ranges")
    write_ranges(df, ["id"], 1, path)
    stored = read_ranges(spark, df.schema, path)
    assert get_parquet_codecs(stored) == {"SNAPPY"} and collect_sorted(
        stored, "id"
    ) == collect_sorted(df)
