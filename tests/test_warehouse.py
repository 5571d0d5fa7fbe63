import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from rollgap.functions.geometry import SHAPE_TYPE
from rollgap.operators.geometry import with_points
from rollgap.runtime import get_shared_dir
from rollgap.sources.geo_tables import GeoTable
from rollgap.sources.warehouse import Warehouse
from tests.tables import (
    get_parquet_codecs,
    costs,
    make_df,
    get_executed_plan,
    make_points_df,
    rectangle,
    collect_sorted,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_replace_can_overwrite_its_source_table(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    warehouse.replace("t", warehouse.read("t").filter("id > 0"))
    assert collect_sorted(Warehouse(spark, warehouse.folder.path).read("t")) == [
        (1,),
        (2,),
    ]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    def write_then_interrupt(path):
        spark.range(9).write.parquet(path)
        raise KeyboardInterrupt

    warehouse.replace("t", spark.range(1))
    with pytest.raises(KeyboardInterrupt):
        warehouse.publish("t", write_then_interrupt)
    with pytest.raises(Exception, match="broken"):
        warehouse.append(
            "t",
            spark.range(9).select(
                when(col("id") < 8, col("id"))
                .otherwise(raise_error("broken"))
                .alias("id")
            ),
        )
    warehouse.append("t", spark.range(5, 6))
    assert collect_sorted(warehouse.read("t")) == [(0,), (5,)]


def test_append_is_idempotent_per_tag(spark, warehouse):
    warehouse.append("t", spark.range(1), tag="a")
    warehouse.append("t", spark.range(1, 2), tag="b")
    assert collect_sorted(warehouse.append("t", spark.range(7, 8), tag="a")) == [(0,)]
    assert collect_sorted(warehouse.read("t")) == [(0,), (1,)]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("t", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append("t", spark.range(1).selectExpr("string(id) AS id"))


def test_read_missing_table_raises_unless_schema_is_provided(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")
    assert warehouse.read("t", spark.range(1).schema).isEmpty()


def test_compaction_preserves_upserts(spark, warehouse):
    for step in range(11):
        warehouse.upsert(
            "t",
            make_df(spark, "key int, step int", [(step % 4, step)]),
            ["key"],
            tag=f"step-{step}",
        )
    warehouse.upsert(
        "t", make_df(spark, "key int, step int", [(0, -1)]), ["key"], tag="step-0"
    )
    assert sum(version.is_full for version in warehouse.versions("t")) == 2
    assert collect_sorted(warehouse.read_merged("t", ["key"])) == [
        (0, 8),
        (1, 9),
        (2, 10),
        (3, 7),
    ]


def test_compacts_only_when_change_sets_exceed_base_table_size(
    spark, warehouse, monkeypatch
):
    for name in ("_OPEN_COST_BYTES", "_TOLERATED_BYTES"):
        monkeypatch.setattr(f"rollgap.sources.warehouse.{name}", 0)
    for n_rows in (50_000, *[10] * 10, 60_000):
        assert sum(version.is_full for version in warehouse.versions("t")) <= 1
        warehouse.upsert("t", spark.range(n_rows, numPartitions=1), ["id"])
    assert warehouse.latest("t").is_full and warehouse.read("t").count() == 60_000


def make_keyed_df(session, start, stop):
    return session.range(start, stop, numPartitions=2).selectExpr(
        "id", "sha2(string(id), 256) AS payload"
    )


def test_key_lookup_does_not_shuffle_stored_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(session, str(tmp_path))
    keys_df = session.range(5, 200_000, 50_000)
    for start, expected in ((0, [5]), (50_000, [5, 50_005])):
        warehouse.append("t", make_keyed_df(session, start, start + 50_000))
        result_df = warehouse.read_among("t", ["id"], keys_df)
        assert "hashpartitioning(id" not in get_executed_plan(
            result_df
        ) and "PartitionFilters: [key_range" in get_executed_plan(result_df)
        assert collect_sorted(result_df, "id") == [(key,) for key in expected]
    warehouse.replace("t", make_keyed_df(session, 100_000, 150_000))
    assert collect_sorted(warehouse.read_among("t", ["id"], keys_df), "id") == [
        (100_005,)
    ]
    assert (
        warehouse.read_among("t", ["id"], keys_df.limit(0)).isEmpty()
        and not session.catalog.listTables()
    )
    with pytest.raises(TypeError, match="bigint"):
        warehouse.read_among("t", ["id"], keys_df, ["int(id)"])


def test_lookup_bytes_read_stay_bounded_as_table_grows(spark, tmp_path):
    keys_df = spark.range(7, 10_000, 2500)
    bytes_read = []
    for name, n_rows in (("small", 150_000), ("large", 1_500_000)):
        Warehouse(spark, str(tmp_path)).replace(name, make_keyed_df(spark, 0, n_rows))
        Warehouse(spark, str(tmp_path)).lay_out(name, ["id"])
        with costs(spark) as metrics:
            assert (
                len(
                    Warehouse(spark, str(tmp_path))
                    .read_among(name, ["id"], keys_df)
                    .collect()
                )
                == 4
            )
        bytes_read.append(metrics.bytes_read)
    assert 0 < bytes_read[1] < 2 * bytes_read[0] and bytes_read[1] < 5 << 20


def test_lookup_skips_data_when_keys_outnumber_partitions(
    spark, warehouse, record_property
):
    warehouse.replace("t", make_keyed_df(spark, 0, 800_000))
    ((_, range_bits),), bytes_read = warehouse.lay_out("t", ["id"]), {}
    for n_keys in (4, 160, 2000):
        step = 800_000 // n_keys
        with costs(spark) as metrics:
            rows = collect_sorted(
                warehouse.read_among("t", ["id"], spark.range(0, 800_000, step))
            )
        assert [key for key, _ in rows] == list(range(0, 800_000, step))
        bytes_read[n_keys] = metrics.bytes_read
    record_property("bytes_read", bytes_read)
    assert (
        2**range_bits < 160
        and bytes_read[160] < bytes_read[2000] / 5
        and bytes_read[4] < bytes_read[2000] / 100
    )


def test_lookup_layout_merges_change_sets_into_few_segments(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("rollgap.sources.warehouse._TIER", 2)
    for step in range(12):
        warehouse.append("t", spark.range(step, step + 1, numPartitions=1))
    assert len(warehouse.lay_out("t", ["id"])) == 3
    assert collect_sorted(warehouse.read_among("t", ["id"], spark.range(0, 99, 5))) == [
        (0,),
        (5,),
        (10,),
    ]


def test_revisions_are_visible_by_any_key_and_survive_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("rollgap.sources.key_ranges.RANGE_BYTES", 300)
    rng = random.Random(0)
    schema = "id int, place string"
    rows = {(row_id, None) for row_id in range(9)}
    warehouse.replace("t", make_df(spark, schema, rows))
    for _ in range(9):
        ids = rng.sample(range(12), 3)
        before = {row for row in rows if row[0] in ids}
        after = {(row_id, rng.choice(["a", "A", None])) for row_id in ids[1:]}
        warehouse.revise(
            "t", make_df(spark, schema, before), make_df(spark, schema, after)
        )
        rows = rows - before | after
        result_df = warehouse.read_among("t", ["upper(place)"], spark.range(1), ["'A'"])
        assert collect_sorted(result_df) == sorted(row for row in rows if row[1])
        assert collect_sorted(warehouse.read("t")) == sorted(
            rows
        ) and warehouse.figures("t") == {"n_rows": len(rows)}

    assert sum(version.is_full for version in warehouse.versions("t")) == 2
    assert (
        warehouse.changes_since("t", 1).selectExpr("sum(_weight)").first()[0]
        == len(rows) - 9
    )
    warehouse.replace("t", make_df(spark, schema, []))
    assert warehouse.changes_since("t", 1) is None


def test_table_stats_are_collected_on_write_and_persisted(spark, warehouse):
    agg_exprs = {"n_odd": "count_if(id % 2 = 1)"}
    with costs(spark) as metrics:
        warehouse.replace("t", spark.range(7), figures=agg_exprs)
        assert Warehouse(spark, warehouse.folder.path).figures("t", agg_exprs) == {
            "n_rows": 7,
            "n_odd": 3,
        }
    assert metrics.n_jobs == 1
    warehouse.append("t", spark.range(2))
    assert warehouse.figures("t", agg_exprs) == {"n_rows": 9, "n_odd": 4}
    warehouse.replace(
        "t",
        spark.range(9).join(spark.range(9).filter("id * id < 0").distinct(), "id"),
        figures=agg_exprs,
    )
    assert warehouse.recorded(warehouse.latest("t")) == {"n_rows": 0, "n_odd": 0}


def test_point_table_search_pushes_down_bbox_filter(spark, warehouse):
    table = GeoTable(warehouse, "points", "point", 4326)
    table.append(
        with_points(make_points_df(spark, [(0, 0), (1, 1)]), "x", "y"), "first"
    )
    table.append(
        with_points(make_points_df(spark, [(2, 1), (2, 3)], first_id=2), "x", "y"),
        "second",
    )
    result_df = table.search(1, 1, 2, 2)
    assert collect_sorted(result_df, "id") == [(1,), (2,)]
    assert (
        "PushedFilters: [IsNotNull(max_x)"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_geo_table_rejects_mismatched_geometry_type_or_srid(spark, warehouse):
    points_df = make_points_df(spark, [(0, 0)])
    multipolygon_df = make_df(
        spark,
        f"geom {SHAPE_TYPE}, srid int",
        [([[rectangle(0, 0, 1, 1)], [rectangle(2, 2, 3, 3)]], 4326)],
    )
    table = GeoTable(warehouse, "points", "point", 4326)
    table.replace(with_points(points_df, "x", "y"))
    with pytest.raises(Exception, match="not in SRID 4326"):
        table.append(with_points(points_df, "x", "y", 3081), "metres")
    with pytest.raises(ValueError, match="a point table needs"):
        table.append(multipolygon_df, "shapes")
    with pytest.raises(ValueError, match="was declared as"):
        GeoTable(warehouse, "points", "point", 3081).append(
            with_points(points_df, "x", "y", 3081), "metres"
        )
    with pytest.raises(Exception, match="not one polygon"):
        GeoTable(warehouse, "polygons", "polygon", 4326).replace(multipolygon_df)
    assert table.read().count() == 1


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_tables_and_change_sets_use_zstd_compression(spark, warehouse):
    warehouse.replace("numbers", spark.range(100))
    warehouse.append("numbers", spark.range(100, 110))
    assert (
        get_parquet_codecs(warehouse.read("numbers")) == {"ZSTD"}
        and warehouse.read("numbers").count() == 110
    )
