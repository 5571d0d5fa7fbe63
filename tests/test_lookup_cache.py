"""Tests for the lookup cache. All addresses are synthetic."""

from rollgap.operators.lookups import directory_provider
from rollgap.sources.lookup_cache import LookupCache
from rollgap.sources.schemas import schema_ddl
from rollgap.sources.warehouse import Warehouse
from tests.tables import answer, make_df, get_executed_plan, collect_sorted


def test_cache_misses_are_materialized_before_calling_provider(spark, settings):
    directory = directory_provider(
        make_df(spark, schema_ddl("postal_directory"), [answer(1, "1 OAK ST")])
    )
    expected = [
        ("1 OAK ST 78701", "Residential"),
        ("1 Oak St 78701", "Residential"),
        ("2 A", "invalid"),
    ]

    def provider(requests):
        assert "Exchange" not in get_executed_plan(requests)
        return directory(requests)

    keys = make_df(
        spark, "oa_street_address string", [(key,) for key, _ in expected * 2]
    )
    added = LookupCache(Warehouse(spark, settings.out_dir), "validation_cache").refresh(
        keys, provider, "run"
    )
    assert collect_sorted(added, "oa_street_address", "residential") == expected
