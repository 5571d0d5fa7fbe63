"""Tests for address lookups and SQL queries on the synthetic small-town dataset."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, concat, lit

from rollgap.functions import keys
from rollgap.functions.projection import to_metres
from rollgap.functions.sql_functions import create_functions
from rollgap.plans import asking, homes
from rollgap.sources.warehouse import Warehouse
from tests.tables import (
    costs,
    make_df,
    get_executed_plan,
    collect_sorted,
    make_voter,
    write_inputs,
)
from tests.test_small_town import DIRECTORY, EXPECTED_OUTCOMES, VOTERS, make_house


@pytest.fixture
def town(tmp_path):
    addresses = [*(row for _, row in EXPECTED_OUTCOMES), make_house(1, row_id=20)]
    voters = [
        *VOTERS,
        make_voter(5, "1", "Maple"),
        make_voter(6, "1", "MAPLE", vf_voter_file_vanid="p1"),
    ]
    return write_inputs(
        tmp_path / "data",
        address_points=addresses,
        voter_records=voters,
        postal_directory=DIRECTORY,
    )


def test_sql_reads_stored_stages_in_new_session_and_reflects_updates(
    spark, town, settings
):
    streets = asking.query_stored_stages(spark.newSession(), town, settings)
    assert [row[1:5] for row in collect_sorted(streets)] == [
        ("MAPLE ST", 10, 3, 2),
        ("N MAPLE ST", 1, 0, 1),
    ]

    session = spark.newSession()
    statement = (
        "SELECT row_id FROM eligible_homes WHERE geom = to_metres(oa_lon, oa_lat)"
    )
    with costs(session) as cost:
        result = asking.query_stored_stages(session, town, settings, statement)
    assert cost.n_jobs == 0 and collect_sorted(result) == [(6,), (7,), (8,), (9,)]
    assert (
        session.sql(
            "FROM validation_cache SELECT street UNION ALL FROM geocode_cache SELECT street"
        ).count()
        == 11
    )
    assert (
        session.sql("SELECT size(geom[0][0]) FROM precinct_boundaries").first()[0] == 5
    )

    homes.eligible_homes(session, town, replace(settings, mask_metres=5.0))
    assert collect_sorted(session.sql(statement)) == [(3,), (6,), (7,), (8,), (9,)]
    Warehouse(spark, settings.out_dir).replace("eligible_homes", spark.range(2))
    assert (
        asking.query_stored_stages(
            session, town, settings, "FROM eligible_homes SELECT id"
        ).count()
        == 2
    )


@pytest.mark.parametrize("rules", keys.RULE_SETS.values())
def test_sql_functions_match_column_expressions(spark, rules):
    session = spark.newSession()
    create_functions(session, rules)
    rows = [
        ("12a", "Mc  Neil HIGHWAY", -97.75, 30.25),
        ("-1", "MC  COUNTY ROAD    ß", 179, 0),
        (None, "", 0, 90),
    ]
    input_df, (a, b) = make_df(
        session, "a string, b string, lon double, lat double", rows
    ), (col("a"), col("b"))
    expected = {
        "address_key(a, b, a)": keys.address_key(a, b, a, rules),
        "voter_key(a, NULL, b, b, a)": keys.voter_key(
            keys.join_with_spaces(a, lit(""), b, b, a), rules
        ),
        "address_rewrites(b)": keys.standardize(b, rules.address_rewrites),
        "voter_rewrites(b)": keys.standardize(b, rules.voter_rewrites),
        "precinct_key('7', a)": keys.precinct_key(lit("7"), a),
        "key_street(b) || key_zip(b)": concat(keys.key_street(b), keys.key_zip(b)),
        "to_metres(lon, lat)": to_metres(col("lon"), col("lat")),
    }
    result = input_df.selectExpr(*expected)
    assert result.collect() == input_df.select(
        *expected.values()
    ).collect() and "Python" not in get_executed_plan(result)
    assert session.sql("SELECT to_degrees(1216100.53, 900783.75)").first()[
        0
    ] == pytest.approx((-97.75, 30.25))
