"""Test every job on the sample tables against its reference SQL, or a brute-force result if it has none."""

import inspect
import re

import pytest

from rollgap import Settings, cli
from rollgap.plans import models, sql
from rollgap.plans.all_stages import run_all_stages
from tests import expectations
from tests.plain_sql import ReferenceSql, assert_same_table
from tests.tables import make_df, get_executed_plan, read_report, collect_sorted


def needs_only_tables(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


JOBS = {
    name: job for name, job in cli.discover_jobs().items() if needs_only_tables(job)
}
CROSS_JOIN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin")


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def plain(data_dir):
    return ReferenceSql(data_dir)


@pytest.fixture(scope="module")
def finished_run(spark, data_dir, tmp_path_factory):
    """Run all stages once and return settings that let jobs reuse the stored outputs."""
    settings = Settings(out_dir=str(tmp_path_factory.mktemp("run")), resume=True)
    run_all_stages(spark, data_dir, settings)
    return settings


def assert_job_result(name, result, reference_sql):
    assert not CROSS_JOIN_PATTERN.search(get_executed_plan(result))
    actual = result.toArrow()
    assert actual.num_rows
    if name in sql.load_statements():
        assert_same_table(actual, reference_sql.table(name))
    else:
        getattr(expectations, name)(actual.to_pandas(), reference_sql)


@pytest.fixture(scope="module")
def odd_tables(test_data):
    """Return the path and reference SQL for the dataset with nulls and duplicate rows and keys, or sf0.001 if absent."""
    dataset_dir = str(
        test_data / ("odd" if (test_data / "odd").exists() else "sf0.001")
    )
    return dataset_dir, ReferenceSql(dataset_dir)


def test_saved_models_score_new_rows(spark, test_data, data_dir, settings):
    models.learn_match_model(spark, data_dir, settings)
    metrics = read_report(settings, models.MATCH_MODEL)
    assert metrics["model_auc"] > metrics["baseline_auc"]
    pairs = [
        (0, "12 MAPLEWOOD DR 78701", "12 Maplewood Drive 78701"),
        (1, "12 ELM ST 78701", "12 BIRCHFIELD CT 78701"),
        (2, "", ""),
    ]
    scored = models.score_new_pairs(
        make_df(spark, "id int, voter_key string, address_key string", pairs),
        settings.out_dir,
    )
    match_prob, mismatch_prob, blank_prob = (
        probability for _, probability in collect_sorted(scored, "id", "probability")
    )
    assert match_prob > 0.8 and mismatch_prob < 0.2 and 0 <= blank_prob <= 1

    models.predict_residential(spark, str(test_data / "sf0.001"), settings)
    rows = [
        (0, "12", "ELM LN", ""),
        (1, "12", "TRADE BLVD", "STE 200"),
        (2, None, None, None),
    ]
    addresses = make_df(
        spark, "id int, oa_number string, oa_street string, oa_unit string", rows
    )
    home_prob, office_prob, blank_prob = (
        p
        for _, p in collect_sorted(
            models.score_new_addresses(addresses, settings.out_dir), "id", "probability"
        )
    )
    assert home_prob > 0.8 > office_prob and 0 <= blank_prob <= 1
