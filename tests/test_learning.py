import pytest
from pyspark.ml.feature import VectorAssembler

from rollgap.operators.learning import cross_validate, with_folds, with_probability
from tests.tables import collect_sorted


def test_fold_assignment_is_independent_of_other_rows(spark):
    subset_rows, all_rows = (
        collect_sorted(with_folds(spark.range(n), ["id"])) for n in (20, 200)
    )
    assert subset_rows == all_rows[:20]


@pytest.mark.parametrize(("label", "expected"), [("id < 2", 2 / 10), ("false", 1 / 11)])
def test_placeholder_row_is_added_only_for_missing_class(spark, label, expected):
    df = with_folds(
        spark.range(10).selectExpr("id", f"{label} AS same", "0D AS zero"), ["id"]
    )
    df = VectorAssembler(inputCols=["zero"], outputCol="features").transform(df)
    _, model = cross_validate(df, "same", penalty=0.1)
    assert with_probability(df, model).first().probability == pytest.approx(
        expected, abs=1e-4
    )
