import pytest
from pyspark.sql.functions import array, col, lit

from rollgap.functions import keys
from rollgap.operators.voters import plausible_age, with_precinct_key, with_voter_keys
from rollgap.sources.schemas import schema_ddl
from tests.tables import make_df, collect_sorted, make_voter


def apply_to_texts(spark, function, texts) -> dict:
    return dict(
        collect_sorted(
            make_df(spark, "text string", [(text,) for text in texts]).select(
                "text", function(col("text"))
            )
        )
    )


def test_rewrites_are_case_sensitive_and_ignore_word_boundaries(spark):
    expected = {
        "MC NEIL": "MCNEIL",
        "AMC DR": "AMCDR",
        "County Road 1": "County Road 1",
        "OLD HIGHWAY 7": "OLD HWY 7",
    }
    assert (
        apply_to_texts(
            spark,
            lambda text: keys.standardize(text, keys.DEFAULT_RULES.address_rewrites),
            expected,
        )
        == expected
    )


def test_double_spaces_are_replaced_in_a_single_pass(spark):
    expected = {"a  b": "a b", "a   b": "a  b", "a    b": "a  b"}
    assert (
        apply_to_texts(
            spark, lambda text: keys.standardize(text, (keys.DOUBLE_SPACE,)), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [("default", "1 HWY x "), ("script", "1 HIGHWAY  x "), ("folded", "1 HWY X ")],
)
def test_rule_sets_differ(spark, rules, expected):
    key = keys.address_key(
        lit("1"), lit("HIGHWAY    x"), lit(None), keys.get_rule_set(rules)
    )
    assert spark.range(1).select(key).first()[0] == expected


def test_rejects_unknown_rule_set():
    with pytest.raises(ValueError, match="unknown rule set"):
        keys.get_rule_set("other")


def test_precincts_are_zero_padded_but_never_truncated(spark):
    names = ["12", "12345", "", "-1", "+", "3A", "12-WEST", "é"]
    assert apply_to_texts(
        spark, lambda name: keys.precinct_key(lit("453"), name), names
    ) == {n: "453" + n.zfill(4) for n in names}


def test_keys_split_by_code_point_even_when_short(spark):
    texts = ["100 OAK ST 78701", "abc", "", "123456", "1 RÍO 𝟕8701"]
    result = apply_to_texts(
        spark, lambda key: array(keys.key_street(key), keys.key_zip(key)), texts
    )
    assert result == {text: [text[:-6], text[-5:]] for text in texts}


def test_plausible_age_accepts_only_adult_ages_in_ascii_digits(spark):
    expected = {
        "18": 18,
        "120": 120,
        "045": 45,
        "17": None,
        "999": None,
        "NA": None,
        " 40": None,
        "40\n": None,
        "٤٠": None,
    }
    assert apply_to_texts(spark, plausible_age, expected) == expected


def test_voter_keys_and_flags(spark):
    rows = [
        make_voter(1, "12a", "Mc Río", "Dr", vf_streetprefix="n", vf_apttype="Apt"),
        make_voter(2, "7", "Straße", None, vf_aptno="3", vf_countyname="LAKELAND"),
    ]
    voters = with_voter_keys(
        make_df(spark, schema_ddl("voter_records"), rows).fillna("")
    )
    keyed = with_precinct_key(
        voters, make_df(spark, schema_ddl("county_codes"), [("Lakeland", "7")])
    )
    columns = (
        "vf_street_address",
        "vf_street_address_no_prefix",
        "vf_street_address_no_type",
    )
    assert collect_sorted(keyed, *columns, "vf_multi_unit", "vf_cntyvtd") == [
        (
            "12A N MCRÍO DR 78701",
            "12A MC RÍO DR 78701",
            "12a Mc Río 78701",
            "y",
            "70001",
        ),
        ("7 STRASSE 78701", "7 STRASSE  78701", "7 Straße 78701", "n", None),
    ]
