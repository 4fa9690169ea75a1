from pyspark.sql.functions import col, lit, pmod, zeroifnull

from ridemill.functions.numbers import read_money, read_number
from ridemill.functions.text import clean_text
from ridemill.operators.inference import infer_types
from ridemill.operators.repair import INTEGER_TOLERANCE
from ridemill.operators.tallies import MONEY_PATTERN, count_value_types
from tests.helpers import get_physical_plan

# Synthetic test values, some deliberately malformed.
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "NA",
    "nan",
    "7",
    "+7",
    " 7.5 ",
    "1.",
    ".5",
    "-.5",
    "+.5e+1",
    "1e999",
    "-1e999",
    "1e-999",
    "-1e-20",
    "1e99999999999999999999",
    "9" * 400 + ".5",
    "0" * 400 + "1.5",
    "7d",
    "inf",
    "0x1p3",
    "$1,234.50",
    "€ 1.234,50",
    '"12"',
    "１２.５",
    "1-2.5",
    "1.2.3",
    "-,5",
    "ß",
    "\t3",
    ".",
]


def test_value_type_counts_match_conversion_parsers(spark):
    df = spark.createDataFrame(list(enumerate(EDGE_CASE_VALUES)), "id int, text string")
    cleaned = col("cleaned")
    number = read_number(col("text"))

    def has_fraction(value):
        return pmod(value, lit(1.0)) > INTEGER_TOLERANCE

    predicates = {
        "n_numbers": number.isNotNull(),
        "n_money": cleaned.rlike(rf"\A{MONEY_PATTERN}\z"),
        "plain_fractions": has_fraction(number),
        "point_fractions": has_fraction(read_money(cleaned, ".")),
        "comma_fractions": has_fraction(read_money(cleaned, ",")),
    }
    non_null_df = df.withColumn("cleaned", clean_text(col("text"))).filter(
        cleaned.isNotNull()
    )
    expected = non_null_df.select(
        "id", *(zeroifnull(p.cast("int")) for p in predicates.values())
    )
    actual = count_value_types(df, ["text"], ["id"]).select("id", *predicates)
    assert sorted(map(tuple, actual.collect())) == sorted(
        map(tuple, expected.collect())
    )


def infer_source_types(spark, **sources):
    rows = [
        (name, i, text)
        for name, texts in sources.items()
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows[::-1], "source string, no int, fee string"
    ).repartition(3)
    return infer_types(df.replace("nameless", None), ["fee"], ["no"], ["source"])


def test_inference_skips_window_sort_when_counts_determine_type(spark):
    types_df = infer_source_types(
        spark, a=["$5"] * 300 + ["free"] * 39, b=["$5"] * 60 + ["free"] * 300
    )
    assert "Window" not in get_physical_plan(types_df)
    assert {row.source: row.is_money for row in types_df.collect()} == {
        "a": True,
        "b": False,
    }


def test_mixed_column_type_is_inferred_from_leading_values(spark):
    types_df = infer_source_types(
        spark,
        nameless=["$5"] * 61 + ["free"] * 300,
        late=["free"] * 40 + ["$5"] * 300,
        short=["$5"] * 3 + ["free"] * 2,
        clear=["$5"] * 200,
    )
    expected = {None: True, "late": False, "short": False, "clear": True}
    assert {row.source: row.is_money for row in types_df.collect()} == expected
