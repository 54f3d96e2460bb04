"""Column functions on hand-written values, each checked against the value it must give."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from refundline import functions as fn
from refundline.operators.quality import MissingRequiredValue, assert_not_null


def one_col(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_apply_sign(spark):
    df = spark.createDataFrame([(1, 10), (0, 10), (1, 0)], "flag int, amount int")
    assert [r[0] for r in df.select(fn.apply_sign("flag", "amount")).collect()] == [-10, 10, 0]


def test_assert_not_null_names_first_null_column(spark):
    df = spark.createDataFrame([("a", None, None), ("b", 1, None)], "x string, y int, z int")
    with pytest.raises(ValueError, match="required column y"):
        assert_not_null(df, ["x", "y", "z"])
    assert issubclass(MissingRequiredValue, ValueError)
    assert_not_null(df, ["x"])


def test_parse_date(spark):
    got = one_col(spark, ["20220101", "20220230", "2022011", None, "1/2/2022"], "s string", fn.parse_date("s"))
    assert got == [dt.date(2022, 1, 1), None, None, None, None]
    assert one_col(spark, ["1/2/2022", "13/1/2022"], "s string", fn.parse_date("s", "M/d/yyyy")) == [dt.date(2022, 1, 2), None]


def test_implied_decimal(spark):
    values = ["0000060000", "12.34567", "1500", "", "   ", "12a", "0000000001"]
    got = one_col(spark, values, "s string", fn.implied_decimal("s", 10, 3))
    assert got == [Decimal("60.000"), Decimal("12.345"), Decimal("1500.000"), Decimal("0.000"), Decimal("0.000"),
                   None, Decimal("0.001")]


def test_zero_pad_never_shortens(spark):
    assert one_col(spark, ["123", "00123456789", "123456789012"], "s string", fn.zero_pad("s", 11)) == [
        "00000000123", "00123456789", "123456789012"]


def test_format_quantity_and_thousandths(spark):
    assert one_col(spark, ["0000090000", "1500", "x"], "s string", fn.format_quantity("s")) == ["0000090.000", "0000001.500", None]
    assert one_col(spark, ["0000090000"], "s string", fn.thousandths("s")) == [Decimal("90.000")]


def test_claim_number_styles(spark):
    df = spark.createDataFrame([("0", dt.date(2025, 2, 18), 1)], "src string, d date, id bigint")
    row = df.select(fn.claim_number("src", "d", "id").alias("p"), fn.claim_number("src", "d", "id", "dashed").alias("d"),
                    fn.claim_number("src", "d", "id", "long_year").alias("l")).first()
    assert (row.p, row.d, row.l) == ("002504900000001", "00-25049-00-000-001", "00202504900000001")


def test_provider_ids_from_main_or_alternate(spark):
    rows = [("01", "1234567890", "07", "0012345"), ("7", "0054321", "1", "9876543210"), ("99", "x", None, None)]
    df = spark.createDataFrame(rows, "q string, id string, aq string, aid string")
    got = df.select(fn.resolve_provider_id("q", "id", "aq", "aid", "npi"),
                    fn.resolve_provider_id("q", "id", "aq", "aid", "ncpdp")).collect()
    assert [tuple(r) for r in got] == [("1234567890", "0012345"), ("9876543210", "0054321"), (None, None)]


def test_claim_type_and_flags(spark):
    assert one_col(spark, [" ", "A", "D", "X", ""], "s string", fn.claim_type("s")) == ["O", "A", "D", None, "O"]
    assert one_col(spark, ["Y", "N", "y", None], "s string", fn.indicator_flag("s")) == [True, False, None, None]


def test_map_code_and_open_end(spark):
    codes = {"Check": "CHK", "ELEC": "ACH", "EFT": "ACH"}
    assert one_col(spark, ["Check", "EFT", "check", None], "s string", fn.map_code("s", codes)) == ["CHK", "ACH", None, None]
    assert one_col(spark, ["RXZ"], "s string", fn.map_code("s", {"RXSWITCH": "0"}, "0")) == ["0"]
    assert one_col(spark, [None, dt.date(2024, 1, 1)], "d date", fn.open_ended_date("d")) == [dt.date(2262, 4, 11), dt.date(2024, 1, 1)]


def test_text_ids_compared_as_numbers(spark):
    assert one_col(spark, ["010", " 7 ", "A1", None], "s string", fn.text_as_number("s")) == [10, 7, None, None]


def test_character_screen_names_fields(spark):
    df = spark.createDataFrame([("ok 1.-", "b@d", None)], "a string, b string, c string")
    assert df.select(fn.bad_char_columns(["a", "b", "c"])).first()[0] == ["b"]


def test_json_bodies_keep_nulls(spark):
    df = spark.createDataFrame([(1, None)], "id int, dt string")
    assert df.select(fn.json_object("id", "dt")).first()[0] == '{"id":1,"dt":null}'
    assert df.select(fn.json_array_of(F.lit("301"))).first()[0] == '["301"]'


# Hold policy table: (hold_dt, release_dt) relative to the run date -> status per policy.
TODAY = dt.date(2024, 1, 15)
YESTERDAY, TOMORROW = TODAY - dt.timedelta(days=1), TODAY + dt.timedelta(days=1)
