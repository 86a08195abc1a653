"""Edge cases of the scalar rules on small hand-made rows.

Every name, e-mail address, phone number and postal code below is made up
for the test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions.contacts import email_valid, mask_cep, mask_phone, normalize_email, phone_valid
from vitrine.functions.parsing import parse_checkbox, parse_money, parse_stock
from vitrine.functions.pricing import discount_percent, installment_price, pix_price
from vitrine.functions.text import cut_text, slugify, unicode_trim


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("price,compare,expected", [
    ("105.00", "130.00", 19), ("171.00", "200.00", 15), ("75.00", "125.00", 40),
    ("10.00", "10.00", None), ("10.00", None, None), ("0.00", "10.00", 100), ("5.00", "0.00", None)])
def test_discount_percent(spark, price, compare, expected):
    df = spark.createDataFrame([(price, compare)], "p string, c string").select(
        F.col("p").cast("decimal(10,2)").alias("price"), F.col("c").cast("decimal(10,2)").alias("compare_price"))
    assert df.select(discount_percent()).first()[0] == expected


def test_discount_integer_division(spark):
    df = spark.createDataFrame([(Decimal("105.00"), Decimal("130.00"))], "price decimal(10,2), compare_price decimal(10,2)")
    assert df.select(discount_percent(integer_division=True)).first()[0] == 0


@pytest.mark.parametrize("price,inst,pix", [("29.99", None, "29.39"), ("30.00", "5.00", "29.40"),
                                            ("0.00", None, None), ("-1.00", None, None)])
def test_installment_and_pix(spark, price, inst, pix):
    df = spark.createDataFrame([(price,)], "p string").select(F.col("p").cast("decimal(10,2)").alias("price"))
    row = df.select(installment_price().alias("i"), pix_price().alias("x")).first()
    assert row["i"] == (Decimal(inst) if inst else None)
    assert row["x"] == (Decimal(pix) if pix else None)


def test_slug_rule(spark):
    assert one(spark, slugify(F.col("v")), "Coleção A - B!") == "colecao-a---b"
    assert one(spark, slugify(F.col("v"), collapse=True), "Coleção A - B!") == "colecao-a-b"
    assert one(spark, slugify(F.col("v")), "Pelúcias Pequenas") == "pelucias-pequenas"
    assert one(spark, slugify(F.col("v")), " a b ") == "-a-b-"


def test_cut_text_counts_code_points(spark):
    assert one(spark, cut_text(F.col("v"), 3), "ab😀") == "ab😀"
    assert one(spark, cut_text(F.col("v"), 3), "ab😀c") == "ab😀..."
    assert one(spark, cut_text(F.col("v"), 3), "") is None


def test_trim_removes_unicode_space(spark):
    assert one(spark, unicode_trim(F.col("v")), "  Ana\t\n") == "Ana"


@pytest.mark.parametrize("raw,masked", [("1133334444", "(11) 3333-4444"), ("11999998888", "(11) 99999-8888"),
                                        ("119999988887", "(11) 99999-8888"), ("12345", "12345")])
def test_phone_mask(spark, raw, masked):
    assert one(spark, mask_phone(F.col("v")), raw) == masked


@pytest.mark.parametrize("raw,masked", [("01310-100", "01310-100"), ("CEP 01.310.100", "01310-100"),
                                        ("12345", "12345-"), ("123", "123")])
def test_cep_mask(spark, raw, masked):
    assert one(spark, mask_cep(F.col("v")), raw) == masked


@pytest.mark.parametrize("phone,ok", [(None, True), ("", True), ("(11) 3333-4444", True),
                                      ("(11) 99999-8888", True), ("(11) 99999-8888\n", False),
                                      ("11 99999-8888", False)])
def test_phone_rule(spark, phone, ok):
    assert one(spark, phone_valid(F.col("v")), phone) is ok


@pytest.mark.parametrize("email,ok", [("ana@mail.example", True), ("a..b@mail.example", False),
                                      (".a@mail.example", False), ("a@b", False), ("a b@mail.com", False),
                                      ("a+tag@mail.co", True), ("a@@mail.com", False)])
def test_email_rule(spark, email, ok):
    assert one(spark, email_valid(F.col("v")), email) is ok


def test_email_normalization(spark):
    assert one(spark, normalize_email(F.col("v")), "A.Na+promo@GoogleMail.com") == "ana@gmail.com"
    assert one(spark, normalize_email(F.col("v")), "A.Na+promo@mail.com") == "a.na+promo@mail.com"


@pytest.mark.parametrize("raw,value", [("89,90", "89.00"), ("R$ 9", None), (" 12.345", "12.35"),
                                       ("1e3", "1000.00"), ("", None), ("-2.5x", "-2.50")])
def test_money_prefix(spark, raw, value):
    assert one(spark, parse_money(F.col("v")), raw) == (Decimal(value) if value else None)


@pytest.mark.parametrize("raw,value", [("3.9", 3), ("12abc", 12), ("abc", 0), (None, 0), ("1e3", 1)])
def test_stock_prefix(spark, raw, value):
    assert one(spark, parse_stock(F.col("v")), raw) == value


def test_checkbox(spark):
    assert one(spark, parse_checkbox(F.col("v")), "on") is True
    assert one(spark, parse_checkbox(F.col("v")), "true") is False
    assert one(spark, parse_checkbox(F.col("v")), None) is False
