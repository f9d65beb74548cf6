"""Values that lenient parsers would let through."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from officina.functions.amounts import parse_decimal_comma
from officina.functions.dates import parse_date
from officina.functions.ids import digits_fitting
from officina.plans import enrichment, spec
from officina.sources.jsonlines import parse_id_lines
from officina.sources.ntriples import parse_ntriples


def test_class_lines_take_only_whole_json_objects(spark):
    # Made-up lines, some of them deliberately corrupted.
    lines = {
        '{"cip": 1, "idclass": "2"}': (1, 2),
        '\t{"idclass": 4, "x": {"cip": 9}, "cip": -5} \t': (-5, 4),
        '{"cip": "-5", "idclass": 1.5}': (None, None),
        "{'cip': 1, 'idclass': 2}": None,
        '{"cip": NaN, "idclass": 2}': None,
        '{"cip": 1, "idclass": 2} junk}': None,
        '{"cip": 1, "idclass": 2}{"cip": 3}': None,
        '{"cip": 1, "idclass": 2},{"cip": 3}': None,
        '{"cip": 1, "idclass": 2}] junk': None,
        '{"cip": 1, "idclass": 2}],[{}': None,
        '{"cip": 1, "idclass": 2}} junk': None,
        '{"cip": 1, "idclass": 2},"w":{}': None,
        '{"cip": "-5", "x": {"cip": -5}, "idclass": 7.0}': (None, None),
        '{"cip": "007", "idclass": 99999999999999999999}': (7, None),
        '{"cip": 1, "idcl': None,
        "[1]": None,
        "": None,
    }
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in parse_id_lines(df, {"cip": "cip", "idclass": "idclass"}).collect()]
    assert got == [v for v in lines.values() if v]


def test_a_line_break_is_no_part_of_a_value(spark):
    df = spark.createDataFrame([("123\n", "12,5\n", "01/02/2020\n"), ("123", "12,5", "01/02/2020")], "n string, a string, d string")
    bad, good = df.select(digits_fitting("n"), parse_decimal_comma("a"), parse_date("d").isNotNull()).collect()
    assert tuple(bad)[:2] == (None, None) and not bad[2]
    assert tuple(good) == (123, Decimal("12.5"), True)


def test_long_amounts_are_kept(spark):
    for text in ("1234567890123456789012345,25", "-123456789012345678901234567890,25"):
        value = spark.range(1).select(parse_decimal_comma(F.lit(text))).first()[0]
        assert value == Decimal(text.replace(",", "."))


def test_statement_lines_end_with_their_dot(spark):
    lines = ["<s> <p> <o> .", " <s> <p> <o> .\t ", "<s> <p> <o> .\r", "<s> <p> <o> .\n", "<s> <p>\n <o> .", '<s> <p> "o"\r .']
    got = parse_ntriples(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [tuple(r)[:3] for r in got] == [("<s>", "<p>", "<o>")] * 2


def test_prices_with_many_digits_are_reconciled(spark, tmp_path):
    # Made-up lines: the same price of 25 digits in the dump and in the price list.
    price = "1234567890123456789012345"
    line = "\t".join(["1", "2", "x", "x", "x", "01/01/2020", "3400930000001", "oui", "", price, "", "0", ""])
    spark.createDataFrame([(f"<http://e/3400930000001> {spec.PRED_PRICE} \"{price}\" .",)], "line string").write.parquet(f"{tmp_path}/rdf_lines.parquet")
    rows = [("f", "2022-11", datetime(2022, 11, 1), 2, bytearray(line.encode()))]
    spark.createDataFrame(rows, "file string, release string, received_at timestamp, line_no int, line binary").write.parquet(f"{tmp_path}/presentation_lines.parquet")
    got = enrichment.price_reconciliation(spark, str(tmp_path)).collect()
    assert [(r.rdf_price, r.list_price, r.difference) for r in got] == [(float(price), float(price), 0.0)]
