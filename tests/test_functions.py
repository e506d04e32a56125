"""Test the scalar functions on edge cases that a plain cast mishandles."""

import random
from datetime import date
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

import pytest

from ledgerloom.functions import dates, numbers, securities
from ledgerloom.functions.documents import extract_xml_fields
from ledgerloom.functions.syntax import sql_literal
from ledgerloom.operators.binning import apply_bins
from ledgerloom.plans.chat.messages import CARD_PATHS, DICE_PATHS, FRIEND_REQUEST_PATHS
from tests.chat_rows import INVITATION_XML, XML_BODIES, dice
from tests.support import to_records


def assert_maps_to_expected(spark, build_expr, cases):
    results = spark.sql(
        f"SELECT {', '.join(build_expr(sql_literal(value)) for value in cases)}"
    ).first()
    assert dict(zip(cases, results)) == cases


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "100%_\n",
        "",
        0.1 + 0.2,
        -1e-300,
        7,
        date(2014, 9, 2),
        None,
    ]
    assert_maps_to_expected(spark, str, {value: value for value in values})


def test_parse_decimal(spark):
    accepted = {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0, "007": 7.0}
    rejected = [
        "",
        " ",
        ".",
        "-",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,204.5",
        "12.5%",
        "1\n",
        "１",
        None,
    ]
    assert_maps_to_expected(
        spark, numbers.parse_decimal, accepted | dict.fromkeys(rejected)
    )


def test_millions_to_units(spark):
    assert_maps_to_expected(
        spark, numbers.millions_to_units, {2.5: 2_500_000.0, 0.0: None, 1e305: None}
    )


def test_round_half_up_matches_spark_round_including_ties(spark):
    values_df = spark.range(-50_000, 50_000).selectExpr(
        "explode(array((id * 7919 * 10 + 5) / 1e10, id / 7777)) AS x"
    )
    assert values_df.filter(f"{numbers.round_half_up('x', 9)} != round(x, 9)").isEmpty()


def test_round_half_up_preserves_large_values(spark):
    assert_maps_to_expected(
        spark,
        lambda value: numbers.round_half_up(value, 9),
        {x: x for x in (5e6, -123456789.25, 1e300)},
    )


def extract_fields_with_dom(text, paths):
    def get_text_content(node):
        is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        return node.data if is_text else "".join(map(get_text_content, node.childNodes))

    def find_first_value(path):
        element_path, _, attribute = f"msg/{path}".partition("/@")
        nodes = [document]
        for name in element_path.split("/"):
            nodes = [
                child
                for node in nodes
                for child in node.childNodes
                if getattr(child, "tagName", None) == name
            ]
        attribute_values = (
            node.getAttribute(attribute)
            for node in nodes
            if node.hasAttribute(attribute)
        )
        return (
            next(attribute_values if attribute else map(get_text_content, nodes), None)
            or None
        )

    try:
        document = expatbuilder.parseString(text, namespaces=False)
    except ExpatError:
        return {"well_formed": False} | dict.fromkeys(paths)
    return {"well_formed": True} | {
        name: find_first_value(path) for name, path in paths.items()
    }


def test_extract_xml_fields_matches_dom_reference(spark):
    # Synthetic documents, most of them deliberately corrupted.
    rng = random.Random(12)
    valid_texts = [
        INVITATION_XML,
        dice("ann", 5),
        "<msg ticket='t&amp;lt;' encryptusername=\"e\"/>",
    ]
    insertions = [
        *"<>&'\"/= \t\n\r]\x01é",
        "",
        "]]>",
        "&#65;",
        "&lt;",
        "<!-- c -->",
        "<b/>",
        "<url>u</url>",
        " a='1'",
    ]
    texts = [*valid_texts, *filter(None, XML_BODIES)]
    for text in rng.choices(texts, k=6000):
        offset = rng.randrange(len(text))
        texts.append(
            text[:offset] + rng.choice(insertions) + text[offset + rng.randrange(3) :]
        )

    paths = CARD_PATHS | DICE_PATHS | FRIEND_REQUEST_PATHS
    documents_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).coalesce(2)
    rows = to_records(
        documents_df.withColumn("found", extract_xml_fields("text", "msg", paths))
    )
    assert [
        row
        for row in rows
        if row["found"] != extract_fields_with_dom(row["text"], paths)
    ] == []
    assert all(
        row["found"]["well_formed"] for row in rows if row["text"] in valid_texts
    )


def test_parse_iso_date(spark):
    rejected = [
        "2013-02-29",
        "2014-2-03",
        "2014-02-03 ",
        "2014-02-03\n",
        "2014-02-03T10",
        "20140203",
        "0000-01-01",
    ]
    assert_maps_to_expected(
        spark,
        dates.parse_iso_date,
        {"2012-02-29": date(2012, 2, 29)} | dict.fromkeys(rejected),
    )


def test_fiscal_quarter_end(spark):
    accepted = {
        "2014-03": date(2014, 3, 31),
        "2014-04": date(2014, 6, 30),
        "2014-12": date(2014, 12, 31),
    }
    assert_maps_to_expected(
        spark,
        dates.fiscal_quarter_end,
        accepted | dict.fromkeys(["2014-13", "2014-00", "2014-3", "TTM"]),
    )


def test_utc_day_before_and_after_unix_epoch(spark):
    cases = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399: date(1970, 1, 1),
        86_400: date(1970, 1, 2),
    }
    assert_maps_to_expected(
        spark, lambda seconds: dates.utc_day(f"timestamp_seconds({seconds})"), cases
    )


def test_vendor_symbols(spark):
    assert_maps_to_expected(
        spark, securities.vendor_symbol, {"004711.SZ": "SZSE:004711"}
    )


@pytest.mark.parametrize(
    ("rule", "bins"),
    [
        ((0, 1.5), [-1, 0, 1, 2, 2]),
        ((), [-1, 0, 0, 0, 0]),
        (("==0", ">=3", ">= 2"), [-1, 0, -1, 2, 1]),
    ],
)
def test_apply_bins_with_cut_points_and_conditions(spark, rule, bins):
    values_df = spark.sql("SELECT explode(array(NULL, 0, 1, 2, 3)) AS x")
    assert [row.x for row in apply_bins(values_df, {"x": rule}).collect()] == bins


@pytest.mark.parametrize("condition", ["2", ">= 2 OR true"])
def test_bin_condition_must_be_numeric_comparison(spark, condition):
    with pytest.raises(ValueError):
        apply_bins(spark.range(1), {"id": [condition]})
