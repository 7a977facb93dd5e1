"""Tests for CSV parsing and star schema loading: expected values, idempotency and restarts."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, transform

from tests import brute_force
from tests.support import make_raw_line, collect_sorted_rows, make_table_df
from tillwise.functions.fields import split_csv, unquote
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.star import denormalize_star
from tillwise.plans import sales
from tillwise.runtime import create_small_df
from tillwise.sources.star_loader import append_delivery, prepare_delivery, read_star
from tillwise.sources.warehouse import Warehouse

# Synthetic test data; the last four lines are deliberately invalid.
EXPORT_CSV = """\
Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A1,Red mug,2,2011-01-05 09:00:00,2.5,1.0,UK
1001,B2,Blue plate,1,2011-01-05 09:00:00,4,1.0,UK
1002,A1,RED MUG v2,3,2011-03-10 10:00:00,2.5,1.0,France
1002,A1,RED MUG v2,3,2011-03-10 10:00:00,2.5,1.0,France
C1003,A1,Red mug,-1,2011-03-11 11:00:00,2.5,1.0,UK
1004,B2,Blue plate,5,2011-04-01 12:00:00,4,2.0,Spain
1004,POST,Postage,1,2011-04-01 12:00:00,18,2.0,Spain
1005,C3,Free card,4,2011-04-02 13:00:00,0,3.0,UK
1008,A1,Red mug,1,2011-04-30 23:59:00,2.5,4.0,UK
1006,A1,Red mug,9,2011-04-03 14:00:00,2.5,,UK
1007,B2,NA,2,2011-04-04 15:00:00,4,2.0,Spain
1009,B2,Blue plate,two,2011-04-04 15:00:00,4,2.0,Spain
1010,B2,"Blue pl
"""


@pytest.fixture
def csv_folder(tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "sales.csv").write_text(EXPORT_CSV)
    return str(export_dir)


def test_split_csv_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a",\\', repeat=length)
    ]
    fields = transform(split_csv(col("line")), unquote)
    parsed_rows = (
        create_small_df(spark, zip(lines), "line string").select(fields).collect()
    )
    assert [row[0] for row in parsed_rows] == [
        brute_force.split_csv(line) for line in lines
    ]


PARSING_CASES = [
    ("quantity", " -2.75 ", -2),
    ("quantity", "2147483647.9", 2147483647),
    ("quantity", "2147483648", None),
    ("quantity", "+1", None),
    ("quantity", "1e3", None),
    ("quantity", "1\n", None),
    ("customer_id", "9007199254740993.0", 9007199254740993),
    ("price", "0.0005", Decimal("0.001")),
    ("price", "0.0004" + "9" * 50, Decimal("0.000")),
    ("price", "999999999999999.9995", None),
    ("invoicedate", "2012-03-11 02:30:00", datetime(2012, 3, 11, 2, 30)),
    ("invoicedate", "2011-02-29 00:00:00", None),
    ("invoicedate", "2011-02-28 23:59:60", None),
    ("country", "Na", "Na"),
    ("country", " ", " "),
    ("country", "NA", None),
]


def test_fields_are_parsed_strictly(spark):
    rows = [
        make_raw_line(i, **{column: raw_value})
        for i, (column, raw_value, _) in enumerate(PARSING_CASES)
    ]
    clean_rows = clean_lines(make_table_df(spark, "raw_lines", rows)).collect()
    parsed = {row.src_order: row[PARSING_CASES[row.src_order][0]] for row in clean_rows}
    assert parsed == {
        i: case[2] for i, case in enumerate(PARSING_CASES) if case[2] is not None
    }


def test_interrupted_load_commits_only_dimensions_and_retry_adds_no_duplicates(
    spark, warehouse
):
    lines = [
        make_raw_line(5),
        make_raw_line(9, stockcode="B2", country="Spain"),
        make_raw_line(12, price="free"),
    ]
    append_delivery(warehouse, make_table_df(spark, "raw_lines", lines[:1]), "shop")
    prepare_delivery(warehouse, make_table_df(spark, "raw_lines", lines[1:]), "shop")
    assert [df.count() for df in read_star(warehouse).values()] == [1, 1, 1, 2]

    restarted = Warehouse(spark, warehouse.root)
    append_delivery(restarted, make_table_df(spark, "raw_lines", lines), "shop")
    append_delivery(restarted, make_table_df(spark, "raw_lines", lines[:1]), "outlet")
    loaded_df = denormalize_star(read_star(restarted)).select("id", "stockcode", "pais")
    assert collect_sorted_rows(loaded_df) == [
        (1, "A1", "UK"),
        (2, "B2", "UK"),
        (3, "A1", "UK"),
    ]
    assert collect_sorted_rows(
        restarted.read("rejected_lines").select("price", "unreadable_fields")
    ) == [("free", "price")]


@pytest.mark.parametrize(
    "deliveries",
    [
        pytest.param([[4, 5, 6], [1, 2, 3]], id="reversed"),
        pytest.param([[1, 3, 5], [2, 4, 6]], id="interleaved"),
        pytest.param(
            [[3, 4, 6], [1, 2, 3, 4, 5], [3, 4, 6]], id="overlapping and repeated"
        ),
    ],
)
def test_out_of_order_deliveries_load_each_line_exactly_once(
    spark, warehouse, deliveries
):
    for src_orders in deliveries:
        lines = [
            make_raw_line(n, invoice=str(n), price="free" if n == 3 else "1")
            for n in src_orders
        ]
        append_delivery(warehouse, make_table_df(spark, "raw_lines", lines), "shop")
    ids, invoices = zip(
        *collect_sorted_rows(warehouse.read("fact_ventas").select("id", "invoice"))
    )
    assert (ids, sorted(invoices)) == ((1, 2, 3, 4, 5), list("12456"))
    assert collect_sorted_rows(
        warehouse.read("rejected_lines").select("src_order")
    ) == [(3,)]


def write_export(path, timestamps, column_order=("Quantity", "Price")):
    """Write a synthetic CSV export with one sale (quantity 2, price 7) per timestamp."""
    numeric_fields = ",".join(
        {"Quantity": "2", "Price": "7"}[name] for name in column_order
    )
    header = f"Invoice,StockCode,Description,{','.join(column_order)},InvoiceDate,Customer ID,Country\n"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        header + "".join(f"1,A1,Mug,{numeric_fields},{ts},1,UK\n" for ts in timestamps)
    )
