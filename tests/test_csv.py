"""Tests for CSV record parsing and file ingestion. The malformed records and random strings are synthetic."""

import gzip
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tallymart.plans.bronze import MALFORMED_RECORDS, load_bronze
from tallymart.schema.extracts import EXTRACTS, ORDER_REVIEWS
from tallymart.schema.table import AMOUNT, DOUBLE, INT, TEXT, TIMESTAMP, Table
from tallymart.sources.csv_files import find_extracts, read_records
from tallymart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of
from tests.marketplace import to_csv_record

MALFORMED = object()

EXPECTED_VALUES_BY_TYPE = {
    INT: {
        **{"7": 7, '"-7"': -7, "+007": 7, "2147483647": 2**31 - 1},
        **dict.fromkeys(["2147483648", "7.0", " 7", "seven", "1e1", "٧"], MALFORMED),
    },
    AMOUNT: {
        **{
            "4.005": Decimal("4.01"),
            "-4.005": Decimal("-4.01"),
            "4.0049": Decimal("4.00"),
            ".5": Decimal("0.50"),
        },
        **{"99999999.994": Decimal("99999999.99")},
        **dict.fromkeys(
            ["99999999.995", '"1,000"', "1e2", "1.2.3", "USD 1", "NaN"], MALFORMED
        ),
    },
    DOUBLE: {
        "-1.5": -1.5,
        "1.0E-5": 1e-5,
        **dict.fromkeys(["1.5d", "north", "0x1p3"], MALFORMED),
    },
    TIMESTAMP: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60"],
            MALFORMED,
        ),
        **dict.fromkeys(["2024-01-01", "2024-1-1 00:00:00"], MALFORMED),
        **dict.fromkeys(["2024-01-01 00:00:00Z", "2024-01-01 00:00:00.5"], MALFORMED),
    },
    TEXT: {
        **{" a\\ ": " a\\ ", '"a,""b""\r\n"': 'a,"b"\r\n', '""""': '"', '" "': " "},
        **dict.fromkeys(
            ['"open', 'in"side', '"a"b', ' "a"', "a\nb", "one,more"], MALFORMED
        ),
    },
}


def generate_random_strings(count, seed=5):
    rng = random.Random(seed)
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\\",
        "a",
        "\t",
        "#",
        "\0",
        "é",
        "😀",
        "\ufeff",
    ]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 8))) for _ in range(count)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_stay_intact_across_file_splits(spark, tmp_path, set_option, ending):
    records = [
        to_csv_record([i, text]) for i, text in enumerate(generate_random_strings(150))
    ]
    records += [
        to_csv_record(["many lines", "text\n" * 500]),
        *(f"{i},plain" for i in range(200)),
    ]
    (tmp_path / "a.csv").write_bytes(ending.join(["id,text", *records, ""]).encode())
    set_option("spark.sql.files.maxPartitionBytes", 400)
    _, records_df = read_records(spark, str(tmp_path))
    assert_same_rows(records_df, [("a.csv", record) for record in records])


@pytest.mark.parametrize("split_bytes", [300, 2**20])
def test_quote_handling_is_independent_of_splits_and_compression(
    spark, tmp_path, set_option, monkeypatch, split_bytes
):
    cases = [
        '5" disk,1',
        "plain,2",
        '"a",b"c',
        '"\n",3',
        '4,"\n\n""\n","x\ny"',
        ('5,"stray', "plain,6", '7,"a\nb"'),
    ]
    samples = [
        to_csv_record(["long", "text\n" * 300]),
        *random.Random(1).choices(cases, k=120),
        ('"unclosed', "8", "9"),
    ]
    records = [
        record
        for sample in samples
        for record in ([sample] if isinstance(sample, str) else sample)
    ]
    content = "\n".join(["header", *records]).encode()
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    set_option("spark.sql.files.maxPartitionBytes", split_bytes)
    monkeypatch.setattr("tallymart.sources.csv_files.BLOCK_LINES", 7)
    _, records_df = read_records(spark, str(tmp_path))
    assert_same_rows(
        records_df,
        [(name, record) for name in ("a.csv", "b.csv.gz") for record in records],
    )


def test_split_change_between_passes_raises_instead_of_losing_rows(
    spark, tmp_path, set_option
):
    (tmp_path / "a.csv").write_text("line\n" * 300)
    _, records_df = read_records(spark, str(tmp_path))
    set_option("spark.sql.files.maxPartitionBytes", 400)
    with pytest.raises(SparkRuntimeException, match="split differently"):
        records_df.collect()


def test_read_records_returns_file_names_and_skips_headers(spark, tmp_path):
    (tmp_path / "in parts").mkdir()
    (tmp_path / "in parts" / "part-0.csv").write_text("h\n1\n")
    (tmp_path / "in parts" / "part-1.csv").write_text("h\n2")
    (tmp_path / "a+b 100%.csv").write_text("h\n")
    (tmp_path / "unclosed.csv").write_text('h\n"3\n4\n')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"h\n5\n"))
    files_df, records_df = read_records(spark, str(tmp_path))
    assert_same_rows(
        files_df,
        [("in parts",), ("a+b 100%.csv",), ("unclosed.csv",), ("packed.csv.gz",)],
    )
    assert_same_rows(
        records_df,
        [
            ("in parts", "1"),
            ("in parts", "2"),
            ("unclosed.csv", '"3'),
            ("unclosed.csv", "4"),
            ("packed.csv.gz", "5"),
        ],
    )


def test_file_with_malformed_record_loads_no_rows(spark, tmp_path):
    (tmp_path / "order_payments").mkdir()
    (tmp_path / "order_payments" / "good.csv").write_text(
        "h\no1,1,wallet,1,5.00\no1,1,wallet,1,5.00\n"
    )
    (tmp_path / "order_payments" / "bad.csv").write_text(
        "h\no2,1,wallet,1,5.00\no3,one,wallet,1,5.00\n"
    )
    bad_quote_record = 'o4,1,5" card,1,5.00'
    (tmp_path / "order_payments" / "inch.csv").write_text(
        "\n".join(["h", bad_quote_record, *["o5,1,a,1,5"] * 300, bad_quote_record])
    )
    (tmp_path / "sellers.csv").write_text("h\n")
    warehouse = Warehouse.temporary(spark)
    for _ in range(2):
        report_df = load_bronze(warehouse, find_extracts(spark, str(tmp_path)))

    assert rows_of(report_df) == [
        ("order_payments", "bad.csv", 2, 1, "aborted", 0),
        ("order_payments", "good.csv", 2, 0, "loaded", 2),
        ("order_payments", "inch.csv", 302, 2, "aborted", 0),
        ("sellers", "sellers.csv", 0, 0, "loaded", 0),
    ]
    assert warehouse.layer("bronze").keys() == EXTRACTS.keys()
    assert (
        rows_of(warehouse.table("bronze.order_payments"))
        == [("o1", 1, "wallet", 1, Decimal(5), "good.csv")] * 2
    )
    assert rows_of(warehouse.table(MALFORMED_RECORDS)) == [
        ("order_payments", "bad.csv", "o3,one,wallet,1,5.00"),
        *[("order_payments", "inch.csv", bad_quote_record)] * 2,
    ]
