"""CSV export parsing against a brute-force reference parser written for the test."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starmart import schemas
from starmart.sources import csv_feed
from tests.conftest import tables


def reference_parse(body: str):
    """Character-by-character CSV parse: list of records, each a list of (text, quoted)."""
    if body.startswith("﻿"):
        body = body[1:]
    records, fields, cur, quoted, in_q, i = [], [], [], False, False, 0
    started = False
    while i < len(body):
        ch = body[i]
        if in_q:
            if ch == '"':
                if i + 1 < len(body) and body[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    in_q = False
            else:
                cur.append(ch)
        elif ch == '"':
            in_q, quoted, started = True, True, True
        elif ch == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted, started = [], False, True
        elif ch == "\n" or (ch == "\r" and i + 1 < len(body) and body[i + 1] == "\n"):
            if ch == "\r":
                i += 1
            fields.append(("".join(cur), quoted))
            records.append(fields)
            fields, cur, quoted, started = [], [], False, False
        else:
            cur.append(ch)
            started = True
        i += 1
    if started or cur or fields:
        fields.append(("".join(cur), quoted))
        records.append(fields)
    return records[1:]


def typed(fields):
    out = []
    for (text, quoted), (name, t) in zip(fields, schemas.RAW_COLUMNS):
        value = None if (text == "" and not quoted) else text
        if value is not None and t.typeName() == "integer":
            value = int(value)
        elif value is not None and t.typeName() == "decimal":
            value = Decimal(value).quantize(Decimal(1).scaleb(-t.scale))
        out.append(value)
    return out


def header():
    return ",".join(schemas.RAW_NAMES)


def record(**values):
    cells = []
    for n in schemas.RAW_NAMES:
        cells.append(values.get(n, ""))
    return ",".join(cells)


def test_real_export_files_match_reference(spark):
    tdir = tables("sf0.01")
    files = spark.read.parquet(f"{tdir}/feed_files.parquet")
    got = {(r["file_name"], r["record_number"]): list(r)[2:] for r in csv_feed.csv_ingest(files).collect()}
    expected = {}
    for f in pq.read_table(f"{tdir}/feed_files.parquet").to_pylist():
        for i, fields in enumerate(reference_parse(f["body"]), start=1):
            expected[(f["file_name"], i)] = typed(fields)
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], k


@pytest.fixture()
def crafted(spark):
    # Made-up export files for the test: quoting edge cases and broken records.
    good = "\r\n".join(
        [
            "﻿" + header(),
            record(id="1", customer_first_name='" Ann, ""A"""', customer_postal_code="01234",
                   product_description='"two\nlines, \\ backslash"', customer_last_name='""',
                   sale_total_price="12.50", product_rating="4.5"),
            record(id="2", sale_quantity="-1", product_price="+3", sale_total_price="0.5"),
            record(id="3", customer_first_name="\u0001", customer_last_name='"\u0001\u0001"', product_price=".50", sale_total_price="-5."),
        ]
    ) + "\r\n"
    bad_amount = "\n".join([header(), record(id="1"), record(id="2", sale_total_price="12.5O")])
    bad_width = "\n".join([header(), record(id="1"), record(id="2") + ",extra"])
    quoted_empty_number = "\n".join([header(), record(id='""')])
    too_many_digits = "\n".join([header(), record(id="1", product_rating="123.4")])
    rows = [
        ("good.csv", good),
        ("good.csv", good),
        ("bad_amount.csv", bad_amount),
        ("bad_width.csv", bad_width),
        ("quoted_empty.csv", quoted_empty_number),
        ("digits.csv", too_many_digits),
        ("lone_point.csv", "\n".join([header(), record(id="1", sale_total_price="-.")])),
        ("newline.csv", "\n".join([header(), record(id='"12\n"')])),
        ("twice.csv", "\n".join([header(), record(id="1")])),
        ("twice.csv", "\n".join([header(), record(id="2")])),
    ]
    return spark.createDataFrame(rows, "file_name string, body string")


def test_crafted_files_status(crafted):
    parsed = csv_feed.parse_files(crafted)
    status = {r.file_name: (r.records, r.bad_records, r.status) for r in csv_feed.file_validation(parsed).collect()}
    assert status["good.csv"] == (3, 0, "loaded")
    assert status["lone_point.csv"] == (1, 1, "rejected")
    assert status["bad_amount.csv"] == (2, 1, "rejected")
    assert status["bad_width.csv"] == (2, 1, "rejected")
    assert status["quoted_empty.csv"] == (1, 1, "rejected")
    assert status["digits.csv"] == (1, 1, "rejected")
    assert status["newline.csv"] == (1, 1, "rejected")
    assert status["twice.csv"] == (2, 0, "rejected")


def test_crafted_values(crafted):
    rows = csv_feed.csv_ingest(crafted).orderBy("record_number").collect()
    assert {r.file_name for r in rows} == {"good.csv"}
    first, second, third = rows
    assert first.customer_first_name == ' Ann, "A"'
    assert first.customer_last_name == ""
    assert first.customer_email is None
    assert first.customer_postal_code == "01234"
    assert first.product_description == "two\nlines, \\ backslash"
    assert first.sale_total_price == Decimal("12.50")
    assert first.product_rating == Decimal("4.5")
    assert second.sale_quantity == -1
    assert second.product_price == Decimal("3.00")
    assert (third.customer_first_name, third.customer_last_name) == ("\u0001", "\u0001\u0001")
    assert (third.product_price, third.sale_total_price) == (Decimal("0.50"), Decimal("-5.00"))
    good_body = crafted.where("file_name = 'good.csv'").first().body
    assert [typed(f) for f in reference_parse(good_body)] == [list(r)[2:] for r in rows]


def test_quarantine_holds_rejected_files(spark, crafted, scratch_dir):
    parsed = csv_feed.parse_files(crafted)
    target = f"{scratch_dir}/quarantine"
    csv_feed.write_quarantine(parsed, target)
    stored = {r.file_name: r.reason for r in spark.read.parquet(target).collect()}
    assert set(stored) == {"bad_amount.csv", "bad_width.csv", "quoted_empty.csv", "digits.csv", "lone_point.csv", "newline.csv", "twice.csv"}
    assert stored["twice.csv"] == "name delivered with different bodies"


def test_folder_of_files_loads_like_the_same_bodies(spark, crafted, tmp_path):
    for i, r in enumerate(crafted.where("file_name != 'twice.csv'").distinct().collect()):
        (tmp_path / f"export ({i}) {r.file_name}").write_bytes(r.body.encode())
    loaded = csv_feed.csv_folder_load(spark, str(tmp_path)).drop("file_name").orderBy("record_number").collect()
    assert loaded == csv_feed.csv_ingest(crafted).drop("file_name").orderBy("record_number").collect()
