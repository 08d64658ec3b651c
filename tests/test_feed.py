"""The landing-feed parser against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import re

import pytest

from casequeue.sources import feed
from casequeue.sources.payments import read_payment_feed

from row_checks import duck, rows_of
from fixture_rows import edge_lines

MISSING = {"", "NaN", "NA", "null"}
NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
NUMERIC = ["amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest", "isfraud", "isflaggedfraud"]


def brute_force(lines):
    """Row ids, quarantine reasons and typed values, computed line by line with the csv module."""
    headers, data = {}, []
    for file_name, line_no, line in sorted(lines, key=lambda r: (r[0], r[1])):
        if line_no == 1:
            headers[file_name] = [n.lstrip("\ufeff").strip().lower() for n in line.split(",")]
        elif line != "":
            data.append((file_name, line_no, line))
    loaded, rejected = [], []
    for rowid, (file_name, line_no, line) in enumerate(data, start=1):
        names = headers[file_name]
        fields = next(csv.reader([line], quotechar='"'))
        value = {n: (f if f not in MISSING else None) for n, f in zip(names, fields)}
        if len(fields) != len(names):
            rejected.append((file_name, line_no, line, "FIELD_COUNT"))
            continue
        step = value.get("step")
        if step is not None and not step.isdigit():
            rejected.append((file_name, line_no, line, "BAD_STEP"))
            continue
        if any(value.get(c) is not None and not NUMBER.match(value[c]) for c in NUMERIC):
            rejected.append((file_name, line_no, line, "BAD_NUMBER"))
            continue
        num = {c: (float(value[c]) if value.get(c) is not None else None) for c in NUMERIC}
        loaded.append((
            rowid, int(step) if step is not None else None, value.get("type"), num["amount"], value.get("nameorig"),
            num["oldbalanceorg"], num["newbalanceorig"], value.get("namedest"), num["oldbalancedest"],
            num["newbalancedest"], None if num["isfraud"] is None else int(num["isfraud"]),
            None if num["isflaggedfraud"] is None else int(num["isflaggedfraud"]), value.get("channel"),
        ))
    return loaded, rejected


@pytest.fixture(scope="module", params=["sf001", "odd"])
def feed_root(request):
    return request.getfixturevalue(request.param)


def _feed_rows(root):
    return duck(root).sql("SELECT file_name, line_no, line FROM payment_feed").fetchall()


def test_load_and_quarantine_match_plain_python(spark, feed_root):
    loaded, rejected = brute_force(_feed_rows(feed_root))
    lines = read_payment_feed(spark, feed_root).select("file_name", "line_no", "line")
    assert rows_of(feed.load_lines(lines).collect()) == rows_of(loaded)
    assert rows_of(feed.feed_quarantine(lines).collect()) == rows_of(rejected)
    assert {r[3] for r in rejected} <= {"FIELD_COUNT", "BAD_STEP", "BAD_NUMBER"}


def test_row_ids_do_not_depend_on_input_split(spark, sf001):
    lines = read_payment_feed(spark, sf001).select("file_name", "line_no", "line")
    a = feed.feed_row_ids(lines).collect()
    b = feed.feed_row_ids(lines.repartition(7).sortWithinPartitions("line")).collect()
    assert rows_of(a) == rows_of(b)
    ids = sorted(r.tx_rowid for r in a)
    assert ids == list(range(1, len(ids) + 1))


def test_quoted_commas_and_header_variants(spark):
    # A made-up delivery: byte-order mark, blanks and other case in the header, a quoted comma.
    text = '\ufeff Step ,TYPE,amount,nameOrig,channel\n5,TRANSFER,10.5,C1,"web, kiosk"\n6,PAYMENT,1,C2,"a ""b"""\n'
    rows = feed.load_lines(edge_lines(spark, text, "x.csv")).orderBy("tx_rowid").collect()
    assert [(r.step, r.type, r.channel) for r in rows] == [(5, "TRANSFER", "web, kiosk"), (6, "PAYMENT", 'a "b"')]
    names = [r.column_name for r in feed.header_normalization(edge_lines(spark, text, "x.csv")).orderBy("position").collect()]
    assert names == ["step", "type", "amount", "nameorig", "channel"]


def test_each_rejection_reason(spark):
    # Made-up dirty lines, one per rejection reason, plus a valid one.
    text = "step,amount,nameOrig\n1,2\n1.5,2,C\n-3,2,C\n0,12.3.4,C\n7,\"1,250.00\",C\n8,NA,C\n"
    reasons = {r.line_no: r.reason for r in feed.feed_quarantine(edge_lines(spark, text, "y.csv")).collect()}
    assert reasons == {2: "FIELD_COUNT", 3: "BAD_STEP", 4: "BAD_STEP", 5: "BAD_NUMBER", 6: "BAD_NUMBER"}
    assert [(r.tx_rowid, r.amount) for r in feed.load_lines(edge_lines(spark, text, "y.csv")).collect()] == [(6, None)]


def test_numbers_too_large_for_their_column_are_rejected(spark):
    # Made-up lines with a 20-digit hour and an oversized flag.
    text = "step,amount,isFraud\n12345678901234567890,2,0\n1,2,1e30\n1,2,1\n"
    lines = edge_lines(spark, text, "z.csv")
    assert {r.line_no: r.reason for r in feed.feed_quarantine(lines).collect()} == {2: "BAD_STEP", 3: "BAD_NUMBER"}
    assert [(r.tx_rowid, r.isfraud) for r in feed.load_lines(lines).collect()] == [(3, 1)]
