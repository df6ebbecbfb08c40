"""Identifier checks and duplicate-person matching against plain Python."""

import re
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from relata.functions.identifiers import card_number_valid, isbn13_valid, national_id_valid
from relata.functions.text import normalize_name
from relata.plans import patrons


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (2 if i % 2 else 1)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def card_ok(s):
    return bool(re.fullmatch(r"L\d{10}-\d", s)) and _luhn(s[1:11] + s[12])


def isbn_ok(s):
    b = s.replace("-", "")
    return bool(re.fullmatch(r"\d{13}", b)) and sum(int(c) * (3 if i % 2 else 1) for i, c in enumerate(b)) % 10 == 0


def nid_ok(s):
    b = s.replace("/", "")
    return bool(re.fullmatch(r"\d{10}", b)) and (int(b) % 11 == 0 or (int(b[:9]) % 11 == 10 and b[9] == "0"))


# Made-up identifiers for the test, valid and invalid.
CARDS = ["L0000000000-0", "L1234567890-3", "L1234567890-4", "L123456789-0", "X1234567890-3", "L12345678901"]
ISBNS = ["978-0-306-40615-7", "9780306406157", "9780306406158", "978030640615", "97803064061570", "-", ""]
NIDS = ["7801011234", "780101/1230", "000000/0000", "123", "abcdefghij", "9952310100"]


def test_identifier_rules_match_python(spark):
    df = spark.createDataFrame([(v,) for v in CARDS + ISBNS + NIDS] + [(None,)], "v string")
    got = {r["v"]: (r["c"], r["i"], r["n"]) for r in df.select(
        "v", card_number_valid(F.col("v")).alias("c"), isbn13_valid(F.col("v")).alias("i"),
        national_id_valid(F.col("v")).alias("n")).collect()}
    assert got[None] == (None, None, None)
    for v in CARDS:
        assert got[v][0] == card_ok(v), v
    for v in ISBNS:
        assert got[v][1] == isbn_ok(v), v
    for v in NIDS:
        assert got[v][2] == nid_ok(v), v


def test_invalid_identifiers_on_data(spark, root):
    data = f"{root}/odd"
    exp = set()
    for r in pq.read_table(f"{data}/patrons.parquet").to_pylist():
        if r["card_number"] is not None and not card_ok(r["card_number"]):
            exp.add(("patrons", r["patron_id"], "card_number", r["card_number"]))
        if r["national_id"] is not None and not nid_ok(r["national_id"]):
            exp.add(("patrons", r["patron_id"], "national_id", r["national_id"]))
    for r in pq.read_table(f"{data}/titles.parquet").to_pylist():
        if r["isbn"] is not None and not isbn_ok(r["isbn"]):
            exp.add(("titles", r["title_id"], "isbn", r["isbn"]))
    got = [tuple(r) for r in patrons.invalid_identifiers(spark, data).collect()]
    assert len(got) == len(set(got)) and set(got) == exp


def _nn(s):
    return None if s is None else re.sub(r"\s+", " ", unicodedata.normalize("NFC", s)).strip().lower()


def test_name_normalization(spark):
    # Made-up names: decomposed accents, stray spaces, mixed case.
    names = ["  José   Mária ", "JOSÉ MÁRIA", "Žofia\tKrál", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["x"] for r in df.select(normalize_name(F.col("n")).alias("x")).collect()]
    assert got == [_nn(n) for n in names]
    assert got[0] == got[1]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, root, data):
    rows = pq.read_table(f"{root}/{data}/patrons.parquet").to_pylist()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for r in rows:
        if r["email"] is not None:
            groups.setdefault(("e", r["email"].strip().lower()), []).append(r["patron_id"])
        f, l = _nn(r["first_name"]), _nn(r["last_name"])
        if r["birth_date"] is not None and f is not None and l is not None:
            groups.setdefault(("n", f, l, r["birth_date"]), []).append(r["patron_id"])
    for ids in groups.values():
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for r in rows:
        members.setdefault(find(r["patron_id"]), []).append(r["patron_id"])
    exp = sorted((p, min(m), len(m)) for m in members.values() if len(m) > 1 for p in m)
    got = sorted(tuple(r) for r in patrons.duplicate_patron_clusters(spark, f"{root}/{data}").collect())
    assert got == exp
