"""Line removal, pseudonyms, quality votes and licence scans on small made-up texts."""

import pytest
from pyspark.sql import functions as F

from screenwise.llm import jobs, licenses, pseudonyms, quality_vote, repeated_lines


def test_later_copies_of_lines_go(spark):
    line, other = "this line has six words here", "and this one is another line"
    docs = spark.createDataFrame(
        [(1, f"{line}\nshort\n{line}"), (2, f"short\n{line.upper()}  \n{other}\n"), (3, other), (4, None), (4, None)],
        "doc_id long, text string",
    ).withColumn("removed", F.lit("clash"))
    rows = {row.doc_id: row for row in repeated_lines.remove_repeated_lines(docs).collect()}
    assert rows[1].text == f"{line}\nshort\n" and rows[2].text == f"short\n{other}\n"
    assert rows[3].text == "" and rows[4].text is None and rows[4].removed == []
    assert [tuple(span) for span in rows[2].removed] == [(6, 6 + len(line) + 3)]
    assert repeated_lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_later_copies_of_short_lines_and_unspaced_text_go(spark):
    # made-up texts
    verse, chinese = "one two\nthree four\nfive six\n", "这是一行没有空格的文字"
    long = "".join(chr(0x4E00 + k) for k in range(60))
    rows = [(1, f"{verse}\n{chinese}\n甲{long}乙"), (2, f"first\n\n{verse}\n{chinese}\n丙丁{long}戊"), (3, "one two\n\nfive six")]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {row.doc_id: row.text for row in found}
    assert texts == {1: rows[0][1], 2: "first\n\n\n丙丁戊", 3: rows[2][1]}


def test_later_copies_of_passages_within_lines_go(spark):
    # made-up words
    words = lambda name, count: " ".join(f"{name}{k}" for k in range(count))
    shared, loop = words("s", 55), words("r", 7)
    docs = spark.createDataFrame(
        [
            (1, f"{words('a', 30)} {shared} {words('b', 9)}"),
            (2, f"{words('c', 3)} {shared.upper()} {words('d', 40)}\nend"),
            (3, f"{words('e', 8)}\n{shared.replace(' s20 ', chr(10) + 's20 ')}\n{words('f', 8)}"),
            (4, f"{words('g', 8)} {words('s', 49)} {words('h', 8)}"),
            (5, " ".join([loop] * 20)),
        ],
        "doc_id long, text string",
    )
    rows = {row.doc_id: row for row in repeated_lines.remove_repeated_lines(docs).collect()}
    assert rows[1].removed == [] and rows[4].removed == []
    assert rows[2].text == f"{words('c', 3)}  {words('d', 40)}\nend"
    assert rows[3].text == f"{words('e', 8)}\n\n{words('f', 8)}"
    assert rows[5].text.split() == (loop.split() * 20)[:50]


# made-up values in the format of personal data
PRIVATE = {
    "card": "4111 1111 1111 1111",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "ssn": "078-05-1120",
    "phone": "+1 (555) 555-0100",
    "date": "1984-02-29",
    "ip": "192.0.2.17",
    "email": "some.one@example.com",
    "secret": 'token = "0123456789abcdef0123',
}


@pytest.mark.parametrize("kind", PRIVATE)
def test_pseudonyms_are_valid_linked_and_reversible(kind):
    value = PRIVATE[kind]
    text, found = pseudonyms.pseudonymise(f"x {value} y\nz {value}", b"key")
    new = text[2 : text.index(" y")]
    assert text == f"x {new} y\nz {new}" and new != value
    assert [(k, b - a) for k, a, b in found] == [(kind, len(value))] * 2
    assert pseudonyms.pseudonym(kind, new, b"key", back=True) == value


def test_invalid_numbers_stay():
    text = "4111 1111 1111 1112 and 2023-02-30 and 300.1.1.1 and 000-12-3456 and version 1.2.3"
    assert pseudonyms.pseudonymise(text, b"key") == (text, [])


@pytest.mark.parametrize(
    "before, value, after",
    # made-up values in the format of personal data
    [
        ("", "4111 1111 1111 1111", " 12/26"),
        ("", "4111 1111 1111 1111", " 123"),
        ("no 12 ", "4111-1111-1111-1111", ""),
        ("17 ", "4111111111111111", " 999"),
        ("", "BE68 5390 0754 7034", " BIC"),
        ("", "BE68 5390 0754 7034", " BANK 1234"),
    ],
)
def test_numbers_are_found_beside_others(before, value, after):
    text, found = pseudonyms.pseudonymise(before + value + after, b"key")
    assert [span[1:] for span in found] == [(len(before), len(before) + len(value))]
    assert text.startswith(before) and text.endswith(after) and value not in text


@pytest.mark.parametrize("value", ["12/31/1999", "02.29.2024", "1/13/2001"])  # made-up dates
def test_dates_with_the_month_first(value):
    new, found = pseudonyms.pseudonymise(value, b"key")
    month, day, _ = map(int, new.replace(".", "/").split("/"))
    assert found == [("date", 0, len(value))] and new != value and month <= 12 < day
    assert [int(x) for x in pseudonyms.pseudonym("date", new, b"key", back=True).replace(".", "/").split("/")] == [int(x) for x in value.replace(".", "/").split("/")]
    assert pseudonyms.pseudonymise("13/31/1999", b"key")[1] == []


@pytest.mark.parametrize(
    "kind, before, value, after",
    # made-up values in the format of personal data
    [
        ("secret", '{"', 'api_key": "abcdef0123456789abcdef', '"}'),
        ("phone", "tel ", "+33 1 23 45 67 89", "."),
        ("phone", "tel ", "06 12 34 56 78", ""),
        ("ipv6", "from ", "2001:db8::8a2e:370:7334", " on"),
        ("iban", "", "be68 5390 0754 7034", " ok"),
        ("date", "on ", "31/12/99", "."),
        ("email", "to ", "üñé@example.com", ""),
    ],
)
def test_other_formats(kind, before, value, after):
    text, found = pseudonyms.pseudonymise(before + value + after, b"key")
    assert found == [(kind, len(before), len(before) + len(value))]
    new = text[len(before) : len(text) - len(after)]
    assert text.startswith(before) and text.endswith(after) and new != value
    assert pseudonyms.pseudonym(kind, new, b"key", back=True) == value


def test_what_only_looks_like_an_address_or_date_stays():
    text = "at 12:34:56 in std::string x[::2] of version 1.10.12, 99/99/99 and 1/2/3"
    assert pseudonyms.pseudonymise(text, b"key") == (text, [])


def test_a_public_key_is_not_used_unnoticed(monkeypatch):
    monkeypatch.delenv(jobs.KEY_VARIABLE, raising=False)
    with pytest.warns(UserWarning, match="turn these pseudonyms back"):
        jobs.pseudonym_key()


def test_permutation_is_one_to_one():
    assert sorted(pseudonyms.permute(x, 97, b"key") for x in range(97)) == list(range(97))


def test_odd_rows_pass_through(odd_docs):
    rows = pseudonyms.replace_private(odd_docs, "key").collect()
    assert sorted(map(str, (row.text for row in rows))) == sorted(str(row.text) for row in odd_docs.collect())


def test_neighbours_tell_tables_from_prose(spark, odd_docs):
    prose = [(k, f"The {k} small words of this sentence say nothing, but they read well.", 1) for k in range(40)]
    tables = [(k, " | ".join(["a1", "b2", str(k)] * 9), 0) for k in range(40, 80)]
    rows = spark.createDataFrame(prose + tables, "doc_id long, text string, label int")
    model = quality_vote.fit(rows, rows.where("doc_id % 2 = 0").select("doc_id", "label"))
    scored = rows.select("label", quality_vote.score(model, F.col("text")).alias("score")).collect()
    assert all((row.score >= 0.5) == row.label for row in scored)
    assert all(0 <= row[0] <= 1 for row in odd_docs.select(quality_vote.score(model, F.col("text"))).collect())
    assert quality_vote.fit(rows, rows.select("doc_id", "label").limit(0)) is None


def test_licences_whatever_their_case_and_spelling(spark, odd_docs):
    text = (licenses.Path(licenses.__file__).parent / "known_licenses" / "MIT.txt").read_text()
    changed = text.upper().replace("COPYRIGHT (C) <YEAR> <COPYRIGHT HOLDERS>", "Copyright 2020 Some One").replace("SUBLICENSE", "sub-licence")
    docs = spark.createDataFrame(
        [(1, changed), (2, f"{changed} more"), (3, "prose\nlicensed under the Apache Licence, version 2.0\n"), (4, None)],
        "doc_id long, text string",
    )
    known = licenses.known_licenses(spark)
    rows = {row.doc_id: row for row in licenses.scan(docs, known).collect()}
    assert [rows[k].license for k in (1, 2, 3, 4)] == ["MIT", None, None, None]
    assert rows[3].notices == ["Apache-2.0"] and rows[4].notices == []
    assert licenses.scan(odd_docs, known).count() == 10 and licenses.scan(odd_docs.limit(0), known).count() == 0


def test_licences_of_every_family_with_their_notices(spark):
    folder = licenses.Path(licenses.__file__).parent / "known_licenses"
    whole = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"]
    header = """/* Copyright 2020 Some One
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU Affero General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * More. */"""
    lines = {"AGPL-3.0-or-later": header, "LGPL-2.1-or-later": "code\n// SPDX-License-Identifier: LGPL-2.1+", "GPL-2.0-only": "# SPDX-License-Identifier: GPL-2.0\ncode", "MPL-2.0": "x\nLicensed under the MPL 2.0"}
    texts = [(folder / f"{name}.txt").read_text("utf-8") for name in whole] + list(lines.values())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(licenses.scan(docs, licenses.known_licenses(spark)).collect(), key=lambda row: row.doc_id)
    assert [row.license for row in rows] == whole + [None] * 4
    assert [row.notices for row in rows[6:]] == [[name] for name in lines]
