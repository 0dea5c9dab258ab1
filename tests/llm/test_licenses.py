"""Test license detection. All copyright holders are fictional."""

import hashlib
import re
import textwrap

import pyarrow as pa

from tests.llm.support import (
    assert_preserves_other_columns,
    assert_rows_equal,
    collect_by_id,
    documents,
    random_text,
    table,
)
from topictide.llm.license_texts import MIT, LICENSE_TEXTS
from topictide.llm.licenses import scan_licenses


def test_matching_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("HOLDER OR", "\nOWNER OR")
        .replace("\n2. ", "\n * ")
    )
    rows = [
        (
            1,
            "MIT Licence\n\nCopyright (c) 2031 Ada Example\n"
            + MIT.replace("sublic", "sub-lic"),
        ),
        (2, textwrap.indent("© Example Ltd\n" + textwrap.fill(MIT.upper(), 30), " # ")),
        (3, MIT.replace(" and ", " & ").replace('"', "”").replace("\n", "\r\n")),
        (4, "Copyright 1999, 2031 Example.\r\nAll rights reserved.\r\n" + bsd),
        (5, MIT.replace("free of charge", "for a fee")),
        (6, MIT + "Not for commercial use."),
    ]
    result_df = scan_licenses(documents(spark, rows)).select("doc_id", "license_id")
    assert_rows_equal(
        result_df, enumerate(["MIT", "MIT", "MIT", "BSD-3-Clause", None, None], 1)
    )


def test_identifies_all_known_licenses(spark):
    result_df = scan_licenses(documents(spark, enumerate(LICENSE_TEXTS.values())))
    assert_rows_equal(
        result_df.select("doc_id", "license_id"), enumerate(LICENSE_TEXTS)
    )


def test_embedded_notices_and_edge_cases(spark):
    notices = (
        "Released under the MIT License.\n// SPDX-License-Identifier: Apache-2.0\n"
    )
    rows = [
        (1, f"{random_text(1, 60_000)}\n{notices}{notices}{random_text(2, 9)}"),
        (
            2,
            f"{random_text(1, 9)}\n\nThis work is licensed under\nCC BY-NC 4.0\n\n{random_text(2, 9)}",
        ),
        (3, "It was never released under the MIT License."),
        (3, "It was never released under the MIT License."),
        (4, None),
        (5, ""),
        (None, "-- ?! --"),
    ]
    result_df = scan_licenses(documents(spark, rows))
    expected = [(1, ["Apache-2.0", "MIT"]), (2, ["CC-BY-NC-4.0"])]
    assert_rows_equal(
        result_df.select("doc_id", "licenses"),
        expected + [(row[0], []) for row in rows[2:]],
    )
    actual = collect_by_id(result_df)
    empty_text_hashes = {actual[key]["canonical_sha256"] for key in (4, 5, None)}
    assert empty_text_hashes == {hashlib.sha256().hexdigest()}
    assert not any(row["license_id"] for row in actual.values())


def test_custom_catalogue_with_ties_and_nulls(spark):
    entries = [
        ("B", "Use it well"),
        ("A", "USE IT, WELL."),
        (None, "no id"),
        ("C", None),
    ]
    catalogue_df = table(spark, entries, license_id=pa.string(), text=pa.string())
    result_df = scan_licenses(
        documents(spark, enumerate(["use it well", "no id", ""])), catalogue_df
    )
    assert_rows_equal(
        result_df.select("license_id", "licenses"),
        [("A", ["A", "B"]), *[(None, [])] * 2],
    )


def test_empty_table_extra_columns_and_no_python_udfs(spark, capsys):
    assert scan_licenses(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, MIT)])
    assert_preserves_other_columns(docs, scan_licenses, "license_id")
    scan_licenses(docs).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
