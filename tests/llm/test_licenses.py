import hashlib
import textwrap
from collections import Counter
from importlib.resources import files

from tabloom.llm import queries
from tabloom.llm.licenses import read_licenses, scan_licenses
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_DOCS, prose
from tests.support import column, get_physical_plan, collect_rows, read_table_rows


def read_bundled_license(name):
    return files("tabloom.llm").joinpath("license_texts", f"{name}.txt").read_text()


def test_matching_ignores_only_non_substantive_differences(frame):
    mit = read_bundled_license("MIT").split("\n\n", 2)[2]
    bsd = read_bundled_license("BSD-3-Clause")
    commented = textwrap.indent(textwrap.fill(mit, 50), " * ")
    # The copyright holders are fictitious.
    cases = [
        (
            f"Copyright 2020 Nobody\nAll rights reserved.\n© Other\n(c) 1999 Third\n\n{mit.upper()}",
            "MIT",
            ["MIT"],
        ),
        (
            commented.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace("\n", "\r\n"),
            "MIT",
            ["MIT"],
        ),
        (
            mit.replace(" copyright", "\ncopyright")
            .replace("HOLDERS", "OWNERS")
            .replace('"', "”"),
            "MIT",
            ["MIT"],
        ),
        (bsd.replace("1.", "*").replace("2.", "(b)"), "BSD-3-Clause", ["BSD-3-Clause"]),
        (
            f"/*\n{commented}\n */\n\n{prose(1)}\nLICENCED UNDER GPLv2",
            None,
            ["GPL-2.0", "MIT"],
        ),
        (
            "// SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: GPL-2.0-or-later",
            None,
            ["GPL-2.0", "MIT"],
        ),
        ("Copyright 2020 Nobody Inc. Licensed under the MIT License.", "MIT", ["MIT"]),
        (mit.replace("is hereby", "is not hereby"), None, []),
        (f"{mit}It shall be used for good.", None, []),
        ("Never released under the MIT License.\nLicensed under CC BY 9.0", None, []),
    ]
    result_df = scan_licenses(
        frame(DOCS_SCHEMA, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)])
    )
    rows = sorted(collect_rows(result_df), key=lambda row: row["doc_id"])
    assert [(row["text_license"], row["licenses"]) for row in rows] == [
        case[1:] for case in cases
    ]
    assert not any(
        engine in get_physical_plan(result_df)
        for engine in ("Python", "Arrow", "Pandas")
    )


def test_detects_full_licenses_with_and_without_appendix(frame):
    names = [
        "Apache-2.0",
        "EPL-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    texts = [read_bundled_license(f"{name}.entire") for name in names]
    assert all(len(text.split()) > 1_000 for text in texts)
    result_df = scan_licenses(
        frame(DOCS_SCHEMA, enumerate([*texts, texts[0].partition("APPENDIX: How")[0]]))
    )
    assert column(result_df, "text_license", "doc_id") == [*names, "Apache-2.0"]


def test_detects_embedded_multi_paragraph_license(frame):
    header = textwrap.indent(
        read_bundled_license("Apache-2.0").partition("\n")[2], "# ", lambda _: True
    )
    cases = [
        (f"{header}\nimport os\n\nprint(os.name)", ["Apache-2.0"]),
        (
            f"{prose(1)}\n\n{read_bundled_license('MIT')}\n{read_bundled_license('BSD-3-Clause')}\n{prose(2)}",
            ["BSD-3-Clause", "MIT"],
        ),
        (
            f"{prose(1)}\n\n{read_bundled_license('GPL-3.0').replace('License', 'Licence')}\n{prose(2)}",
            ["GPL-3.0"],
        ),
        (f"{header.replace('may not', 'may')}\nimport os", []),
    ]
    result_df = scan_licenses(
        frame(DOCS_SCHEMA, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert column(result_df, "licenses", "doc_id") == [names for _, names in cases]
    assert column(result_df, "text_license", "doc_id") == [None] * len(cases)


def test_detects_embedded_full_license(frame):
    text = f"{prose(1)}\n\n{read_bundled_license('LGPL-3.0.entire')}\n{prose(2)}"
    assert column(
        scan_licenses(frame(DOCS_SCHEMA, [(0, text)])), "licenses", "doc_id"
    ) == [["LGPL-3.0"]]


def test_detects_license_after_many_false_prefix_matches(frame):
    text = (
        "GNU GENERAL PUBLIC LICENSE, and so forth\n\n" * 8_000
        + read_bundled_license("MIT")
    )
    assert column(
        scan_licenses(frame(DOCS_SCHEMA, [(0, text)])), "licenses", "doc_id"
    ) == [["MIT"]]


def test_digest_matches_reference_canonicalization(frame):
    def canonicalize(text):
        lines = [
            line
            for line in text.lower().replace("&", "and").split("\n")
            if not line.startswith("copyright 2")
        ]
        alnum_text = "".join(
            filter(str.isalnum, "".join(line.removeprefix("1. ") for line in lines))
        )
        return alnum_text.replace("licenc", "licens").replace("whilst", "while")

    texts = [
        f"Copyright 2020 Nobody\n1. {prose(n, 30)} Whilst É & 7,\r\nsub-LICENCE {prose(-n, 9)}"
        for n in range(20)
    ]
    digests = column(
        scan_licenses(frame(DOCS_SCHEMA, enumerate(texts))),
        "canonical_sha256",
        "doc_id",
    )
    assert digests == [
        hashlib.sha256(canonicalize(text).encode()).hexdigest() for text in texts
    ]


def test_edge_case_docs_with_custom_license_folder(spark, odd_docs, no_docs, tmp_path):
    for name, text in {
        "Short": "ONE!",
        "Twin": "one",
        "Blank": "Copyright 2001 Nobody\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    licenses = read_licenses(spark, str(tmp_path))
    rows = collect_rows(scan_licenses(odd_docs, licenses))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    assert {row["doc_id"]: row["licenses"] for row in rows if row["licenses"]} == {
        3: ["Short"]
    }
    assert {row["canonical_sha256"] for row in rows if row["doc_id"] in (0, 1, 2)} == {
        hashlib.sha256().hexdigest()
    }
    assert not collect_rows(scan_licenses(no_docs, licenses))


def test_license_query_detects_standalone_notice_lines(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    docs = sorted(read_table_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected = [
        ",".join(
            name for line, name in notices.items() if line in doc["text"].split("\n")
        )
        for doc in docs
    ]
    assert (
        any(expected)
        and column(queries.document_licenses(spark, data_dir), "licenses", "doc_id")
        == expected
    )
