"""Licence scans. The copyright holders are made up for the tests."""

from __future__ import annotations

import re
import textwrap
from hashlib import sha256

import pytest

from tests.compare import assert_rows
from tests.llm.conftest import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
)
from wardbook.llm import licenses, queries
from wardbook.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    MIT,
    iter_license_variants,
)
from wardbook.llm.licenses import read_licenses, scan_licenses


def test_detects_every_known_license_variant(documents):
    names, texts = zip(*iter_license_variants())
    results = collect_by_id(scan_licenses(documents(texts)))
    assert tuple(results[i]["license"] for i in range(len(texts))) == names


def test_ignores_formatting_copyright_lines_and_spelling_variants(documents):
    bsd_text = FULL_TEXTS["BSD-3-Clause"]
    owner_variant = bsd_text.replace("copyright holder", "copyright\n  owner")
    cases = [
        (
            "MIT",
            f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019-2021 A. Nobody\r\n{MIT.upper()}",
        ),
        (
            "MIT",
            "© Nobody\n" + MIT.replace("sublicense", "sub-licence").replace('"', "“"),
        ),
        (
            "MIT",
            textwrap.indent("Copyright 2020 Nobody\n" + textwrap.fill(MIT, 21), " * "),
        ),
        ("MIT", MIT.replace(" and ", " & ")),
        (
            "BSD-3-Clause",
            f"Copyright <year> <owner>\nAll rights reserved.\n{owner_variant}",
        ),
        ("BSD-3-Clause", re.sub(r"(?m)^\d\.", "  -", bsd_text)),
        ("MIT", " ".join(f"Copyright (c) 2020 Jo Nobody {MIT}".split())),
        ("MIT", f"Copyright 2019, 2021-present Nobody, Inc. <jo@example.org>\n{MIT}"),
        ("MIT", "Copyright 2020 Nobody. Licensed under the MIT License."),
        (None, f"Copyright (c) 2020 Nobody. Commercial use is forbidden.\n{MIT}"),
        (None, f"Copyright (c) 2020 Nobody, noncommercial only\n{MIT}"),
        (None, f"\x01Not for sale\x02{MIT}"),
        (None, MIT.replace("free of charge", "for a fee")),
        (None, MIT + "It may not be used on Sundays."),
    ]
    results = collect_by_id(scan_licenses(documents([text for _, text in cases])))
    assert [results[i]["license"] for i in range(len(cases))] == [
        name for name, _ in cases
    ]


def test_long_licenses_match_when_rewrapped_but_not_when_modified(documents):
    long_licenses = [
        (name, text) for name, text in iter_license_variants() if len(text) > 5000
    ]
    assert {"Apache-2.0", "CC0-1.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= set(
        dict(long_licenses)
    )
    cases = [
        (name, textwrap.fill(" ".join(text.split()), width, break_long_words=False))
        for name, text in long_licenses
        for width in (23, 10**6)
    ]
    cases += [(None, text.replace(" not ", " ", 1)) for _, text in long_licenses]
    placeholder = "[yyyy] [name of copyright owner]"
    replacement = "2021 The Nobody Authors"
    cases += [
        (name, text.replace(placeholder, replacement))
        for name, text in cases
        if placeholder in text
    ]
    results = collect_by_id(scan_licenses(documents([text for _, text in cases])))
    assert [results[i]["license"] for i in range(len(cases))] == [
        name for name, _ in cases
    ]


def test_spelling_normalization_respects_word_boundaries(documents):
    results = collect_by_id(
        scan_licenses(documents(["the author is liable", "the author\nis liable"]))
    )
    assert results[0]["digest"] == results[1]["digest"]


def test_notices_match_only_whole_lines_or_paragraphs(documents):
    wrapped_notice = "Licensed under the Apache\nLicence, Version 2.0."
    notice_lines = "more\nAll rights reserved.\nLicensed under CC BY-NC 4.0."
    texts = [
        f"{generate_text(1, 50_000)}\n\n{wrapped_notice}\n \n{notice_lines}",
        "It is not released under the MIT License.",
    ]
    results = collect_by_id(scan_licenses(documents(texts)))
    assert results[0]["licenses"] == ["Apache-2.0", "CC-BY-NC-4.0", ALL_RIGHTS_RESERVED]
    assert (results[0]["license"], results[1]["licenses"]) == (None, [])


def test_detects_multiline_license_embedded_in_longer_text(documents):
    prefix = generate_text(1, 20_000).replace("ka ", "\n")
    suffix = generate_text(2, 50)
    commented_mit = textwrap.indent(
        "Copyright 2020 Nobody\n" + textwrap.fill(MIT, 17), " * "
    )
    mpl_text = max(
        (text for name, text in iter_license_variants() if name == "MPL-1.1"), key=len
    )
    cases = [
        (["MIT"], f"{prefix}\n{MIT}\n{suffix}"),
        (["MIT"], f"/*\n{commented_mit}\n */\n{suffix}"),
        (["BSD-3-Clause", "MIT"], f"{MIT}\n{FULL_TEXTS['BSD-3-Clause']}"),
        (["MPL-1.1"], f"{suffix}\n{mpl_text}\n{suffix}"),
        ([], f"{prefix}\n{MIT.replace('free of charge', 'free of change')}\n{suffix}"),
        ([], f"{prefix}\n{MIT.replace('LIABLE', 'VIABLE')}\n{suffix}"),
        ([], f"{prefix}\n{MIT.strip()} Except on Sundays.\n{suffix}"),
    ]
    scanned_df = scan_licenses(documents([text for _, text in cases]))
    for i, row in collect_by_id(scanned_df).items():
        assert (row["license"], row["licenses"]) == (None, cases[i][0])


def test_catalog_over_broadcast_limit_requires_disabling_passage_matching(
    documents, monkeypatch
):
    monkeypatch.setattr(licenses, "MOST_BROADCAST_DIGESTS", 5)
    with pytest.raises(ValueError, match="passage_bytes"):
        scan_licenses(documents([MIT]))
    assert (
        collect_by_id(scan_licenses(documents([MIT]), passage_bytes=None))[0]["license"]
        == "MIT"
    )


def test_edge_case_texts_have_digest_and_no_license(documents):
    for i, row in collect_by_id(scan_licenses(documents(EDGE_CASE_TEXTS))).items():
        normalized = "".join(filter(str.isalnum, (EDGE_CASE_TEXTS[i] or "").lower()))
        assert list(row.values()) == [
            i,
            sha256(normalized.encode()).hexdigest(),
            None,
            [],
        ]


def test_catalog_loaded_from_files_handles_duplicate_rows(spark, frame, tmp_path):
    for name, text in (
        ("Own-1.0", "Use it\nwisely."),
        ("Own-2.0", "use it wisely"),
        ("None", "."),
    ):
        (tmp_path / f"{name}.txt").write_text(text)
    docs = frame(DOCUMENT_SCHEMA, [(None, "USE IT, WISELY")] * 2 + [(None, "")])
    scanned_df = scan_licenses(docs, read_licenses(spark, str(tmp_path))).select(
        "doc_id", "license"
    )
    assert_rows(scanned_df, [(None, "Own-1.0"), (None, "Own-1.0"), (None, None)])


def test_query_matches_python_reference_and_uses_no_python_udfs(spark, small):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    license_by_text = {
        normalize(text): name
        for name, text in sorted(iter_license_variants(), reverse=True)
    }
    scanned_df = queries.document_licenses(spark, small)
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|RDD", plan)
    results = collect_by_id(scanned_df)
    for doc_id, row in collect_by_id(
        spark.read.parquet(f"{small}/documents.parquet")
    ).items():
        parts = {row["text"], *row["text"].split("\n"), *row["text"].split("\n\n")}
        names = {license_by_text.get(normalize(part)) for part in parts}
        assert results[doc_id]["licenses"] == sorted(names - {None})
        assert bool(results[doc_id]["licenses"]) == bool(
            re.search(" under |rights res", row["text"])
        )
