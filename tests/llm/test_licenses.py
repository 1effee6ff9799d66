"""Tests for license detection. All repositories and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from reachgraph.llm.license_templates import NOTICES, ALL_RIGHTS_RESERVED
from reachgraph.llm.licenses import UNKNOWN, scan_licenses, template_cosines
from tests.llm.corpus import (
    collect_and_validate_rows,
    generate_text,
    shuffles_texts,
    with_conflicting_columns,
)

ADDED_COLUMNS = "license", "license_score", "license_basis", "license_path"


def make_files_df(spark, rows):
    files_df = spark.createDataFrame(rows, "path string, text string")
    return with_conflicting_columns(files_df.coalesce(2))


def make_source_with_header(notice, comment_prefix):
    lines = [
        "Copyright 2020 Nobody. All rights reserved.",
        "",
        *textwrap.wrap(notice, 60),
    ]
    return "".join(f"{comment_prefix} {line}\n" for line in lines) + "run()\n"


def test_detects_declared_and_inherited_licenses(spark, large_plans):
    mit = f"Copyright 2020 Nobody\n\n{textwrap.fill(NOTICES['MIT'])}\n\n{generate_text(0, 50)}"
    gpl = f"GNU GENERAL PUBLIC LICENSE\nVersion 3\n\n{generate_text(1, 900)}"
    declared = {
        "a/LICENSE": (mit, "MIT", "license_file"),
        "a/COPYING": (None, UNKNOWN, "license_file"),
        "a/lib/gpl/Copying.txt": (gpl, "GPL-3.0", "license_file"),
        "a/own/LICENSE.md": ("Ask us first.", UNKNOWN, "license_file"),
        "a/x.c": (
            make_source_with_header(NOTICES["BSD-3-Clause"], " *"),
            "BSD-3-Clause",
            "header",
        ),
        "a/y.c": (
            make_source_with_header(NOTICES["BSD-2-Clause"], "//"),
            "BSD-2-Clause",
            "header",
        ),
        "a/z.py": (
            make_source_with_header(NOTICES["GPL-2.0"], "#"),
            "GPL-2.0",
            "header",
        ),
        "a/id.rs": (
            "All rights reserved.\n// SPDX-License-Identifier: ISC",
            "ISC",
            "header",
        ),
        "b/long": (
            f"{generate_text(2, 30_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
        ),
        "b/closed": (
            "# x\n" * 20_000 + "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
        ),
    }
    inherited_from = {
        "a/license.py": "a/LICENSE",
        "a/lib/deep/er/file": "a/LICENSE",
        "a/lib/gpl/src/file": "a/lib/gpl/Copying.txt",
        "a/lib/gpl2/file": "a/LICENSE",
        "a/own/file": "a/own/LICENSE.md",
    }
    rows = [(path, text) for path, (text, *_) in declared.items()] * 2
    rows += [
        (path, text)
        for path in inherited_from
        for text in (None, "", "I lost my license.")
    ]
    rows += [(None, None), ("ab/file", "x"), ("top", "x"), ("", "")]
    files_df = make_files_df(spark, rows)
    result_df = scan_licenses(files_df)
    assert not shuffles_texts(result_df, "license")
    for row in collect_and_validate_rows(result_df, files_df, *ADDED_COLUMNS):
        actual = row.license, row.license_basis, row.license_path
        if row.path in declared:
            assert actual == (*declared[row.path][1:], row.path)
        elif license_path := inherited_from.get(row.path):
            assert actual == (declared[license_path][1], "inherited", license_path)
        else:
            assert actual == (None, None, None)
        assert (row.license_score is None) == (row.license in (None, UNKNOWN))


def test_detects_notices_in_block_comments(spark):
    mit, isc = (textwrap.fill(NOTICES[name], 40) for name in ("MIT", "ISC"))
    declared = {
        "a.css": (
            f"/*\nCopyright 2020 Nobody\n\n{mit}\n*/\n{generate_text(1, 900)}",
            "MIT",
        ),
        "b.xml": (
            f"<?xml?>\n  <!--\n{isc}\n  -->\n{generate_text(2, 900)}\n<!-- end -->",
            "ISC",
        ),
        "c.py": (f'"""\n{mit}\n"""\n{generate_text(3, 900)}', "MIT"),
        "d.tex": (make_source_with_header(NOTICES["MIT"], "%"), "MIT"),
        "unclosed": ("<!--\n" * 200_000 + "Released under the ISC License", "ISC"),
    }
    result_df = scan_licenses(
        make_files_df(spark, [(path, text) for path, (text, _) in declared.items()])
    )
    actual = dict(result_df.select("path", "license").collect())
    assert actual == {path: name for path, (_, name) in declared.items()}


def test_cosine_similarities_match_dense_tfidf_vectors(spark):
    notices = {b"1": "Use it, use it freely", b"2": "do not use", b"3": "unrelated"}
    templates = {"open": "use it freely", "closed": "Do not copy it."}
    term_freqs = {}
    for name, text in (notices | templates).items():
        words = re.findall(r"\w+", text.lower())
        term_freqs[name] = Counter([*words, *zip(words, words[1:])])
    doc_freqs = Counter(term for terms in term_freqs.values() for term in terms)

    def build_tfidf_vector(name):
        sublinear_tf = [
            term_freqs[name][term] and 1 + math.log(term_freqs[name][term])
            for term in doc_freqs
        ]
        weights = sublinear_tf * (
            1 + np.log(6 / (1 + np.array(list(doc_freqs.values()))))
        )
        return weights / np.linalg.norm(weights)

    cosines = {
        (a, b): build_tfidf_vector(a) @ build_tfidf_vector(b)
        for a in notices
        for b in templates
    }
    result_df = template_cosines(
        spark.createDataFrame(list(notices.items()), "notice binary, text string"),
        spark.createDataFrame([*templates.items(), (None, "x")], ["license", "text"]),
    )
    expected = {pair: cosine for pair, cosine in cosines.items() if cosine}
    assert {row[:2]: row.score for row in result_df.collect()} == pytest.approx(
        expected, abs=1e-6
    )


def test_empty_input_returns_no_rows(spark):
    files_df = make_files_df(spark, []).limit(0)
    assert (
        collect_and_validate_rows(scan_licenses(files_df), files_df, *ADDED_COLUMNS)
        == []
    )
