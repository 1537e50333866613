from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapseguard.llm import licences
from lapseguard.llm.licence_catalog import common_licences, read_licences
from lapseguard.llm.licences import licence_digests, scan_licences
from tests.comparing import get_physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PYTHON_PLAN_NODES,
    collect_ordered_by_id,
    documents,
    make_documents_df,
    with_conflicting_columns,
)

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


@pytest.fixture(scope="module")
def catalog(spark):
    return common_licences(spark)


@pytest.fixture(scope="module")
def mit(catalog):
    return min(
        values(catalog.filter("licence = 'MIT' AND length(text) > 500"), "text"),
        key=len,
    )


def test_matches_reformatted_licence_but_not_modified_terms(spark, catalog, mit):
    terms = mit.split("\n\n", 1)[1]
    # The copyright holders are fictional.
    equivalent_texts = [
        f"MIT License\n\nCopyright 2019 A. Person\n© 2021 Another\nAll rights reserved.\n\n{terms}",
        "\r\n".join(f" * {line}" for line in mit.upper().splitlines()),
        " ".join(terms.split())
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & "),
        terms.replace('"AS IS"', "“as is”").replace(
            "COPYRIGHT HOLDERS", "copyright\nowners"
        ),
    ]
    modified_texts = [
        mit.replace("free of charge", "for a fee"),
        mit + "Use it for good.",
        mit[:-40],
    ]
    result = scan_licences(documents(spark, equivalent_texts + modified_texts), catalog)
    assert collect_ordered_by_id(result, "licence") == ["MIT"] * len(
        equivalent_texts
    ) + [None] * len(modified_texts)


def test_reports_licence_notices_and_ignores_mentions(spark, catalog):
    filler = "some words\n" * 30_000
    texts = [
        f"{filler}Licensed under the Apache Licence, Version 2.0\nreleased under the MIT license.",
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.",
        "This is not released under the MIT License.",
    ]
    result = scan_licences(documents(spark, texts), catalog)
    assert collect_ordered_by_id(result, "notices") == [
        ["Apache-2.0", "MIT"],
        ["CC-BY-NC-4.0"],
        [],
    ]
    assert not [node for node in PYTHON_PLAN_NODES if node in get_physical_plan(result)]


def test_returns_one_row_per_edge_case_input(spark, catalog, mit):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mit),
        (20, mit),
        (20, "Copyright (c) 2020"),
        (None, mit),
    ]
    result = scan_licences(
        with_conflicting_columns(make_documents_df(spark, rows)), catalog
    )
    assert result.count() == len(rows)
    assert values(result.filter("licence = 'MIT'"), "doc_id") == [None, 20, 20]
    assert values(result.filter("digest IS NULL"), "doc_id") == [0, 1, 2, 4, 20]
    assert scan_licences(documents(spark, []), catalog).isEmpty()


def test_supports_file_catalog_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(licences, "MAX_BROADCAST_DIGESTS", 0)
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year>\nOur organisation\nallows it."
    )
    (tmp_path / "Void").write_text("---")
    docs = documents(
        spark, ["Our organization allows it!", "Our organization forbids it.", ""]
    )
    result = scan_licences(docs, read_licences(spark, str(tmp_path)))
    assert collect_ordered_by_id(result, "licence") == ["House-1.0", None, None]


def test_catalog_has_no_digest_collisions_between_licences(catalog):
    digest = F.coalesce("digest", licences.canonical_digest(catalog["text"]))
    assert (
        catalog.select(digest, "licence").distinct().count()
        == licence_digests(catalog).count()
    )


@pytest.mark.skipif(not SYSTEM_LICENCES.is_dir(), reason="needs Debian's licence texts")
def test_matches_long_licences_by_digest_with_or_without_appendix(spark, catalog):
    licence_by_file = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
    }
    licence_by_file |= {
        "LGPL-2.1": "LGPL-2.1",
        "MPL-2.0": "MPL-2.0",
        "CC0-1.0": "CC0-1.0",
    }
    texts, expected = [], []
    for filename, licence in licence_by_file.items():
        text = (SYSTEM_LICENCES / filename).read_text()
        commented = "\r\n".join(f"# {line}" for line in text.upper().splitlines())
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        texts += [
            commented.replace("LICENSE", "LICENCE"),
            terms,
            text.replace(" not ", " ", 1),
        ]
        expected += [licence, licence, None]
    assert (
        collect_ordered_by_id(
            scan_licences(documents(spark, texts), catalog), "licence"
        )
        == expected
    )
