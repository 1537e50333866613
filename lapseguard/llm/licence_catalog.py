"""Reference licence texts for `scan_licences`: a built-in catalog and a reader for larger ones."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.schemas import TEXT, build_schema
from lapseguard.session import create_literal_df

# Licence name aliases, keyed by SPDX identifier. The identifier itself is also matched as a name.
_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("Simplified BSD",),
    "BSD-3-Clause": ("New BSD",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": (),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}
_TITLES = ("", "{0} License", "The {0} License", "The {0} License ({0})")
_SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
_VERBS = ("licensed", "released", "distributed")
_OBJECTS = ("{}", "the {}", "the {} License", "a {} License")

# `canonical_digest` of the long licences, as shipped in Debian's common-licenses directory.
_DIGESTS = {
    "Apache-2.0": "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    "Artistic-1.0-Perl": "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    "CC0-1.0": "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    "GFDL-1.2": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-1.0": "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49",
    "GPL-2.0": "6b0593b5fafa9ab7a6f7dbaabdb9ef339a4011dafc15d1a157cd626b5adac273",
    "GPL-3.0": "875df70df17167d49eb375b5d7eeec9a3f83e3c2b160e2349a2edf6879c38a64",
    "LGPL-2.0": "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
    "LGPL-2.1": "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "0681c93d88621f00c0fd4af9e1a2cbc5561de76df757c144199d57a7baf7a2ce",
    "MPL-2.0": "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
}
# Digests of the text up to "END OF TERMS AND CONDITIONS", since many copies omit the appendix on
# how to apply the licence.
_DIGESTS_WITHOUT_APPENDIX = {
    "Apache-2.0": "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9",
    "GPL-1.0": "84ce413d19d34006463204be3fa00ed908ee82c70b815f9739e1e016462807d1",
    "GPL-2.0": "7a0458ed51d60e724cfadc3200b020e3bd9c6637fba52c6a82c59865262eab38",
    "GPL-3.0": "45edc86f292eec71dbadca392f1f18bdfd5bb6a6282344d9638992b552d27a42",
    "LGPL-2.0": "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93",
    "LGPL-2.1": "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
}


def common_licences(spark: SparkSession) -> DataFrame:
    """Return each `licence` with a `text` (short licences and notices) or `digest` (long ones)."""
    variants = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    for path in (files(__package__) / "licence_texts").iterdir():
        licence, terms = path.name.removesuffix(".txt"), path.read_text(
            encoding="utf-8"
        )
        variants += [
            (licence, f"{title.format(licence)}\n{terms}") for title in _TITLES
        ]
    for licence, aliases in _NAMES.items():
        variants.append((licence, f"SPDX-License-Identifier: {licence}"))
        variants += [
            (licence, f"{subject} {verb} under {template.format(name)}.")
            for name in (licence, *aliases)
            for subject in _SUBJECTS
            for verb in _VERBS
            for template in _OBJECTS
        ]
    rows = [{"licence": licence, "text": text} for licence, text in variants]
    digests = [*_DIGESTS.items(), *_DIGESTS_WITHOUT_APPENDIX.items()]
    rows += [{"licence": licence, "digest": digest} for licence, digest in digests]
    return create_literal_df(
        spark, rows, build_schema(licence=TEXT, text=TEXT, digest=TEXT)
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read `licence` and `text` from a directory with one `NAME` or `NAME.txt` file per licence."""
    licence_name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    texts_df = spark.read.text(directory, wholetext=True)
    return texts_df.select(licence_name.alias("licence"), F.col("value").alias("text"))
