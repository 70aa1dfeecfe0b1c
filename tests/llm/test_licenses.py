import pytest

from tallyport.llm.license_rules import FALLBACK_RULES, RULES, SENTENCE_PATTERNS
from tallyport.llm.licenses import scan_licenses
from tallyport.llm.queries import document_licenses
from tests.llm.plain import make_corpus, prose
from tests.support.frames import to_multiset, collect_records
from tests.support.tables import read_table

BSD_OPENING = """ * Copyright (c) 2020 A. Person. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT = """ * 3. Neither the name of the holder nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software, to deal in it subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU = """# This program is free software: you can redistribute it and/or modify it under the terms
# of the GNU {} as published by the Free Software Foundation, either version {}
# of the License, or (at your option) any later version."""

LICENSE_NOTICE_CASES = [
    (BSD_OPENING + BSD_SOURCE + BSD_BINARY, "BSD-2-Clause", "permissive"),
    (
        BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT,
        "BSD-3-Clause",
        "permissive",
    ),
    (
        BSD_OPENING + BSD_BINARY + BSD_SOURCE,
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
    ),
    (MIT, "MIT", "permissive"),
    (MIT.replace("conditions:", "conditions. " + "Some prose. " * 9), "", "none"),
    (GNU.format("General Public License", "3"), "GPL-3.0-or-later", "copyleft"),
    (
        GNU.format("Lesser General Public License", "2.1"),
        "LGPL-2.1-or-later",
        "copyleft",
    ),
    (
        "This work is licensed under the GNU General Public Licence, version 2.",
        "GPL-2.0-only",
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MPL-2.0",
        "copyleft",
    ),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", "Apache-2.0,MIT", "permissive"),
    (
        "Licensed under CC BY-NC-SA 4.0. Released under CC BY 3.0.",
        "CC-BY-3.0,CC-BY-NC-SA-4.0",
        "restricted",
    ),
    ("menu | home |\nRELEASED UNDER THE MIT LICENSE. " * 2, "MIT", "permissive"),
    ("This file is not licensed under the MIT License.", "", "none"),
    ("I like the Apache License, Version 2.0. Er kommt mit.", "", "none"),
    (
        prose(1, 200_000) + ". It is released into the public domain",
        "LicenseRef-Public-Domain",
        "public_domain",
    ),
    ("", "", "none"),
    (None, "", "none"),
]

LICENSE_ALIASES = {
    "MPL-2.0": ["MPLv2", "MPL2", "MPL 2.0"],
    "EPL-2.0": ["EPL2.0", "EPLv2.0", "EPL v2"],
    "MIT": ["MIT", "Expat License"],
    "Apache-2.0": ["Apache2", "Apache 2.0"],
    "BSD-2-Clause": ["Simplified BSD"],
    "BSD-3-Clause": ["BSD 3 Clause"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    **{
        f"{name}-{scope}": [name.replace("-", separator) + suffix for separator in "v "]
        for name in ("AGPL-3.0", "LGPL-2.1", "LGPL-3.0", "GPL-2.0", "GPL-3.0")
        for scope, suffix in [("only", ""), ("or-later", " or later")]
    },
    **{
        f"CC-BY{terms}-{version}": [
            f"CC {by}{terms} {version}" for by in ("BY", "Attribution")
        ]
        for terms in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND")
        for version in ("3.0", "4.0")
    },
}


@pytest.mark.side_by_side
def test_detects_licenses_from_ordered_notice_sentences(spark):
    scanned = scan_licenses(
        make_corpus(spark, enumerate(text for text, _, _ in LICENSE_NOTICE_CASES))
    )
    assert to_multiset(
        scanned, "doc_id", "array_join(licenses, ',')", "category"
    ) == to_multiset(
        (doc_id, *expected)
        for doc_id, (_, *expected) in enumerate(LICENSE_NOTICE_CASES)
    )


@pytest.mark.side_by_side
def test_detects_license_aliases_without_other_legal_keywords(spark):
    assert set(LICENSE_ALIASES) == {rule.license for rule in RULES if rule.needs_grant}
    cases = [
        (f"Released under {alias.replace(' ', separator)}.", name)
        for name, aliases in LICENSE_ALIASES.items()
        for alias in aliases
        for separator in (" ", "-", "_", "\n * ")
    ]
    scanned = scan_licenses(make_corpus(spark, enumerate(text for text, _ in cases)))
    assert to_multiset(scanned, "doc_id", "array_join(licenses, ',')") == to_multiset(
        enumerate(name for _, name in cases)
    )


@pytest.mark.side_by_side
def test_unknown_sentences_are_reported_for_every_row(spark):
    text = "Hello. You need a license from us to print this. All rights reserved."
    first, second = collect_records(
        scan_licenses(make_corpus(spark, [(None, text)] * 2))
    )
    assert first == second and first["sentences"] == ["Unknown", "AllRights"]


def test_rules_reference_only_defined_sentence_patterns():
    referenced = {
        name for rule in RULES + FALLBACK_RULES for name in rule.sentences.split()
    }
    assert referenced <= set(SENTENCE_PATTERNS)


@pytest.mark.side_by_side
def test_detects_all_license_notices_in_sample(spark, sample):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    assert to_multiset(
        document_licenses(spark, sample), "doc_id", "licenses"
    ) == to_multiset(
        (
            row["doc_id"],
            ",".join(name for name, notice in notices.items() if notice in row["text"]),
        )
        for row in read_table(sample, "documents")
    )
