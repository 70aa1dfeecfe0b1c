"""Sentence patterns for well-known licences, and rules that map sentence sequences to licences."""

from functools import partial
from typing import NamedTuple

_GRANT = (
    "(?:licensed|released|distributed|published|provided|available|modify it|covered"
    "|governed|subject)(?: to you)? (?:under|by|to)(?: the terms(?: and conditions)? of)?"
    "(?: the| an?)?"
)
_BY_FSF = "(?: l?gpl)?(?: as published by the free software foundation)?(?: either)?"
_COMMONS = "(?:cc|creative commons) (?:by|attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?deriv(?:ative)?s)"


def _version_pattern(version: str) -> str:
    major, _, minor = version.partition(".")
    minor_pattern = rf"\.{minor}" if minor else r"(?:\.0)?"
    return rf"(?: version| v)? ?v?{major}{minor_pattern}"


# Regexes for sentences from public licence texts and standard notices, keyed by identifier. They
# match normalised text: lowercase, American spelling, and no punctuation except dots in numbers.
SENTENCE_PATTERNS = {
    "Grant": _GRANT,
    "Tag": "spdx license identifier",
    "Denial": "not (?:licensed|released|distributed|available|covered) (?:under|by)",
    "AllRights": "all rights reserved",
    "PublicDomain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "Unencumbered": "free and unencumbered software",
    "MitName": "(?:mit|expat) license",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "this permission notice shall be included in all copies",
    "IscPermission": "permission to use copy modify and(?: or)? distribute this software for any",
    "IscNotice": "this permission notice appear in all copies",
    "AsIs": "software is provided (?:[a-z]+ ){0,12}as is",
    "BsdPermission": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "Bsd2Name": "bsd 2 clause|2 clause bsd|simplified bsd",
    "Bsd3Name": "bsd 3 clause|3 clause bsd|new bsd",
    "ZlibPermission": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "Apache2Name": f"apache(?: software)?(?: license)?{_version_pattern('2')}",
    "ApacheTerms": "terms and conditions for use reproduction and distribution",
    "Mpl2Name": f"(?:mozilla public license|mpl){_version_pattern('2')}",
    "Epl2Name": f"(?:eclipse public license|epl){_version_pattern('2')}",
    "Agpl3Name": f"(?:affero general public license{_BY_FSF}|agpl){_version_pattern('3')}",
    "Lgpl21Name": f"(?:lesser general public license{_BY_FSF}|lgpl){_version_pattern('2.1')}",
    "Lgpl3Name": f"(?:lesser general public license{_BY_FSF}|lgpl){_version_pattern('3')}",
    "Gpl2Name": f"(?:gnu general public license{_BY_FSF}|gpl){_version_pattern('2')}",
    "Gpl3Name": f"(?:gnu general public license{_BY_FSF}|gpl){_version_pattern('3')}",
    "OrLater": "or (?:at your option )?(?:any )?later",
    "GnuVerbatim": "everyone is permitted to copy and distribute verbatim copies",
    "Cc0Name": "cc0|creative commons zero",
    "CcByNcSaName": f"{_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "CcByNcNdName": f"{_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "CcByNcName": f"{_COMMONS} {_NON_COMMERCIAL}",
    "CcBySaName": f"{_COMMONS} {_SHARE_ALIKE}",
    "CcByNdName": f"{_COMMONS} {_NO_DERIVATIVES}",
    "CcByName": _COMMONS,
    "Version3": r"3\.0",
    "Version4": r"4\.0",
}

# Normalisation collapses any run of other characters, such as "_" or a line break, to one space.
_ALPHANUMERIC = r"\p{L}\p{N}"

# Prefilter: a sentence without any of these stems is treated as prose and skips pattern matching.
LEGAL_STEMS = (
    "licen|copyright|rights|permi[st]|redistribut|warrant|domain|software|terms|commons"
    f"|gpl|bsd|apache|(?<![{_ALPHANUMERIC}])"
    f"(?:(?-i:MIT)|[me]pl(?:v?2)?|cc0|cc[^{_ALPHANUMERIC}]++(?:by|attribution))"
    f"(?![{_ALPHANUMERIC}])"
)

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseRule(NamedTuple):
    """A licence and the ordered sentence identifiers that must match to detect it.

    Mentioning a licence does not grant it, so name-based rules set ``needs_grant`` to require a
    preceding grant phrase or SPDX tag.
    """

    license: str
    category: str
    sentences: str
    needs_grant: bool = False


_grant_required_rule = partial(LicenseRule, needs_grant=True)

_GNU_LICENSES = {
    "AGPL-3.0": "Agpl3Name",
    "LGPL-2.1": "Lgpl21Name",
    "LGPL-3.0": "Lgpl3Name",
    "GPL-2.0": "Gpl2Name",
    "GPL-3.0": "Gpl3Name",
}
_CREATIVE_COMMONS = (
    ("BY-NC-SA", "restricted", "CcByNcSaName"),
    ("BY-NC-ND", "restricted", "CcByNcNdName"),
    ("BY-NC", "restricted", "CcByNcName"),
    ("BY-ND", "restricted", "CcByNdName"),
    ("BY-SA", "copyleft", "CcBySaName"),
    ("BY", "permissive", "CcByName"),
)
_BSD_BASE_CLAUSES = "BsdPermission BsdSource BsdBinary"

# Licences use SPDX identifiers. A match consumes its sentences, so a longer rule must precede any
# rule that it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_CLAUSES} BsdAdvertising BsdEndorsement",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_BASE_CLAUSES} BsdEndorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenseRule("MIT", "permissive", "MitPermission MitNotice"),
    LicenseRule("MIT-0", "permissive", "MitPermission AsIs"),
    LicenseRule("ISC", "permissive", "IscPermission IscNotice"),
    LicenseRule("0BSD", "permissive", "IscPermission AsIs"),
    LicenseRule("Zlib", "permissive", "ZlibPermission ZlibOrigin"),
    LicenseRule("Unlicense", "public_domain", "Unencumbered PublicDomain"),
    LicenseRule("Apache-2.0", "permissive", "Apache2Name ApacheTerms"),
    *(
        _grant_required_rule(f"{spdx_id}-or-later", "copyleft", f"{name} OrLater")
        for spdx_id, name in _GNU_LICENSES.items()
    ),
    *(
        _grant_required_rule(f"{spdx_id}-only", "copyleft", name)
        for spdx_id, name in _GNU_LICENSES.items()
    ),
    *(
        LicenseRule(f"{spdx_id}-only", "copyleft", f"{name} GnuVerbatim")
        for spdx_id, name in _GNU_LICENSES.items()
    ),
    *(
        _grant_required_rule(
            f"CC-{terms}-{version}.0", category, f"{name} Version{version}"
        )
        for terms, category, name in _CREATIVE_COMMONS
        for version in (3, 4)
    ),
    _grant_required_rule("CC0-1.0", "public_domain", "Cc0Name"),
    _grant_required_rule("Apache-2.0", "permissive", "Apache2Name"),
    _grant_required_rule("MIT", "permissive", "MitName"),
    _grant_required_rule("BSD-2-Clause", "permissive", "Bsd2Name"),
    _grant_required_rule("BSD-3-Clause", "permissive", "Bsd3Name"),
    _grant_required_rule("MPL-2.0", "copyleft", "Mpl2Name"),
    _grant_required_rule("EPL-2.0", "copyleft", "Epl2Name"),
)

# Applied only if nothing in RULES matches, since many licence notices also reserve all rights.
FALLBACK_RULES = (
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "PublicDomain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "AllRights"),
)
