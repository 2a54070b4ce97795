"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Sentence patterns match normalised text: lowercased, with one space for each run of anything but letters, digits and
the dot in a version number, "licence" replaced by "license", and "v2" or "version 2" by "2".
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence, named by its SPDX identifier where it has one, and the consecutive sentences that grant it.

    ``sequence`` lists sentence ids; a trailing ``?`` marks one as optional. ``...`` matches the licence body: any
    sentences except the one preceding it, so that licences merely mentioned in the body are not reported.
    """

    license: str
    category: str
    sequence: str


# Required prefix for a bare short name, which may be the second option of a dual licence.
_GRANT_PREFIX = r"(?:under|license|license identifier|terms of) (?:[a-z0-9. ]{1,24} or )?(?:an? |the )?"

# Creative Commons variants, from the most to the fewest conditions, and the pattern for each condition.
_CC_VARIANTS = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_CONDITIONS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w+",
    "SA": "sa|share ?alike",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# GNU licence family -> (name pattern, category, versions).
_GNU_FAMILIES = {
    "AGPL": ("affero general public license|agpl", "copyleft", ("3.0",)),
    "LGPL": (
        "(?:lesser|library) general public license|lgpl",
        "weak_copyleft",
        ("3.0", "2.1", "2.0"),
    ),
    "GPL": ("gnu general public license|gpl", "copyleft", ("3.0", "2.0", "1.0")),
}
_GNU_PUBLISHER = "(?: as published by [a-z ]{0,60})?"


def _build_grant_pattern(name: str) -> str:
    """Build a regex for a short name after a grant prefix. The lookahead avoids most of the costly lookbehinds."""
    return f"(?={name})(?<={_GRANT_PREFIX}){name}"


def _build_version_pattern(version: str) -> str:
    return version.replace(".0", "(?:.0)?").replace(".", r"\.") + r"(?![.\d])"


def _build_single_sentence_grants() -> dict[str, tuple[str, str]]:
    """Map each licence identifiable from a single sentence to its category and sentence pattern."""
    grants = {
        "Apache-2.0": (
            "permissive",
            rf"apache (?:software )?(?:license 2|2\.0 license)|{_build_grant_pattern('apache 2')}",
        ),
        "MIT": ("permissive", rf"mit licensed?|{_build_grant_pattern('mit')}"),
        "ISC": ("permissive", rf"isc licensed?|{_build_grant_pattern('isc')}"),
        "BSD-3-Clause": (
            "permissive",
            r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd license",
        ),
        "BSD-2-Clause": (
            "permissive",
            r"bsd 2 clause|2 clause bsd|simplified bsd license",
        ),
        "BSL-1.0": (
            "permissive",
            rf"boost software license|{_build_grant_pattern('bsl 1')}",
        ),
        "Zlib": ("permissive", rf"zlib license|{_build_grant_pattern('zlib')}"),
        "PSF-2.0": (
            "permissive",
            rf"python software foundation license|{_build_grant_pattern('psf')}",
        ),
        "MPL-2.0": (
            "weak_copyleft",
            rf"(?:mozilla public license|mpl) ?{_build_version_pattern('2.0')}",
        ),
        "MPL-1.1": (
            "weak_copyleft",
            rf"(?:mozilla public license|mpl) ?{_build_version_pattern('1.1')}",
        ),
        "Artistic-2.0": (
            "weak_copyleft",
            rf"(?:artistic license|{_build_grant_pattern('artistic')}) {_build_version_pattern('2.0')}",
        ),
        "Artistic-1.0": (
            "weak_copyleft",
            r"to state the conditions under which a package may be copied",
        ),
        "EPL-2.0": (
            "weak_copyleft",
            rf"(?:eclipse public license|{_build_grant_pattern('epl')}) {_build_version_pattern('2.0')}",
        ),
        "EPL-1.0": (
            "weak_copyleft",
            rf"(?:eclipse public license|{_build_grant_pattern('epl')}) {_build_version_pattern('1.0')}",
        ),
        "GFDL": (
            "copyleft",
            rf"gnu free documentation license|{_build_grant_pattern('gfdl')}",
        ),
        "ODbL-1.0": (
            "copyleft",
            rf"open database license|{_build_grant_pattern('odbl')}",
        ),
        "CC0-1.0": (
            "public_domain",
            rf"cc0 1\.0|creative commons zero|{_build_grant_pattern('cc0')}",
        ),
        "Unlicense": (
            "public_domain",
            rf"free and unencumbered software|{_build_grant_pattern('unlicense')}",
        ),
    }
    for family, (name, category, versions) in _GNU_FAMILIES.items():
        for version in versions:
            grants[f"{family}-{version}"] = (
                category,
                rf"(?:{name}){_GNU_PUBLISHER} ?v?{_build_version_pattern(version)}",
            )
        grants[family] = (
            category,
            _build_grant_pattern(f"(?:gnu )?(?:{name})") + rf"(?!{_GNU_PUBLISHER} \d)",
        )
    for variant, category in _CC_VARIANTS.items():
        conditions = " ".join(
            f"(?:{_CC_CONDITIONS[condition]})" for condition in variant.split("-")
        )
        name = f"(?:cc|creative ?commons(?: org licenses)?) {conditions}"
        for version in _CC_VERSIONS:
            grants[f"CC-{variant}-{version}"] = (
                category,
                f"{name} {_build_version_pattern(version)}",
            )
        grants[f"CC-{variant}"] = (
            category,
            rf"{name}(?! (?:[2-4]|{'|'.join(_CC_CONDITIONS.values())})\b)",
        )
    return grants


_GRANTS = _build_single_sentence_grants()

# Sentence id -> pattern. The longer patterns quote the standard licence texts.
SENTENCE_PATTERNS = {
    "rights_reserved": r"all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados",
    "copying_forbidden": r"unauthori[sz]ed (?:copying|reproduction) .{0,80}prohibited|proprietary and confidential",
    "or_later": r"any later version|(?<=\d )or later",
    "public_domain": r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "bsd_grant": r"redistribution and use in source and binary forms",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features",
    "bsd_endorsement": r"be used to endorse or promote products",
    "gnu_opening": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "end_of_terms": r"end of terms and conditions",
    "gnu_appendix": r"how to apply these terms to your new",
    "lgpl3_closing": r"permanent authorization for you to choose that version for the library",
    "gfdl_closing": r"to permit their use in free software",
    "mpl2_opening": r"contributes to the creation of or owns covered software",
    "mpl2_closing": r"this source code form is incompatible with secondary licenses",
    "mpl1_opening": r"each entity that creates or contributes to the creation of modifications",
    "mpl1_closing": r"a recipient may use your version of this file under either the mpl",
    "psf_opening": r"this license agreement is between the python software foundation",
    "psf_closing": r"agrees to be bound by the terms and conditions of this license agreement",
    **{name: pattern for name, (_, pattern) in _GRANTS.items()},
}

# A sentence that matches this is identified as "denial", whatever licence it names.
NEGATION_PATTERN = r"(?:not|never|no longer) (?:\w+ )?(?:licensed|released|distributed|available|covered) (?:under|by)"

# A sentence that matches this but no known pattern is an "unknown_grant". A licence's self-references are excluded.
_OTHER_LICENSE_PATTERN = r"under (?!(?:the terms of )?(?:this|the|that) license)"
UNKNOWN_GRANT_PATTERN = (
    rf"licensed {_OTHER_LICENSE_PATTERN}\w+|license identifier"
    rf"|(?:released|distributed|available) {_OTHER_LICENSE_PATTERN}(?:[\w.]+ ){{1,8}}license"
)

# Prefilter: every sentence above contains one of these, so texts and sentences without any can be skipped.
LICENSE_KEYWORDS = (
    "licen under terms rights rechte droits derechos prohibited confidential public permission misrepresented "
    "redistribution advertising endorse unencumbered contributes commons gpl mpl bsd cc"
).split()

# Rules for full licence texts. A GNU licence may end with an appendix, whose sample notice is not a grant.
_FULL_TEXT_RULES = (
    LicenseRule("LGPL-3.0", "weak_copyleft", "LGPL-3.0 gnu_opening ... lgpl3_closing"),
    *(
        LicenseRule(
            f"{family}-{version}",
            category,
            f"{family}-{version} gnu_opening ... end_of_terms {appendix}",
        )
        for family, (_, category, versions) in _GNU_FAMILIES.items()
        for version in versions
        for appendix in (f"gnu_appendix {family}-{version} or_later", "")
    ),
    LicenseRule("GFDL", "copyleft", "GFDL gnu_opening ... gfdl_closing"),
    LicenseRule(
        "MPL-2.0", "weak_copyleft", "MPL-2.0 mpl2_opening ... mpl2_closing MPL-2.0"
    ),
    LicenseRule("MPL-1.1", "weak_copyleft", "MPL-1.1 mpl1_opening ... mpl1_closing"),
    LicenseRule("PSF-2.0", "permissive", "PSF-2.0? psf_opening ... psf_closing"),
)

# The first matching rule consumes its sentences, so longer sequences must precede their subsequences.
RULES = (
    *_FULL_TEXT_RULES,
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_advertising",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "rights_reserved? bsd_grant bsd_source bsd_binary"
    ),
    LicenseRule("MIT", "permissive", "rights_reserved? mit_grant mit_notice"),
    LicenseRule("MIT-0", "permissive", "rights_reserved? mit_grant"),
    LicenseRule("ISC", "permissive", "rights_reserved? isc_grant"),
    LicenseRule("Zlib", "permissive", "rights_reserved? zlib_grant zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "Unlicense public_domain"),
    *(
        LicenseRule(
            f"{family}-{version}-or-later",
            category,
            f"rights_reserved? {family}-{version} or_later",
        )
        for family, (_, category, versions) in _GNU_FAMILIES.items()
        for version in versions
    ),
    *(
        LicenseRule(name, category, f"rights_reserved? {name}")
        for name, (category, _) in _GRANTS.items()
    ),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("Proprietary", "proprietary", "rights_reserved? copying_forbidden"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
    LicenseRule("Unknown", "unknown", "unknown_grant"),
    LicenseRule("Unknown", "unknown", "bsd_grant"),
)
