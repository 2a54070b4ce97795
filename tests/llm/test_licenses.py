"""License notices are detected by matching sentence patterns. All author names here are fictional."""

from cardpulse.llm import queries
from cardpulse.llm.license_rules import RULES, SENTENCE_PATTERNS
from cardpulse.llm.licenses import find_licenses
from tests.llm.corpora import (
    index_by_id,
    make_df,
    make_documents,
    generate_text,
    read_rows,
)

BSD_GRANT = """/* Copyright (c) 2020 A. Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must\n *    retain the above copyright notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT = " * 3. The name of the author may not be used to endorse or\n *    promote products.\n"
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
MIT_NOTICE = "#\n# The above copyright notice and this permission notice shall be\n# included in all copies.\n"

# Full license texts, abridged to the sentences relevant to detection.
LGPL_OPENING = """GNU LESSER GENERAL PUBLIC LICENSE
Version 2.1, February 1999

Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed.
"""
LGPL_TEXT = f"""{LGPL_OPENING}
Most GNU software is covered by the ordinary GNU General Public License, version 2.
You must cause the work to be licensed under these very terms.

END OF TERMS AND CONDITIONS

"""
LGPL_APPENDIX = "How to Apply These Terms to Your New Libraries\n\n"
LGPL_NOTICE = "Use it under the GNU Lesser General Public License, version 2.1, or any later version.\n"
MPL_TEXT = """Mozilla Public License Version 2.0

"Contributor" means each entity that creates, contributes to the creation of, or owns Covered Software.
"Secondary License" means the GNU General Public License, Version 2.0, or any later version.
This Source Code Form is "Incompatible With Secondary Licenses", as defined by the Mozilla Public License, v. 2.0.
"""

CASES = {
    LGPL_TEXT: (["LGPL-2.1"], "weak_copyleft"),
    LGPL_TEXT + LGPL_APPENDIX + LGPL_NOTICE: (["LGPL-2.1"], "weak_copyleft"),
    LGPL_TEXT + LGPL_NOTICE: (["LGPL-2.1", "LGPL-2.1-or-later"], "weak_copyleft"),
    LGPL_OPENING * 3_000
    + "Released under the MIT License. "
    + LGPL_TEXT: (["LGPL-2.1", "MIT"], "weak_copyleft"),
    LGPL_OPENING
    + "All rights reserved. "
    * 3_000: (["LGPL-2.1", "All-Rights-Reserved"], "proprietary"),
    MPL_TEXT: (["MPL-2.0"], "weak_copyleft"),
    MPL_TEXT
    + "Server: AGPLv3. "
    + MPL_TEXT
    + LGPL_TEXT: (["MPL-2.0", "AGPL-3.0", "LGPL-2.1"], "copyleft"),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT
    + BSD_BINARY
    + BSD_SOURCE: (["All-Rights-Reserved", "Unknown"], "proprietary"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_GRANT: (["MIT-0"], "permissive"),
    "RELEASED UNDER THE MIT LICENCE. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    'Licensed under the Apache License, Version 2.0 (the "License");': (
        ["Apache-2.0"],
        "permissive",
    ),
    "subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "the GNU General Public License as published by\nthe Free Software Foundation, either version 3": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "GPL version 2, or (at your option) any later version. Needs 1.0 or later.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Code: GPLv2. Server: AGPLv3.": (["GPL-2.0", "AGPL-3.0"], "copyleft"),
    "Distributed under the GNU GPL.": (["GPL"], "copyleft"),
    "Licensed under CC BY-NC 4.0. Code under the MIT license.": (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    "a Creative Commons Attribution-ShareAlike 3.0 Unported License": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Photo: CC BY-NC-ND": (["CC-BY-NC-ND"], "restricted"),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "© 2021 Personne. Tous droits réservés.": (["All-Rights-Reserved"], "proprietary"),
    "Licensed under the Nobody Community License.": (["Unknown"], "unknown"),
    "Apache License, Version 2.0. The Work is made available under the License.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This file is not licensed under the MIT License.": ([], "none"),
    "Sie kam mit dem Zug. A driving licence is needed under the rules of the MIT campus.": (
        [],
        "none",
    ),
    f"{generate_text(1, 50_000)} All rights reserved": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "": ([], "none"),
    None: ([], "none"),
}


def test_detects_expected_licenses_and_categories(spark):
    actual = index_by_id(
        find_licenses(make_df(spark, make_documents(CASES))),
        "licenses",
        "license_category",
    )
    assert actual == dict(enumerate(CASES.values()))


def test_report_finds_all_corpus_notices_without_false_positives(spark, corpus_dir):
    license_by_notice = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    actual = index_by_id(queries.license_scan(spark, corpus_dir), "licenses")
    for doc in read_rows(corpus_dir):
        assert actual[doc["doc_id"]] == ",".join(
            name
            for notice, name in license_by_notice.items()
            if notice in (doc["text"] or "")
        )


def test_rules_reference_only_known_sentence_patterns():
    steps = {step.rstrip("?") for rule in RULES for step in rule.sequence.split()}
    assert steps == {*SENTENCE_PATTERNS, "unknown_grant", "..."}
