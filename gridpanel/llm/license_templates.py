"""Standard text of common licence notices, labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a licence notice, with its SPDX identifier and licence category."""

    license: str
    category: str
    wording: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Common licence names, as used in one-line notices.
_LICENSE_NAMES = (
    ("MIT", PERMISSIVE, "the MIT License"),
    ("ISC", PERMISSIVE, "the ISC License"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License"),
    ("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, Version 2.0"),
    ("GPL-2.0", COPYLEFT, "the GNU General Public License, version 2"),
    ("GPL-3.0", COPYLEFT, "the GNU General Public License, version 3"),
    ("LGPL-2.1", COPYLEFT, "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", COPYLEFT, "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", COPYLEFT, "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", PERMISSIVE, "CC0 1.0"),
)

# Creative Commons 4.0 licences: (code, category, full name).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", PERMISSIVE, "Attribution"),
    ("BY-SA", COPYLEFT, "Attribution-ShareAlike"),
    ("BY-ND", RESTRICTED, "Attribution-NoDerivatives"),
    ("BY-NC", RESTRICTED, "Attribution-NonCommercial"),
    ("BY-NC-SA", RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
)

# GNU licences that share the header below: (SPDX identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version."
)

# Grant clauses of licences that are usually quoted in full.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

_NOTICE_TEMPLATES = (
    *(
        LicenseTemplate(spdx, category, f"{verb} under {name}.")
        for spdx, category, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", category, f"Licensed under {name}.")
        for code, category, title in _CREATIVE_COMMONS_LICENSES
        for name in (
            f"CC {code} 4.0",
            f"a Creative Commons {title} 4.0 International License",
        )
    ),
    *(
        LicenseTemplate(spdx, COPYLEFT, _GNU_HEADER.format(name, version))
        for spdx, name, version in _GNU_LICENSES
    ),
    LicenseTemplate("MIT", PERMISSIVE, _MIT_GRANT),
    LicenseTemplate("ISC", PERMISSIVE, _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_GRANT),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
    ),
)

# Source files often declare their licence only in a machine-readable SPDX tag.
_SPDX_TAG_TEMPLATES = dict.fromkeys(
    LicenseTemplate(spdx, category, f"SPDX-License-Identifier: {spdx}")
    for spdx, category, _ in _NOTICE_TEMPLATES
)
TEMPLATES = (*_NOTICE_TEMPLATES, *_SPDX_TAG_TEMPLATES)

# Every template contains at least one of these substrings; only text near them is scanned.
TRIGGER_KEYWORDS = tuple(
    "licens licenc copyright reserved permission redistribut unencumbered cc0".split()
)

# Words that distinguish licences: a match is rejected if one is missing or added.
DECISIVE_WORDS = frozenset("""
    mit isc bsd apache mozilla gnu lesser affero cc cc0 commons nc nd sa
    noncommercial noderivatives sharealike rights reserved
    """.split())

# Short names that are optional next to a licence's full name but required in an SPDX tag.
SHORT_NAMES = frozenset("gpl lgpl agpl mpl unlicense".split())

# Words that negate or restrict a grant: a notice is marked as altered if one is missing or added.
LIMITING_WORDS = frozenset(
    "no not never non none neither nor only except without".split()
)
