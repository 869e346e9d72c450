"""Text templates for common licences and licence notices.

Words in square brackets are required for a match. The first is the template's seed word: alignment
runs only on the text windows around its occurrences.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text variant with its SPDX identifier and permission category."""

    license: str
    category: str
    text: str


_MIT = """Permission is [hereby] granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without [fee] is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_TWO_CLAUSES = """[Redistribution] and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to [endorse] or promote products derived from this software without specific prior
written permission."""

_APACHE_NOTICE = "Licensed under the [Apache] License, Version [2].0"

_APACHE = """Licensed under the [Apache] License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA = """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and [unencumbered] software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version [{version}] of the License,
or (at your option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "[GNU] General Public License", "2"),
    ("GPL-3.0", "[GNU] General Public License", "3"),
    ("LGPL-2.1", "GNU [Lesser] General Public License", "2.1"),
    ("LGPL-3.0", "GNU [Lesser] General Public License", "3"),
    ("AGPL-3.0", "GNU [Affero] General Public License", "3"),
)

# Opening lines of the full licence texts, as found in a project's licence file.
_LICENSE_TITLES = (
    ("Apache-2.0", "permissive", "[Apache] License Version [2].0, January 2004"),
    ("MPL-2.0", "copyleft", "[Mozilla] Public License Version [2].0"),
    ("GPL-2.0", "copyleft", "[GNU] General Public License Version [2], June [1991]"),
    ("GPL-3.0", "copyleft", "[GNU] General Public License Version [3], 29 June [2007]"),
    (
        "LGPL-2.1",
        "copyleft",
        "GNU [Lesser] General Public License Version [2.1], February [1999]",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        "GNU [Lesser] General Public License Version [3], 29 June [2007]",
    ),
    (
        "AGPL-3.0",
        "copyleft",
        "GNU [Affero] General Public License Version [3], 19 November [2007]",
    ),
)

_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("MIT", "permissive", "Released under the [MIT] License"),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_NOTICE),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "public-domain", "under [CC0] 1.0 Universal"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights [reserved]"
    ),
    *(
        LicenseTemplate(spdx_id, "copyleft", text.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for text in (_GNU, "licensed under the {name}, version [{version}]")
    ),
    *(
        LicenseTemplate(f"CC-{terms}-{version}", category, text)
        for terms, name, category in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
        for text in (
            f"Licensed under [CC {terms} {version}]",
            f"licensed under a Creative [Commons {name} {version}] License",
        )
    ),
    *(LicenseTemplate(*title) for title in _LICENSE_TITLES),
)

# Stricter licences come first so they win the tie when an SPDX tag names two licences.
_SPDX_TAG_TEMPLATES = tuple(
    LicenseTemplate(spdx_id, category, f"[SPDX]-License-Identifier: [{spdx_id}]")
    for category in reversed(CATEGORIES)
    for spdx_id in sorted(
        {
            template.license
            for template in _TEXT_TEMPLATES
            if template.category == category
        }
    )
)

TEMPLATES = _TEXT_TEMPLATES + _SPDX_TAG_TEMPLATES
