"""Templates for detecting common licenses: full texts, standard headers and short notices.

The ``licenses`` directory contains the official texts of the longer licenses, named by SPDX identifier. They are used
only as search patterns, and none of them applies to this library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``license`` is the SPDX identifier, if one exists."""

    license: str
    category: str
    text: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

PROPRIETARY_LICENSE_ID = "LicenseRef-Proprietary"

# Keywords that, along with the version, distinguish related licenses. A match must include its license's qualifiers.
QUALIFIERS = frozenset(
    "lesser library affero nc nd sa noncommercial noderivs noderivatives sharealike".split()
)

# Short license texts and their component clauses.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software"""
_MIT = f"""{_MIT_GRANT}, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice shall be included in all copies or substantial
    portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met"""
_BSD_TWO_CLAUSES = f"""{_BSD_GRANT}: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """nor the names of its contributors may be used to endorse or promote products derived from this
    software without specific prior written permission."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following restrictions"""

# Short notices and standard headers.
_LICENSE_TEXTS = {
    ("CC0-1.0", "public-domain"): (
        "CC0 1.0 Universal",
        "under CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    ("Unlicense", "public-domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("MIT", "permissive"): ("under the MIT License", _MIT_GRANT, _MIT),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "under the Apache 2.0 License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "permissive"): (
        "BSD 2-Clause License",
        _BSD_GRANT,
        _BSD_TWO_CLAUSES,
    ),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause License",
        _BSD_THIRD_CLAUSE,
        f"{_BSD_TWO_CLAUSES} Neither the name of the copyright holder {_BSD_THIRD_CLAUSE}",
    ),
    ("ISC", "permissive"): ("under the ISC License", _ISC_GRANT),
    ("Zlib", "permissive"): ("under the zlib License", _ZLIB_GRANT),
    ("Artistic-1.0-Perl", "permissive"): ("under the same terms as Perl itself",),
    ("MPL-1.1", "copyleft"): ("Mozilla Public License Version 1.1",),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    (PROPRIETARY_LICENSE_ID, "proprietary"): ("All rights reserved",),
}

# GNU licenses: title -> (abbreviation, versions).
_GNU = {
    "General Public License": ("GPL", ("1.0", "2.0", "3.0")),
    "Library General Public License": ("LGPL", ("2.0",)),
    "Lesser General Public License": ("LGPL", ("2.0", "2.1", "3.0")),
    "Affero General Public License": ("AGPL", ("3.0",)),
    "Free Documentation License": ("GFDL", ("1.1", "1.2", "1.3")),
}

# Creative Commons licenses: code -> (category, *names). All share the same versions.
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-ND": ("no-derivatives", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC": ("non-commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non-commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (
        "non-commercial",
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
}
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


@cache
def common_licenses() -> tuple[LicenseTemplate, ...]:
    """Return all built-in license templates."""
    templates = []
    for (license_id, category), variants in (
        *_LICENSE_TEXTS.items(),
        *_generate_gnu_texts(),
        *_generate_creative_commons_texts(),
    ):
        file = files(__package__) / "licenses" / f"{license_id}.txt"
        full_text = [file.read_text(encoding="utf-8")] if file.is_file() else []
        texts = (*variants, f"License-Identifier: {license_id}", *full_text)
        templates += (LicenseTemplate(license_id, category, text) for text in texts)
    return tuple(dict.fromkeys(templates))


def _generate_gnu_texts() -> Iterator[tuple[tuple[str, str], list[str]]]:
    for title, (abbrev, versions) in _GNU.items():
        for version in versions:
            header = f"GNU {title} as published by the Free Software Foundation; either version {version}"
            notices = (
                f"GNU {title}, version {version}",
                f"GNU {title} v{version}",
                f"under the {abbrev}v{version}",
            )
            yield (f"{abbrev}-{version}", "copyleft"), [header, *notices]


def _generate_creative_commons_texts() -> Iterator[tuple[tuple[str, str], list[str]]]:
    for code, (category, *names) in _CREATIVE_COMMONS.items():
        titles = [
            f"CC {code}",
            f"creativecommons.org/licenses/{code}",
            *(f"Creative Commons {name}" for name in names),
        ]
        for version in _CREATIVE_COMMONS_VERSIONS:
            yield (f"CC-{code}-{version}", category), [
                f"{title} {version}" for title in titles
            ]
