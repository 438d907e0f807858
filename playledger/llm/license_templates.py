"""Text templates for common licenses and license notices, by SPDX identifier where available.

Long license texts are often quoted without their later clauses, so their prefixes are templates
too. Multi-page licenses are matched by their dated titles and standard notices.
"""

from __future__ import annotations

from typing import NamedTuple

# Match ranks, strongest first: license text, a mention by name, then "all rights reserved".
WORDING, MENTION, FALLBACK = range(3)


class LicenseTemplate(NamedTuple):
    """License ``text`` to fuzzy-match, with ``required`` name and version phrases to match exactly."""

    license: str
    category: str
    text: str
    required: tuple[str, ...] = ()
    rank: int = WORDING


_NO_LICENSE = "All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The
Software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness."""

_ISC_REMAINDER = """In no event shall the author be liable for any special, direct, indirect, or
consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether
in an action of contract, negligence or other tortious action, arising out of or in connection with
the use or performance of this software."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed."""

_BSD_REMAINDER = """In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,
procurement of substitute goods or services; loss of use, data, or profits; or business
interruption) however caused and on any theory of liability, whether in contract, strict liability,
or tort (including negligence or otherwise) arising in any way out of the use of this software, even
if advised of the possibility of such damage."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_REMAINDER = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "as is" basis,
without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_UNLICENSE_REMAINDER = """In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law. The software is provided "as is", without
warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors
be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the software or the use or other dealings in
the software. For more information, please refer to <https://unlicense.org/>"""

_MPL_2_0 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_MPL_2_0_REMAINDER = "http://mozilla.org/MPL/2.0/."

_MPL_1_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1
(the "License"); you may not use this file except in compliance with the License. You may obtain a
copy of the License at"""

_ARTISTIC = """The intent of this document is to state the conditions under which a Package may be
copied, such that the Copyright Holder maintains some semblance of artistic control over the
development of the package"""

_GFDL = """Permission is granted to copy, distribute and/or modify this document under the
terms of the {name}, Version {version} or any later version published by the Free Software
Foundation"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_GNU_REMAINDER = """This {work} is distributed in the hope that it will be useful, but without any
warranty; without even the implied warranty of merchantability or fitness for a particular purpose.
See the {name} for more details. You should have received a copy of the {name} along with this
{work}. If not, {address}."""

_GNU_ADDRESSES = (
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA "
    "02110-1301 USA",
)

# Identifier, name, version and date of the GNU licenses.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "1", "February 1989"),
    ("GPL", "GNU General Public License", "2", "June 1991"),
    ("GPL", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GFDL", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL", "GNU Free Documentation License", "1.3", "3 November 2008"),
)

# Abbreviation, name and category of the Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_text_variants(prefix: str, *remainders: str) -> list[str]:
    return [prefix, *(f"{prefix} {remainder}" for remainder in remainders)]


def _templates() -> list[LicenseTemplate]:
    templates = []

    def add_license(
        identifier: str, category: str, texts: list[str], *required: str
    ) -> None:
        templates.extend(
            LicenseTemplate(identifier, category, text, required) for text in texts
        )
        # Omit the leading "SPDX", or the bare tag would fuzzy-match templates with short identifiers.
        tag = f"License-Identifier: {identifier}"
        templates.append(LicenseTemplate(identifier, category, tag, (tag,), MENTION))

    def add_mention(text: str, *required: str) -> None:
        """Add a mention template for the most recently added license."""
        templates.append(templates[-1]._replace(text=text, required=required))

    def add_title(text: str) -> None:
        templates.insert(
            -1, templates[-1]._replace(text=text, required=(text,), rank=WORDING)
        )

    add_license("MIT", "permissive", [_MIT])
    add_mention("under the MIT License", "MIT License")
    add_license("ISC", "permissive", _build_text_variants(_ISC, _ISC_REMAINDER))
    add_mention("under the ISC License", "ISC License")
    notices = _build_text_variants(_APACHE, _APACHE_REMAINDER)
    add_license("Apache-2.0", "permissive", notices, "Apache License", "Version 2.0")
    add_title("Apache License Version 2.0, January 2004")
    add_mention("under the Apache License, Version 2.0", "Apache License", "2.0")
    add_license("Apache-1.1", "permissive", [])
    add_title("The Apache Software License, Version 1.1")
    add_mention("under the Apache License, Version 1.1", "Apache License", "1.1")
    for num_clauses, conditions in (
        (2, _BSD_CONDITIONS),
        (3, f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    ):
        texts = _build_text_variants(f"{conditions} {_BSD_DISCLAIMER}", _BSD_REMAINDER)
        add_license(f"BSD-{num_clauses}-Clause", "permissive", texts)
        add_mention(
            f"under the BSD {num_clauses}-Clause License", f"BSD {num_clauses}-Clause"
        )
    mpl_name = "Mozilla Public License"
    add_license(
        "MPL-2.0",
        "copyleft",
        _build_text_variants(_MPL_2_0, _MPL_2_0_REMAINDER),
        mpl_name,
        "v. 2.0",
    )
    add_mention(f"under the {mpl_name} 2.0", mpl_name, "2.0")
    add_license("MPL-1.1", "copyleft", [_MPL_1_1], mpl_name, "Version 1.1")
    add_mention(f"under the {mpl_name} 1.1", mpl_name, "1.1")
    add_license("Artistic-1.0", "permissive", [_ARTISTIC])
    add_license(
        "Unlicense",
        "public domain",
        _build_text_variants(_UNLICENSE, _UNLICENSE_REMAINDER),
    )
    add_license("CC0-1.0", "public domain", [])
    add_mention("CC0 1.0 Universal", "CC0 1.0")
    for short_name, name, version, release_date in _GNU_LICENSES:
        remainders = [
            _GNU_REMAINDER.format(name=name, work=work, address=address)
            for work in ("program", "library")
            for address in _GNU_ADDRESSES
        ]
        notices = _build_text_variants(
            _GNU.format(name=name, version=version), *remainders
        )
        if short_name == "GFDL":
            notices = [_GFDL.format(name=name, version=version)]
        add_license(
            f"{short_name}-{float(version)}",
            "copyleft",
            notices,
            name,
            f"version {version}",
        )
        add_title(f"{name} Version {version}, {release_date}")
        add_mention(f"under the {name}, version {version}", name, f"version {version}")
    for short_name, name, category in _CREATIVE_COMMONS_LICENSES:
        for version in ("3.0", "4.0"):
            add_license(f"CC-{short_name}-{version}", category, [])
            add_mention(
                f"under CC {short_name} {version}", f"CC {short_name} {version}"
            )
            add_mention(f"Creative Commons {name} {version}", f"{name} {version}")
    return [
        *templates,
        LicenseTemplate(
            _NO_LICENSE, "restricted", "All rights reserved", rank=FALLBACK
        ),
    ]


TEMPLATES = tuple(_templates())
