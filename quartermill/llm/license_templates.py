"""Text templates for common licences, labelled by SPDX identifier.

Templates cover each licence's full text, standard notice and name. Long texts are stored verbatim
in the ``license_texts`` directory.
"""

from importlib.resources import files
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class Template(NamedTuple):
    """One text variant of a licence.

    Related licences and versions share most of their text, so a match must also contain all the
    ``keywords`` that appear in this template. Each keyword is a lowercase unigram or bigram.
    """

    license: str
    text: str
    keywords: tuple[str, ...] = ()


_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ADVERTISING = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
"""
_BSD_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage.
"""
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software"""
_MIT_DISCLAIMER = """. The
Software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""
_ISC_DISCLAIMER = """. The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness. In no event
shall the author be liable for any special, direct, indirect, or consequential damages or any
damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of
this software.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software. Permission is granted
to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions: The origin of this software must
not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is
not required. Altered source versions must be plainly marked as such, and must not be misrepresented
as being the original software. This notice may not be removed or altered from any source
distribution.
"""
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)
_UNLICENSE_TERMS = """
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means. In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law. The software is provided "as is", without
warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors
be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the software or the use or other dealings in
the software.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
_GNU_DISCLAIMER = """
This program is distributed in the hope that it will be useful, but without any warranty; without
even the implied warranty of merchantability or fitness for a particular purpose. See the {name} for
more details. You should have received a copy of the {name} along with this program.
"""

# GNU software licences as (SPDX identifier, name, distinguishing keyword, version).
_GNU = [
    ("GPL-1.0", "GNU General Public License", "gnu general", "1"),
    ("GPL-2.0", "GNU General Public License", "gnu general", "2"),
    ("GPL-3.0", "GNU General Public License", "gnu general", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "library general", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "lesser", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "lesser", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "affero", "3"),
]
# Creative Commons licence abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_templates(
    spdx_id: str, name: str, keywords: tuple[str, ...], *texts: str
) -> list[Template]:
    """Build templates from a licence's bundled full text (if any), ``texts`` and name mentions."""
    text_path = files(__package__) / "license_texts" / f"{spdx_id}.txt"
    full_text = [text_path.read_text(encoding="utf-8")] if text_path.is_file() else []
    mentions = [
        f"{prefix} under {name}"
        for prefix in ("Licensed", "Released", "This work is licensed")
    ]
    return [
        Template(spdx_id, text, keywords) for text in (*full_text, *texts, *mentions)
    ]


def _build_all_templates() -> list[list[Template]]:
    bsd_2_clause = _BSD_TERMS + _BSD_DISCLAIMER
    bsd_3_clause = _BSD_TERMS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    bsd_4_clause = _BSD_TERMS + _BSD_ADVERTISING + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    isc, bsd_0_clause = (
        _ISC_GRANT + condition + _ISC_DISCLAIMER for condition in (_ISC_CONDITION, "")
    )
    mit, mit_0 = (
        _MIT_GRANT + condition + _MIT_DISCLAIMER for condition in (_MIT_CONDITION, "")
    )
    affero_title = "GNU Affero General Public License Version 3, 19 November 2007"
    unlicense = _UNLICENSE_NOTICE + _UNLICENSE_TERMS, _UNLICENSE_NOTICE
    mpl_name = "the Mozilla Public License"
    gfdl_name = "the GNU Free Documentation License"
    return [
        _build_templates(
            "0BSD", "the BSD Zero Clause License", ("bsd", "zero"), bsd_0_clause
        ),
        _build_templates(
            "Apache-1.1", "the Apache License, Version 1.1", ("apache", "1.1")
        ),
        _build_templates(
            "Apache-2.0", "the Apache License, Version 2.0", ("apache",), _APACHE_NOTICE
        ),
        _build_templates(
            "Artistic-1.0-Perl", "the Artistic License 1.0", ("artistic", "1.0")
        ),
        _build_templates(
            "BSD-2-Clause", "the BSD 2-Clause License", ("bsd", "2"), bsd_2_clause
        ),
        _build_templates(
            "BSD-3-Clause", "the BSD 3-Clause License", ("bsd", "3"), bsd_3_clause
        ),
        _build_templates(
            "BSD-4-Clause",
            "the BSD 4-Clause License",
            ("4", "advertising"),
            bsd_4_clause,
        ),
        _build_templates("CC0-1.0", "CC0 1.0 Universal", ("cc 0",)),
        _build_templates(
            "GFDL-1.2", f"{gfdl_name}, Version 1.2", ("free documentation", "1.2")
        ),
        _build_templates(
            "GFDL-1.3", f"{gfdl_name}, Version 1.3", ("free documentation", "1.3")
        ),
        _build_templates("ISC", "the ISC License", ("isc",), isc),
        _build_templates("MIT", "the MIT License", ("mit",), mit),
        _build_templates(
            "MIT-0", "the MIT No Attribution License", ("mit", "no attribution"), mit_0
        ),
        _build_templates(
            "MPL-1.1", f"{mpl_name} Version 1.1", ("mozilla", "version 1.1")
        ),
        _build_templates(
            "MPL-2.0", f"{mpl_name} Version 2.0", ("mozilla", "2.0"), _MOZILLA_NOTICE
        ),
        _build_templates(
            "Unlicense", "the Unlicense", ("unlicense", "unencumbered"), *unlicense
        ),
        _build_templates("Zlib", "the zlib License", ("zlib",), _ZLIB),
        *(
            _build_templates(
                spdx_id,
                f"the {name}, version {version}",
                (keyword, f"version {version}"),
                (_GNU_GRANT + _GNU_DISCLAIMER).format(name=name, version=version),
                _GNU_GRANT.format(name=name, version=version),
            )
            for spdx_id, name, keyword, version in _GNU
        ),
        [Template("AGPL-3.0", affero_title, ("affero",))],
        *(
            _build_templates(f"CC-{abbreviation}-{version}", name, (version,))
            for abbreviation, full_name in _CREATIVE_COMMONS.items()
            for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
            for name in (
                f"CC {abbreviation} {version}",
                f"a Creative Commons {full_name} {version} {jurisdiction} License",
            )
        ),
        [Template(ALL_RIGHTS_RESERVED, "All rights reserved.")],
    ]


TEMPLATES = [template for variants in _build_all_templates() for template in variants]
