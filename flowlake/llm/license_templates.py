"""License text templates for common licenses, labeled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license. A license may have multiple templates."""

    license: str
    text: str


_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_GNU_VERSIONS = {
    ("GPL", "General"): ("2.0", "3.0"),
    ("LGPL", "Lesser General"): ("2.1", "3.0"),
    ("AGPL", "Affero General"): ("3.0",),
}

# License names as they appear in one-line notices.
_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (f"{family}-{version}", name)
        for (family, title), versions in _GNU_VERSIONS.items()
        for version in versions
        for name in (
            f"the GNU {title} Public License, version {version}",
            f"the {family} v{version}",
        )
    ),
    *(
        (f"CC-{kind}-{version}", f"{name} {version}")
        for kind in _CC_KINDS
        for version in ("3.0", "4.0")
        for name in (
            f"CC {kind}",
            " ".join(["a Creative Commons", *map(_CC_TERMS.get, kind.split("-"))]),
        )
    ),
)

# Standard full texts for short licenses and standard file headers for long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

TEMPLATES = (
    *(LicenseTemplate(spdx_id, f"Licensed under {name}") for spdx_id, name in _NAMES),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD.format(clause="")),
    LicenseTemplate("BSD-3-Clause", _BSD.format(clause=_NO_ENDORSEMENT)),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("MPL-2.0", _MPL_HEADER),
    LicenseTemplate("Unlicense", _UNLICENSE),
    *(
        LicenseTemplate(
            f"{family}-{version}-or-later",
            _GNU_HEADER.format(name=title, version=version),
        )
        for (family, title), versions in _GNU_VERSIONS.items()
        for version in versions
    ),
)
