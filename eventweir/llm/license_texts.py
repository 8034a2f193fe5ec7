"""Templates for common licenses: the full text of short licenses, standard headers and one-line notices."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One reference text for a ``license``, which is identified by its SPDX id where it has one."""

    license: str
    text: str


# The published texts and headers, without copyright lines, list numbers and addresses.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# License names as they appear in notices.
_LICENSE_NAMES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
}
_GNU_NAMES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _generate_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("MIT", _MIT)
    yield LicenseTemplate("ISC", _ISC)
    yield LicenseTemplate("BSD-2-Clause", _BSD.format(third_clause=""))
    yield LicenseTemplate("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE))
    yield LicenseTemplate("Apache-2.0", _APACHE_HEADER)
    yield LicenseTemplate("MPL-2.0", _MOZILLA_HEADER)
    yield LicenseTemplate("Unlicense", _UNLICENSE)
    yield LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication")
    yield LicenseTemplate("Proprietary", "All rights reserved")
    for spdx_id, name in _LICENSE_NAMES.items():
        yield LicenseTemplate(spdx_id, f"under the {name}")
        yield LicenseTemplate(spdx_id, f"terms of the {name}")
    for spdx_id, (name, version) in _GNU_NAMES.items():
        yield LicenseTemplate(spdx_id, _GNU_HEADER.format(name=name, version=version))
        yield LicenseTemplate(spdx_id, f"the {name}, version {version}")
    for spdx_id in *_LICENSE_NAMES, *_GNU_NAMES:
        yield LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        yield LicenseTemplate(f"CC-{variant}-4.0", f"under CC {variant} 4.0")
        yield LicenseTemplate(f"CC-{variant}-4.0", f"Creative Commons {full_name} 4.0")


TEMPLATES = tuple(_generate_templates())

# Every template contains one of these keywords, so only the text around them has to be scanned.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "warrant",
    "rights reserved",
    "public domain",
    "creative commons",
    "cc by",
)
# Words, other than numbers, that distinguish closely related licenses.
DISTINGUISHING_WORDS = frozenset(
    "lesser affero library nc nd sa noncommercial noderivatives sharealike".split()
)
