"""Reference texts and standard notices for common licenses, keyed by SPDX identifier.

Longer licenses are stored verbatim in `full_licenses`. They are reference data for matching, not
the license terms of this library.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_TEMPLATE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD_TEMPLATE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

FULL_TEXTS = {
    "MIT": MIT,
    "ISC": _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
    "0BSD": _ISC_TEMPLATE.format(condition=""),
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# GNU license names and versions, and the terms that make up Creative Commons license names.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Phrases that precede the license name in a one-line notice.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")


def iter_license_variants() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for known license texts, headers and one-line notices."""
    for spdx_id, text in FULL_TEXTS.items():
        for title in (
            "",
            f"{spdx_id} License",
            f"The {spdx_id} License",
            f"The {spdx_id} License ({spdx_id})",
        ):
            yield spdx_id, f"{title}\n{text}"
    for file in files(__package__).joinpath("full_licenses").iterdir():
        spdx_id = file.name.removesuffix(".txt")
        text = file.read_text("utf-8")
        yield spdx_id, text
        # The appendix after the terms only explains how to apply them and is often omitted.
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end_marker:
            yield from ((spdx_id, terms), (spdx_id, terms + end_marker))
    for spdx_id, header in _iter_license_headers():
        yield spdx_id, header
        yield spdx_id, header.split("\n\n")[0]
    for spdx_id, title in _iter_license_titles():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        articles = ("", "the", "a") if title.endswith("License") else ("", "the")
        for prefix_parts in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, articles):
            yield spdx_id, " ".join([*prefix_parts, title])
    yield ALL_RIGHTS_RESERVED, "All rights reserved."


def _iter_license_headers() -> Iterator[tuple[str, str]]:
    yield "Apache-2.0", _APACHE_HEADER
    yield "MPL-2.0", _MOZILLA_HEADER
    for short_name, (full_name, versions) in _GNU_LICENSES.items():
        for version in versions:
            header = _GNU_HEADER.format(name=full_name, version=version)
            yield f"{short_name}-{float(version)}-or-later", header


def _iter_license_titles() -> Iterator[tuple[str, str]]:
    yield from ((spdx_id, f"{spdx_id} License") for spdx_id in FULL_TEXTS)
    yield "Apache-2.0", "Apache License, Version 2.0"
    yield "Apache-2.0", "Apache License 2.0"
    yield "MPL-2.0", "Mozilla Public License, Version 2.0"
    yield "CC0-1.0", "CC0 1.0"
    for short_name, (full_name, versions) in _GNU_LICENSES.items():
        for version in versions:
            yield f"{short_name}-{float(version)}-only", f"{full_name}, version {version}"
            yield f"{short_name}-{float(version)}-only", f"{short_name}v{version}"
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        expanded_terms = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        yield f"CC-{terms}-4.0", f"CC {terms} 4.0"
        yield f"CC-{terms}-4.0", f"Creative Commons {expanded_terms} 4.0 International License"
