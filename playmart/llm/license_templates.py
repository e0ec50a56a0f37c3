"""Default text templates for license detection, keyed by SPDX identifier."""

from __future__ import annotations

# Common aliases for each license.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License 2", "GNU GPL 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License 3", "GNU GPL 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License 3", "AGPLv3"],
    "Unlicense": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
# Creative Commons license types; each is combined with every version in _CC_VERSIONS.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
_NOTICES = (
    "Licensed under {}",
    "This work is licensed under {}",
    "Licensed under the terms of {}",
    "This work is licensed under the terms of {}",
)

# Official license texts or their standard file headers.
_MIT = """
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
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD = """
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
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def common_templates() -> list[tuple[str, str]]:
    """Return (SPDX ID, text) pairs for common license texts, headers and one-line notices."""
    templates = [
        ("MIT", _MIT),
        ("ISC", _ISC),
        ("BSD-2-Clause", _BSD.format(third_clause="")),
        ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
        ("Apache-2.0", _APACHE),
        ("MPL-2.0", _MPL),
        ("Unlicense", _UNLICENSE),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    aliases_by_id = _LICENSE_NAMES | {
        f"CC-{code}-{version}": [f"Creative Commons {name} {version} {scope} License"]
        for code, name in _CC_LICENSES.items()
        for version, scope in _CC_VERSIONS.items()
    }
    for spdx_id, aliases in aliases_by_id.items():
        texts = [
            notice.format(name) for name in (spdx_id, *aliases) for notice in _NOTICES
        ]
        texts.append(f"SPDX-License-Identifier: {spdx_id}")
        if "GPL" in spdx_id:
            name, version = aliases[0].rsplit(" ", 1)
            texts.append(_GNU.format(name=name, version=version))
        templates += [(spdx_id, text) for text in texts]
    return templates
