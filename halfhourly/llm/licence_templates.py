"""Templates for common licences, by SPDX identifier, using the officially published text.

Long licences are stored verbatim in ``licence_texts``, in files named by identifier. These texts
are reference data for licence detection and do not describe this library's own licence.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
"""
_ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
"""
_APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version.
"""
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.
"""

# The variant and version in the title of each GNU licence.
_GNU_LICENCES = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
# The short and long names of the Creative Commons 4.0 licences.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Licence names and common prefixes used to build one-line notice templates.
_LICENCE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    *(
        (spdx_id, f"the GNU {kind} Public License, version {version}")
        for spdx_id, (kind, version) in _GNU_LICENCES.items()
    ),
    *(
        (f"CC-{short_name}-4.0", f"CC {short_name} 4.0")
        for short_name in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{short_name}-4.0",
            f"a Creative Commons {long_name} 4.0 International License",
        )
        for short_name, long_name in _CREATIVE_COMMONS.items()
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
]
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]


def load_templates(directory: Traversable) -> list[tuple[str, str]]:
    """Load a template from each ``<identifier>.txt`` file in a directory (SPDX licence list layout)."""
    text_files = (file for file in directory.iterdir() if file.name.endswith(".txt"))
    return sorted(
        (file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in text_files
    )


_TEXT_TEMPLATES = [
    *load_templates(files(__package__) / "licence_texts"),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_TERMS),
    ("ISC", _ISC_GRANT),
    ("ISC", _ISC_GRANT + _ISC_TERMS),
    ("BSD-2-Clause", _BSD_GRANT + _BSD_TERMS),
    ("BSD-3-Clause", _BSD_GRANT + _BSD_THIRD_CLAUSE + _BSD_TERMS),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", _APACHE_GRANT + _APACHE_TERMS),
    ("MPL-2.0", _MOZILLA_NOTICE),
    *(
        (spdx_id, _GNU_GRANT.format(kind=kind, version=version))
        for spdx_id, (kind, version) in _GNU_LICENCES.items()
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (spdx_id, f"{prefix} {name}.")
        for spdx_id, name in _LICENCE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
]
TEMPLATES = _TEXT_TEMPLATES + [
    (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id in dict(_TEXT_TEMPLATES)
]
