"""Text templates for detecting common public licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for the license ``label``. A ``verbatim`` template must match in full, without gaps."""

    name: str
    label: str
    text: str
    verbatim: bool = False


def phrase_template(label: str, text: str) -> LicenseTemplate:
    """Create a verbatim template for a short license phrase, using the phrase as the template name."""
    return LicenseTemplate(text, label, text, verbatim=True)


BASE_PHRASES = (
    phrase_template("mit", "under the mit license"),
    phrase_template("apache-2", "apache license version 2"),
    phrase_template("cc-by-nc", "cc by nc"),
)

MORE_PHRASES = (
    phrase_template("mit", "SPDX-License-Identifier: MIT"),
    phrase_template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    phrase_template("bsd-2", "SPDX-License-Identifier: BSD-2-Clause"),
    phrase_template("bsd-3", "SPDX-License-Identifier: BSD-3-Clause"),
    phrase_template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    phrase_template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    phrase_template("gpl-2", "GNU General Public License, version 2"),
    phrase_template("gpl-3", "GNU General Public License, version 3"),
    phrase_template("lgpl", "GNU Lesser General Public License"),
    phrase_template("agpl", "GNU Affero General Public License"),
    phrase_template("mpl-2", "Mozilla Public License Version 2.0"),
    phrase_template("cc-by", "CC BY 4.0"),
    phrase_template("cc-by", "Creative Commons Attribution 4.0"),
    phrase_template("cc-by-sa", "CC BY-SA"),
    phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    phrase_template("cc0", "CC0 1.0 Universal"),
    phrase_template("all-rights-reserved", "All rights reserved"),
)

# Standard license texts and file headers, as published by the license stewards.
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions: The above copyright notice and this
    permission notice shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
    NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
    OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE_2 = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License
    is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
    or implied. See the License for the specific language governing permissions and limitations under
    the License."""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

_GPL = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    General Public License as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version. This program is distributed in the hope that
    it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
    or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""

_MPL_2 = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
    the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear
    in all copies."""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or as
    a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

NOTICES = (
    LicenseTemplate("MIT text", "mit", _MIT),
    LicenseTemplate("Apache 2.0 header", "apache-2", _APACHE_2),
    LicenseTemplate("BSD conditions, two clauses", "bsd-2", _BSD),
    LicenseTemplate("BSD conditions, three clauses", "bsd-3", _BSD + _BSD_THIRD_CLAUSE),
    LicenseTemplate("GPL 2 header", "gpl-2", _GPL.format(version=2)),
    LicenseTemplate("GPL 3 header", "gpl-3", _GPL.format(version=3)),
    LicenseTemplate(
        "LGPL header",
        "lgpl",
        _GPL.format(version=3).replace("General", "Lesser General"),
    ),
    LicenseTemplate(
        "AGPL header",
        "agpl",
        _GPL.format(version=3).replace("General", "Affero General"),
    ),
    LicenseTemplate("MPL 2.0 header", "mpl-2", _MPL_2),
    LicenseTemplate("ISC grant", "isc", _ISC),
    LicenseTemplate("Unlicense grant", "unlicense", _UNLICENSE),
)

TEMPLATES = (*BASE_PHRASES, *MORE_PHRASES, *NOTICES)
