"""Templates for the names, standard notices and short full texts of common public licenses."""

from pathlib import Path
from typing import NamedTuple

NAME, NOTICE, FULL_TEXT = "name", "notice", "text"
TEMPLATE_FILE_SUFFIX = ".template.txt"


class LicenseTemplate(NamedTuple):
    """Markup that identifies the license ``label``; ``kind`` indicates how strong the evidence of a match is."""

    label: str
    kind: str
    markup: str


def load_templates(folder: str) -> list[LicenseTemplate]:
    """Load full-text license templates from the ``<label>.template.txt`` files in a local folder."""
    files = sorted(
        file
        for file in Path(folder).iterdir()
        if file.name.endswith(TEMPLATE_FILE_SUFFIX)
    )
    return [
        LicenseTemplate(
            file.name.removesuffix(TEMPLATE_FILE_SUFFIX).lower(),
            FULL_TEXT,
            file.read_text("utf-8"),
        )
        for file in files
    ]


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _var(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


GRANT_MARKUP = f"{_var('verb', 'licensed|released|distributed|published|available')} under {_optional('the terms of')}"
GRANT_MARKUP += _optional(_var("article", "the|a|an"))
COPYRIGHT_MARKUP = _optional(f"Copyright {_var('holder', '.{1,40}')}")
PARTY_MARKUP = _var("party", ".{1,20}")
WORK_MARKUP = _var("work", "software|materials|work")

MIT_MARKUP = f"""{_optional("MIT License")} {COPYRIGHT_MARKUP}
Permission is hereby granted, free of charge, to any person obtaining a copy of {_var("subject", ".{1,20}")}
to deal in the {WORK_MARKUP} without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the {WORK_MARKUP}, and to permit persons to whom
the {WORK_MARKUP} {_var("verb", "is|are")} furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
included in all copies or substantial portions of the {WORK_MARKUP}.
THE {WORK_MARKUP} {_var("verb", "is|are")} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{_var("term", "NONINFRINGEMENT|NON-INFRINGEMENT")}. IN NO EVENT SHALL {PARTY_MARKUP} BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE {WORK_MARKUP} OR THE USE OR OTHER DEALINGS IN THE {WORK_MARKUP}."""

ISC_MARKUP = f"""{_optional("ISC License")} {COPYRIGHT_MARKUP}
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {PARTY_MARKUP} {_var("verb", "DISCLAIMS|DISCLAIM")} ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
{PARTY_MARKUP} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = f"""{COPYRIGHT_MARKUP}
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
{_optional("1.")} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_ENDORSEMENT = f"""
{_optional("3.")} Neither the name of {PARTY_MARKUP} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {PARTY_MARKUP} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL {PARTY_MARKUP} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = f"""(the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at {_var("address", ".{1,12}")}
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""

# GNU licenses as (label, prefix of "General Public License", accepted version spellings).
GNU_LICENSES = (
    ("gpl-2.0", "", "2|2.0|v2|v2.0"),
    ("gpl-3.0", "", "3|3.0|v3|v3.0"),
    ("lgpl-2.1", "Lesser", "2.1|v2.1"),
    ("lgpl-3.0", "Lesser", "3|3.0|v3|v3.0"),
    ("agpl-3.0", "Affero", "3|3.0|v3|v3.0"),
)
# Creative Commons licenses as (abbreviation, full name).
CREATIVE_COMMONS_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)


def _gnu_notice(variant: str, versions: str) -> str:
    publisher_clause = _optional(
        f"as published by the Free Software Foundation, {_optional('either')}"
    )
    name = f"{_optional('GNU')} {variant} General Public License"
    return f"under {_optional('the terms of')} the {name} {publisher_clause} {_optional('version')} {_var('version', versions)}"


NAME_TEMPLATES = (
    LicenseTemplate("mit", NAME, "MIT License"),
    LicenseTemplate("apache", NAME, "Apache License"),
    LicenseTemplate("gpl", NAME, "General Public License"),
)
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", FULL_TEXT, MIT_MARKUP),
    LicenseTemplate("isc", FULL_TEXT, ISC_MARKUP),
    LicenseTemplate("bsd-2-clause", FULL_TEXT, BSD_CONDITIONS + BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", FULL_TEXT, BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER
    ),
    LicenseTemplate("mit", NOTICE, f"{GRANT_MARKUP} MIT License"),
    LicenseTemplate(
        "apache-2.0",
        NOTICE,
        f"{GRANT_MARKUP} Apache License, {_optional('Version')} 2.0 {_optional(APACHE_HEADER)}",
    ),
    LicenseTemplate(
        "mpl-2.0",
        NOTICE,
        f"the terms of the Mozilla Public License, {_var('version', 'v.|version')} 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0-1.0", NOTICE, f"CC0 1.0 {_optional('Universal')}"),
    *(
        LicenseTemplate(label, NOTICE, _gnu_notice(variant, versions))
        for label, variant, versions in GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            f"cc-{short_name}-{version}",
            NOTICE,
            f"{_var('terms', f'CC {short_name}|Creative Commons {full_name}')} {version}",
        )
        for short_name, full_name in CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
    ),
)
DEFAULT_TEMPLATES = (
    *NAME_TEMPLATES,
    *LICENSE_TEMPLATES,
    *(
        LicenseTemplate(label, NOTICE, f"SPDX-License-Identifier: {label}")
        for label in dict.fromkeys(template.label for template in LICENSE_TEMPLATES)
    ),
    LicenseTemplate("all-rights-reserved", NOTICE, "All rights reserved."),
)
