"""The built-in licence catalogue: full texts of short licences, digests and headers of long ones, and notices."""

from collections.abc import Iterator

PERMISSIVE = "permissive"
PUBLIC_DOMAIN = "public_domain"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
# Ordered from least to most restrictive.
CATEGORIES = (PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED)
PROPRIETARY = "LicenseRef-Proprietary"

# Maps each SPDX identifier to its category and common aliases.
LICENCES = {
    "CC0-1.0": (PUBLIC_DOMAIN, ["CC0", "CC0 1.0 Universal"]),
    "Unlicense": (PUBLIC_DOMAIN, []),
    "0BSD": (PERMISSIVE, ["BSD Zero Clause"]),
    "Apache-2.0": (
        PERMISSIVE,
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2"],
    ),
    "Artistic-1.0-Perl": (PERMISSIVE, []),
    "BSD-2-Clause": (PERMISSIVE, ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": (PERMISSIVE, ["3-Clause BSD", "New BSD"]),
    "CC-BY-4.0": (PERMISSIVE, ["Creative Commons Attribution 4.0 International"]),
    "ISC": (PERMISSIVE, []),
    "MIT": (PERMISSIVE, ["MIT License (MIT)", "Expat"]),
    "AGPL-3.0": (COPYLEFT, ["GNU Affero General Public License, version 3", "AGPLv3"]),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        ["Creative Commons Attribution-ShareAlike 4.0 International"],
    ),
    "GFDL-1.2": (COPYLEFT, ["GNU Free Documentation License, version 1.2"]),
    "GFDL-1.3": (COPYLEFT, ["GNU Free Documentation License, version 1.3"]),
    "GPL-1.0": (COPYLEFT, ["GNU General Public License, version 1"]),
    "GPL-2.0": (
        COPYLEFT,
        [
            "GNU General Public License, version 2",
            "GNU General Public License v2.0",
            "GPLv2",
        ],
    ),
    "GPL-3.0": (
        COPYLEFT,
        [
            "GNU General Public License, version 3",
            "GNU General Public License v3.0",
            "GPLv3",
        ],
    ),
    "LGPL-2.0": (COPYLEFT, ["GNU Library General Public License, version 2"]),
    "LGPL-2.1": (
        COPYLEFT,
        ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    ),
    "LGPL-3.0": (COPYLEFT, ["GNU Lesser General Public License, version 3", "LGPLv3"]),
    "MPL-1.1": (COPYLEFT, ["Mozilla Public License, Version 1.1"]),
    "MPL-2.0": (
        COPYLEFT,
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    "CC-BY-NC-4.0": (
        RESTRICTED,
        ["Creative Commons Attribution-NonCommercial 4.0 International"],
    ),
    "CC-BY-NC-SA-4.0": (
        RESTRICTED,
        ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
    ),
    "CC-BY-ND-4.0": (
        RESTRICTED,
        ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    ),
}

# Prefixes that can precede the licence name in a one-line notice.
NOTICE_PREFIXES = [
    *(
        f"{subject} {verb} under"
        for subject in ("", "This work is", "This project is", "This file is")
        for verb in ("licensed", "released", "distributed")
    ),
    "License:",
    "SPDX-License-Identifier:",
]

# Published licence texts and headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENCE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0": _GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# Fingerprints of long published licences, as computed by ``licences.compute_licence_digests``: the prefix, length and
# SHA-256 of the canonical text. Many copies omit the appendix or use a different header, so there are also entries
# for the text up to the end of its terms and for the text after its header.
LICENCE_DIGESTS = {
    "Apache-2.0": [
        (
            "apachelicensever",
            8264,
            "c25c8425664d67d12d093c218833ba77ff50ea115ce3679293b6934b99556d15",
        ),
        (
            "apachelicensever",
            7419,
            "e89288ed745dd888f6bf44690d35589fd05286b9bbc1ae9c86e4b04c30e2e072",
        ),
        (
            "termsandconditio",
            7362,
            "bd860da1e7ea3d2e02a5072b0a43d0cf446918edbbbc0111e840727e54aa7cd9",
        ),
    ],
    "Artistic-1.0-Perl": [
        (
            "theartisticlicen",
            4832,
            "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
        ),
    ],
    "CC0-1.0": [
        (
            "creativecommonsl",
            5568,
            "12b5b1abe3be91764e6578961c58159ee69967dbcfc2b2c9947899a2e9243c40",
        ),
    ],
    "GFDL-1.2": [
        (
            "gnufreedocumenta",
            16237,
            "58d50930895969f1898c4e9771aa6adea32a97c2d2bab5331a7d57ccf616996c",
        ),
        (
            "preamblethepurpo",
            16049,
            "789ef55b7ff4231dac6f8e5d99c3d367eadafb72153f993104dc042267e1844e",
        ),
    ],
    "GFDL-1.3": [
        (
            "gnufreedocumenta",
            18249,
            "0a6cf0bad6a3836235c118b86a00d20c6f98ce73985e0567bc53e8be2179f503",
        ),
        (
            "preamblethepurpo",
            18092,
            "1f55ea0340871937f6909f085b6a8c57ffb0e8e443bcc5bdfe9bf6c7f97117e6",
        ),
    ],
    "GPL-1.0": [
        (
            "gnugeneralpublic",
            9651,
            "7911d792fee22546f1b8f1dc590ebf29510889cff677fda28d2468bdc9d31626",
        ),
        (
            "gnugeneralpublic",
            7753,
            "0bfda72425d4d18951679213413e15feb4740a4cc9cf06a7337bdb7441d84a42",
        ),
        (
            "preamblethelicen",
            7570,
            "d8f85e33639d92ca32d146e86c226e232da736ff304a8434f47440308c7f26f9",
        ),
    ],
    "GPL-2.0": [
        (
            "gnugeneralpublic",
            14092,
            "3fc7b13095c99dafe1f1f169b73727d69fea81dd252a6588f252cb9b3a2169bb",
        ),
        (
            "gnugeneralpublic",
            11955,
            "fd809f3a3e138e7517a795941a4f995db4c78ed173fb4694c31b0c4a731ed2ef",
        ),
        (
            "preamblethelicen",
            11772,
            "c0a1aec281ab0b9966c26f618e84bd79358d6d5087b45024f00587b6a4526f45",
        ),
    ],
    "GPL-3.0": [
        (
            "gnugeneralpublic",
            27633,
            "46e4cadc1652e59fbf6969f33b6f7f6dbd25778fa399dc721acbe60a9bab3caf",
        ),
        (
            "gnugeneralpublic",
            25664,
            "13ec7c8cc19fe88d666a5b6a85f152f1f4dbcb9c4e34b239e4eeabb847475ef2",
        ),
        (
            "preamblethegnuge",
            25525,
            "d7ffc50aa222a522004bfcd8439b4046c72c1b9c45493d229f415f3376b7924a",
        ),
    ],
    "LGPL-2.0": [
        (
            "gnulibrarygenera",
            19893,
            "a969f06e5c1effa5edb5c0530bd15198fd70cf24d93c6802483a34dab5d267a2",
        ),
        (
            "gnulibrarygenera",
            18375,
            "8c4c8e6b295f20556cc0d2ba4e2515eaeb128a58a932bcbe2a6ba36cbbdfcdb2",
        ),
        (
            "preamblethelicen",
            18087,
            "0b50c620b75a8e08c2a152d99b5c6347bf67dd379246eb74eb84df7880b38c90",
        ),
    ],
    "LGPL-2.1": [
        (
            "gnulessergeneral",
            20776,
            "0609b65a851c6bda25d78660c1f72620d2cf9247062f2db8fef6f0808b92bada",
        ),
        (
            "gnulessergeneral",
            19260,
            "b5b7f0e53b5d0cb31166db6eec298f0b28e1ec7da63eea32aec6d5e74df8b516",
        ),
        (
            "preamblethelicen",
            18938,
            "0c721ecd7bc6f72b92513b3411fe2e7938ff365ecd3391401153f47327c450d9",
        ),
    ],
    "LGPL-3.0": [
        (
            "gnulessergeneral",
            5853,
            "f04e0b60df85ad7b5b7d513fda7476fc17ed2923159e4fec86a3a416412bf0aa",
        ),
        (
            "thisversionofthe",
            5708,
            "7970a5d87cdedcd7e68a9145f4bf420851c8b45ee69216d66e35c3fc955c459a",
        ),
    ],
    "MPL-1.1": [
        (
            "mozillapubliclic",
            18580,
            "567066a5e39314ef9d4b21c75bed45c67a3b29bd3a6e39fc93b2fe0c28ac91b0",
        ),
    ],
    "MPL-2.0": [
        (
            "mozillapubliclic",
            11884,
            "d78106358431999a48dca95abf4f02bdf253d628a8b6360d97cb51cbf9a7a5b7",
        ),
    ],
}


def iter_known_digests() -> Iterator[tuple[str, str, str, int, str]]:
    """Yield ``(licence, category, prefix, length, digest)`` for each variant of each long licence."""
    return (
        (licence, LICENCES[licence][0], *variant)
        for licence, variants in LICENCE_DIGESTS.items()
        for variant in variants
    )


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(licence, category, text)`` for each notice, and for each licence text with and without a title."""
    for licence, (category, aliases) in LICENCES.items():
        names = [licence, *aliases]
        names += [f"{name} License" for name in names if "License" not in name]
        names += [f"the {name}" for name in names]
        yield from (
            (licence, category, f"{prefix} {name}")
            for prefix in NOTICE_PREFIXES
            for name in names
        )
        if licence in LICENCE_TEXTS:
            yield from (
                (licence, category, f"{title}\n{LICENCE_TEXTS[licence]}")
                for title in ("", *names)
            )
