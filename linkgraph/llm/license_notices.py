"""Wordings of licenses: short notices, file headers and whole license texts."""

from __future__ import annotations

import pkgutil
from functools import cache

#: Licenses whose whole text is a file in ``license_bodies``.
BODIES = (
    "Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0",
)

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_REST = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:"
)
_BSD_CONDITIONS = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the copyright holder. "
)
_BSD_REST = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_REST = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)
_JSON_CONDITION = "The Software shall be used for Good, not Evil. "
_BOOST_GRANT = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and "
    "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
    "is furnished to do so"
)
_AGPL_SECTION_13 = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this "
    "License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
    "through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding "
    "Source of your version by providing access to the Corresponding Source from a network server at no charge, through some "
    "standard or customary means of facilitating copying of software. This Corresponding Source shall include the "
    "Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant "
    "to the following paragraph. "
)


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """The short notices and file headers of a GNU license."""
    short = f"licensed under the GNU {name}"
    headers = [
        f"This {work} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {name}{terms}"
        for work, stop in (("program", ":"), ("library", ";"))
        for terms in (
            f" as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            f" as published by the Free Software Foundation, version {version}.",
            f" version {version} as published by the Free Software Foundation.",
        )
    ]
    return (f"{short}, version {version}.", f"{short} v{version}.", *headers)


def _eclipse(version: str) -> tuple[str, ...]:
    """The file headers and short notices of an Eclipse license, whose version is written in several ways."""
    header = "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
    return tuple(f"{start} {sign}{version}" for start in (header, "licensed under the Eclipse Public License") for sign in ("", "v", "v. ", "version "))


def _creative_commons() -> dict[str, tuple[str, ...]]:
    names = {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    return {
        f"CC-{short}-{version}": (f"Licensed under CC {short} {version}.", f"licensed under a Creative Commons {name} {version} {region} License")
        for short, name in names.items()
        for version, region in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
    }


#: Notices that projects put into their files, by license.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "available under the MIT License",
        "distributed under the MIT License",
        "under the terms of the MIT License",
        f"{_MIT_GRANT}, subject to the following conditions:",
        f"{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be "
        f"included in all copies or substantial portions of the Software. {_MIT_REST}",
    ),
    "JSON": (
        f"{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be "
        f"included in all copies or substantial portions of the Software. {_JSON_CONDITION}{_MIT_REST}",
    ),
    "MIT-0": (f"{_MIT_GRANT}. {_MIT_REST}",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ),
    "BSD": (_BSD_START,),
    "BSD-2-Clause": (_BSD_START + _BSD_CONDITIONS + _BSD_REST,),
    "BSD-3-Clause": (_BSD_START + _BSD_CONDITIONS + _BSD_NAMES + _BSD_REST,),
    "BSD-4-Clause": (_BSD_START + _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_NAMES.replace("3.", "4.") + _BSD_REST,),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "licensed under the Boost Software License, Version 1.0.",
        _BOOST_GRANT,
    ),
    "EPL-1.0": _eclipse("1.0"),
    "EPL-2.0": _eclipse("2.0"),
    "ISC": (_ISC_GRANT + _ISC_CONDITION, _ISC_GRANT + _ISC_CONDITION + _ISC_REST),
    "0BSD": (f"{_ISC_GRANT}.{_ISC_REST}",),
    "GPL-1.0": _gnu("General Public License", "1"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    **_creative_commons(),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related rights to this work.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}


def _terms(text: str) -> str:
    """A license text without the advice on how to apply it, which quotes notices."""
    return text.split("END OF TERMS AND CONDITIONS")[0]


@cache
def all_notices() -> dict[str, tuple[str, ...]]:
    """:data:`NOTICES` and the whole license texts."""
    bodies = {name: _terms(pkgutil.get_data(__package__, f"license_bodies/{name}.txt").decode()) for name in BODIES}
    # The Affero license has the terms of the GPL but for its name and section 13.
    terms = bodies["GPL-3.0"][bodies["GPL-3.0"].index("TERMS AND CONDITIONS") :]
    before, after = terms.split("13. Use with the GNU Affero General Public License.")
    renamed = [part.replace("GNU General Public", "GNU Affero General Public") for part in (before, after[after.index("14. Revised") :])]
    bodies |= {"GPL-3.0": terms, "AGPL-3.0": _AGPL_SECTION_13.join(renamed)}
    return {name: (*NOTICES.get(name, ()), *([bodies[name]] if name in bodies else [])) for name in {**NOTICES, **bodies}}
