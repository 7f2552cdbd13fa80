"""Wordings of licence notices.

They come from the published licence texts, the headers that the licences tell
authors to use, and statements such as "released under the ..." with the names
that licences go by. Each wording has deciding words: the name, variant and version
that tell its licence from others with nearly the same text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class Notice(NamedTuple):
    license: str
    text: str
    deciding: tuple[str, ...]  # phrases of ``text``


_VERBS = ("", "licensed ", "released ", "distributed ", "available ", "published ")
_UNDER = ("under the", "under a", "under", "under the terms of the", "subject to the terms of the")
_NAMES = {
    "Apache": ("Apache License", "Apache Software License"),
    "Apache-2.0": (
        "Apache License, Version 2.0", "Apache License Version 2", "Apache License 2.0", "Apache License v2.0", "Apache License v2",
        "Apache 2.0 License", "Apache 2 License", "Apache Software License 2.0", "Apache Software License, Version 2.0", "Apache-2.0 License",
    ),
    "BSD": ("BSD License", "BSD-style License"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "BSD-2-Clause License", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "BSD-3-Clause License", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "BSL-1.0": ("Boost Software License",),
    "CC0-1.0": ("CC0 1.0", "CC0 License", "Creative Commons Zero", "Creative Commons CC0"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License v. 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT/X11 License", "Expat License"),
    "MPL": ("Mozilla Public License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "Mozilla Public License, v. 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0"),
    "OFL-1.1": ("SIL Open Font License",),
}
_GNU = {
    "GPL": (("General",), ("1", "2", "3")),
    "LGPL": (("Lesser General", "Library General"), ("2", "2.1", "3")),
    "AGPL": (("Affero General",), ("3",)),
}
_CC_PARTS = {
    "SA": ("ShareAlike", "Share Alike", "Share-Alike"),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works"),
}
_BSD_START = "Redistribution and use in source and binary forms"
_BSD_2 = (
    f"{_BSD_START}, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTS = "All advertising materials mentioning features or use of this software must display the following acknowledgement"
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_TEXTS = (
    Notice("Apache-2.0", "Apache License Version 2.0, January 2004", ("Apache License Version 2.0, January 2004",)),
    Notice("BSD", _BSD_START, (_BSD_START,)),
    Notice("BSD", "Use of this source code is governed by a BSD-style license", ("governed by a BSD-style license",)),
    Notice("BSD-2-Clause", _BSD_2, (_BSD_START, "Redistributions in binary form")),
    Notice("BSD-3-Clause", f"{_BSD_2} {_BSD_NAMES}", (_BSD_START, "Redistributions in binary form", "Neither the name")),
    Notice("BSD-4-Clause", f"{_BSD_2} {_BSD_ADVERTS}", (_BSD_START, "Redistributions in binary form", "All advertising materials")),
    Notice("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", ("person or organization obtaining a copy",)),
    Notice("CC0-1.0", "has waived all copyright and related or neighboring rights to this work", ("waived all copyright and related or neighboring rights",)),
    Notice("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies", ("with or without fee is hereby granted, provided that",)),
    Notice("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED AS IS", ("with or without fee is hereby granted. THE SOFTWARE IS PROVIDED",)),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ("to any person obtaining a copy of this software",)),
    Notice("Unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Notice("Zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software", ("In no event will the authors be held liable",)),
)


def _names() -> Iterator[tuple[str, str]]:
    """Licences and the names they go by in statements."""
    for license, names in _NAMES.items():
        yield from ((license, name) for name in names)
    for short, (kinds, versions) in _GNU.items():
        full = [f"GNU {kind} Public License" for kind in kinds] + [f"{kind} Public License" for kind in kinds]
        brackets = [f"{name} ({short})" for name in full]
        yield from ((short, name) for name in [*full, f"GNU {short}", short])
        for version in versions:
            license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            for number in {version, license.rpartition("-")[2]}:
                for name in [*full, *brackets, f"GNU {short}", short]:
                    yield from ((license, f"{name} {v}{number}") for v in ("", "v", "version ", "v. "))
                    yield license, f"version {number} of the {name}"
                yield from ((license, f"{start}{short}{v}{number}") for start in ("", "GNU ") for v in ("v", "-"))
    for kinds in ((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND")):
        short = "-".join(["BY", *kinds])
        full = ["Creative Commons " + "-".join(["Attribution", *parts]) for parts in product(*[_CC_PARTS[k] for k in kinds])]
        for name in [*full, f"CC {short}", f"CC-{short}"]:
            yield f"CC-{short}", f"{name} License"
            yield from ((f"CC-{short}-{v}", f"{name} {v}") for v in ("1.0", "2.0", "2.5", "3.0", "4.0"))
        yield from ((f"CC-{short}-{v}", f"CC-{short}-{v}") for v in ("1.0", "2.0", "2.5", "3.0", "4.0"))


def _gnu_headers() -> Iterator[Notice]:
    """Headers and titles that name the version apart from the licence."""
    for short, (kinds, versions) in _GNU.items():
        for kind, version in product(kinds, versions):
            license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            name = f"GNU {kind} Public License"
            header = f"under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License"
            yield Notice(license, header, (name, f"version {version}"))
            yield Notice(license, header.replace("either ", ""), (name, f"version {version}"))
            months = {"1": "February 1989", "2": "June 1991", "2.1": "February 1999", "3": "June 2007" if short != "AGPL" else "November 2007"}
            yield Notice(license, f"{name} Version {version}, {months[version]}", (f"{name} Version {version}",))


def known_notices(least_words: int) -> tuple[Notice, ...]:
    """All wordings of at least ``least_words`` words."""
    named = {(license, spelled) for license, name in _names() for spelled in (name, name.replace("License", "Licence"))}
    stated = [Notice(license, f"{verb}{under} {name}", (name,)) for license, name in sorted(named) for verb in _VERBS for under in _UNDER]
    return tuple(n for n in (*_TEXTS, *_gnu_headers(), *stated) if len(n.text.split()) >= least_words)
