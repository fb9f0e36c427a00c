"""Text templates for common licences and their notices, labelled with SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    category: str
    text: str


PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"

# Grant clauses from the licence texts, and standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation{choice}."""
_GNU_VERSION_CLAUSES = (
    "; version {} of the License",
    ", either version {} of the License, or (at your option) any later version",
)

# Notice formats for short licence names that would be ambiguous on their own.
_NOTICE_FORMATS = (
    "{} License",
    "License: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "SPDX-License-Identifier: {}",
)
_UNVERSIONED_LICENSES = {
    "0BSD": PERMISSIVE,
    "ISC": PERMISSIVE,
    "MIT": PERMISSIVE,
    "MIT-0": PERMISSIVE,
    "Unlicense": PUBLIC_DOMAIN,
    "Zlib": PERMISSIVE,
}

# (SPDX prefix, category, name, versions) for licences cited by name and version.
_VERSIONED_LICENSES = (
    ("Apache", PERMISSIVE, "Apache License", ("1.1", "2.0")),
    ("BSL", PERMISSIVE, "Boost Software License", ("1.0",)),
    ("EPL", COPYLEFT, "Eclipse Public License", ("1.0", "2.0")),
    ("MPL", COPYLEFT, "Mozilla Public License", ("1.1", "2.0")),
    ("GPL", COPYLEFT, "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", COPYLEFT, "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", COPYLEFT, "GNU Affero General Public License", ("3.0",)),
)
# Creative Commons condition codes and their full names.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}


def _build_notice_templates() -> Iterator[Template]:
    for code, category in _UNVERSIONED_LICENSES.items():
        yield from (
            Template(code, category, fmt.format(code)) for fmt in _NOTICE_FORMATS
        )
    for family, category, name, versions in _VERSIONED_LICENSES:
        for version in versions:
            code = f"{family}-{version}"
            if name.startswith("GNU"):
                clauses = (fmt.format(version) for fmt in _GNU_VERSION_CLAUSES)
                texts = [
                    code,
                    *(
                        _GNU_HEADER.format(name=name, choice=clause)
                        for clause in clauses
                    ),
                ]
            else:
                texts = [fmt.format(code) for fmt in _NOTICE_FORMATS]
            for text in (f"{name}, version {version}", *texts):
                yield Template(code, category, text)
    for code, category in _CREATIVE_COMMONS.items():
        full_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        for version in ("2.0", "3.0", "4.0"):
            for text in (
                f"CC {code} {version}",
                f"Creative Commons {full_name} {version}",
            ):
                yield Template(f"CC-{code}-{version}", category, text)


TEMPLATES = (
    Template("MIT", PERMISSIVE, _MIT),
    Template("ISC", PERMISSIVE, _ISC),
    Template("BSD-2-Clause", PERMISSIVE, _BSD),
    Template("BSD-2-Clause", PERMISSIVE, "BSD 2-Clause"),
    Template("BSD-3-Clause", PERMISSIVE, f"{_BSD} {_NO_ENDORSEMENT}"),
    Template("BSD-3-Clause", PERMISSIVE, "BSD 3-Clause"),
    Template("Apache-2.0", PERMISSIVE, _APACHE),
    Template("MPL-2.0", COPYLEFT, _MOZILLA),
    Template("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
    Template("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal"),
    Template(
        "LicenseRef-PublicDomain", PUBLIC_DOMAIN, "released into the public domain"
    ),
    Template(
        "LicenseRef-PublicDomain", PUBLIC_DOMAIN, "dedicated to the public domain"
    ),
    Template("LicenseRef-AllRightsReserved", PROPRIETARY, "All rights reserved."),
    Template("LicenseRef-AllRightsReserved", PROPRIETARY, "Alle Rechte vorbehalten."),
    Template(
        "LicenseRef-AllRightsReserved", PROPRIETARY, "Todos los derechos reservados."
    ),
    Template("LicenseRef-AllRightsReserved", PROPRIETARY, "Tous droits réservés."),
    *_build_notice_templates(),
)
