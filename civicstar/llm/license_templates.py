"""Statements and notices that announce a licence, by SPDX identifier.

Licences that share wording each have their own template, so that the fullest
match names the right one.
"""

_GNU = (
    "This {work} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {kind} "
    "License as published by the Free Software Foundation{comma} either version {version} of the License, or (at your "
    "option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. {third}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_PORTS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _gnu(version: str, kind: str, work: str = "program") -> str:
    """The notice that the Free Software Foundation recommends for files under a GNU licence."""
    colon, comma = (":", ",") if version == "3" else (";", ";")
    return _GNU.format(work=work, colon=colon, kind=kind, comma=comma, version=version)


# The wording that the licences' stewards recommend for naming or attaching them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied.",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _gnu("3", "General Public")),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _gnu("2", "General Public")),
    (
        "GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
        "published by the Free Software Foundation.",
    ),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", _gnu("3", "Affero General Public")),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", _gnu("3", "Lesser General Public")),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", _gnu("2.1", "Lesser General Public", "library")),
    ("LGPL-2.0", _gnu("2", "Library General Public", "library")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", _BSD.format(third="")),
    (
        "BSD-3-Clause",
        _BSD.format(
            third="Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission. "
        ),
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    # Headings of the full licence texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1."),
]
for _kind, _name in _CREATIVE_COMMONS.items():
    for _version, _port in _PORTS.items():
        TEMPLATES += [
            (f"CC-{_kind}-{_version}", f"Licensed under CC {_kind} {_version}"),
            (f"CC-{_kind}-{_version}", f"licensed under a Creative Commons {_name} {_version} {_port} License"),
        ]
