"""Default templates for the licence scan, covering common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text for the licence ``name``. A match needs at least ``min_coverage`` of its words, in order."""

    name: str
    text: str
    min_coverage: float = 0.8


# Standard notices and grants, keyed by SPDX identifier.
_NOTICES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
}

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {title} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version."""

# The title and version of each GNU licence.
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# The abbreviation and full name of each Creative Commons licence.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Licence titles and prefixes used to build one-line notices.
_TITLES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (f"BSD-{clauses}-Clause", f"the BSD {clauses}-Clause License")
        for clauses in (2, 3)
    ),
    *(
        (name, f"the {title}, version {version}")
        for name, (title, version) in _GNU.items()
    ),
    *((f"CC-{short}-4.0", f"CC {short} 4.0") for short in _CREATIVE_COMMONS),
    *(
        (f"CC-{short}-4.0", f"a Creative Commons {long} 4.0")
        for short, long in _CREATIVE_COMMONS.items()
    ),
)
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

# One-line notices require full coverage, because two licences can differ by a single word.
TEMPLATES = (
    *(Template(name, notice) for name, notice in _NOTICES.items()),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    *(
        Template(name, _GNU_NOTICE.format(title=title, version=version))
        for name, (title, version) in _GNU.items()
    ),
    *(
        Template(name, f"{prefix} {title}", 1.0)
        for name, title in _TITLES
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        Template(name, f"SPDX-License-Identifier: {name}", 1.0)
        for name in dict(_TITLES)
    ),
    Template("All-Rights-Reserved", "All rights reserved", 1.0),
)
