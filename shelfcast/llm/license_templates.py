"""Default licence names and standard notices used for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for ``label``. A phrase must match in full; a notice may be edited or truncated."""

    label: str
    text: str
    is_phrase: bool = False


# Phrases that identify a licence family or reserve all rights.
FAMILY_PHRASES = (
    Template("cc-by", "cc by", is_phrase=True),
    Template("gpl", "general public license", is_phrase=True),
    Template("reserved", "all rights reserved", is_phrase=True),
)

# Phrases that identify a specific licence.
NAME_PHRASES = (
    Template("agpl", "Affero General Public License", is_phrase=True),
    Template("apache-2.0", "Apache License, Version 2.0", is_phrase=True),
    Template("apache-2.0", "Apache License 2.0", is_phrase=True),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0", is_phrase=True),
    Template("bsd-2-clause", "BSD 2-Clause", is_phrase=True),
    Template("bsd-3-clause", "BSD 3-Clause", is_phrase=True),
    Template("cc-by", "Creative Commons Attribution", is_phrase=True),
    Template("cc-by-nc", "CC BY-NC", is_phrase=True),
    Template("cc-by-nd", "CC BY-ND", is_phrase=True),
    Template("cc-by-sa", "CC BY-SA", is_phrase=True),
    Template("cc0-1.0", "CC0 1.0", is_phrase=True),
    Template("gpl-2.0", "GNU General Public License, version 2", is_phrase=True),
    Template("gpl-3.0", "GNU General Public License, version 3", is_phrase=True),
    Template("lgpl", "Lesser General Public License", is_phrase=True),
    Template("mit", "MIT License", is_phrase=True),
    Template("mit", "SPDX-License-Identifier: MIT", is_phrase=True),
    Template("mpl-2.0", "Mozilla Public License, version 2.0", is_phrase=True),
)

_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for
    more details."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

# The standard file header notices published for these licences.
NOTICES = (
    Template(
        "agpl",
        _GNU_NOTICE.format(
            work="program", name="Affero General Public License", version="3"
        ),
    ),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    Template("bsd-2-clause", _BSD_TERMS),
    Template(
        "bsd-3-clause",
        f"""{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ),
    Template(
        "gpl-2.0",
        _GNU_NOTICE.format(work="program", name="General Public License", version="2"),
    ),
    Template(
        "gpl-3.0",
        _GNU_NOTICE.format(work="program", name="General Public License", version="3"),
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "lgpl",
        _GNU_NOTICE.format(
            work="library", name="Lesser General Public License", version="2.1"
        ),
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
        above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    ),
    Template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = FAMILY_PHRASES + NAME_PHRASES + NOTICES
