"""Built-in licence templates: common licence names, notice formats and standard texts."""

from pathlib import Path

# A bare "all rights reserved" notice. Applies only when no other licence matches.
PROPRIETARY = "LicenseRef-Proprietary"

# Common licence names, keyed by SPDX identifier.
LICENCE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
    "EPL-2.0": ("Eclipse Public License v2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "Creative Commons CC0 1.0 Public Domain Dedication",
    ),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "Unlicense": ("Unlicense",),
}

# Common notice formats, filled in with each licence name or identifier.
NOTICE_FORMATS = (
    "{name}",
    "Licensed under {name}",
    "Licensed under the {name}",
    "Released under the {name}",
    "Distributed under the terms of the {name}",
    "This work is licensed under the {name}",
    "This project is licensed under the {name}, see the LICENSE file for details",
    "SPDX-License-Identifier: {identifier}",
)

# Grant clauses and standard headers, as published by the licence stewards.
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_NO_ENDORSEMENT_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
STANDARD_TEXTS = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", _BSD_TEXT),
    ("BSD-3-Clause", f"{_BSD_TEXT} {_NO_ENDORSEMENT_CLAUSE}"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    ("GPL-1.0", _GNU_NOTICE.format("General", "1")),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", _GNU_NOTICE.format("General", "2")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", _GNU_NOTICE.format("General", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", _GNU_NOTICE.format("Library General", "2")),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", _GNU_NOTICE.format("Lesser General", "2.1")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", _GNU_NOTICE.format("Lesser General", "3")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", _GNU_NOTICE.format("Affero General", "3")),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (PROPRIETARY, "All rights reserved."),
)

TEMPLATES = STANDARD_TEXTS + tuple(
    (identifier, notice_format.format(name=name, identifier=identifier))
    for identifier, names in LICENCE_NAMES.items()
    for name in names
    for notice_format in NOTICE_FORMATS
)


def read_templates(directory: str) -> tuple[tuple[str, str], ...]:
    """Read additional templates from a local directory of ``<identifier>.txt`` files."""
    files = sorted(Path(directory).glob("*.txt"))
    return tuple((file.stem, file.read_text(encoding="utf-8")) for file in files)
