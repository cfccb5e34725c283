"""Text templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text template. A match must contain all `key_words`, which distinguish it from similar templates."""

    license: str
    key_words: str
    text: str


# SPDX identifiers and the corresponding license names used in one-line notices.
_NAMES = (
    Template("MIT", "MIT", "the MIT License"),
    Template("ISC", "ISC", "the ISC License"),
    Template("Apache-2.0", "Apache 2", "the Apache License, Version 2.0"),
    Template("BSD-2-Clause", "BSD 2", "the BSD 2-Clause License"),
    Template("BSD-3-Clause", "BSD 3", "the BSD 3-Clause License"),
    Template("MPL-2.0", "Mozilla 2", "the Mozilla Public License, Version 2.0"),
    Template("GPL-2.0", "GNU 2", "the GNU General Public License, version 2"),
    Template("GPL-3.0", "GNU 3", "the GNU General Public License, version 3"),
    Template(
        "LGPL-2.1", "Lesser 2", "the GNU Lesser General Public License, version 2.1"
    ),
    Template(
        "LGPL-3.0", "Lesser 3", "the GNU Lesser General Public License, version 3"
    ),
    Template(
        "AGPL-3.0", "Affero 3", "the GNU Affero General Public License, version 3"
    ),
    Template("CC0-1.0", "CC0", "CC0 1.0"),
)

# Creative Commons license variants, mapped from abbreviation to full name.
_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_COMMONS_NAMES = tuple(
    Template(f"CC-{abbreviation}-4.0", f"{name} 4", f"{name} 4.0")
    for abbreviation, full_name in _COMMONS_TERMS.items()
    for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
)

_ONE_LINE_NOTICES = tuple(
    template._replace(text=f"{verb} under {template.text}")
    for template in _NAMES + _COMMONS_NAMES
    for verb in ("Licensed", "Released", "Distributed")
)

_GNU_HEADERS = tuple(
    Template(
        spdx_id,
        f"GNU {variant} {version}",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        f"{variant} Public License as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version.",
    )
    for spdx_id, variant, version in (
        ("GPL-2.0", "General", "2"),
        ("GPL-3.0", "General", "3"),
        ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"),
    )
)

# Standard permission grants and file headers prescribed by these licenses.
_GRANTS = (
    Template(
        "MIT",
        "sublicense",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template(
        "ISC",
        "fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "Apache-2.0",
        "Apache 2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "MPL-2.0",
        "Mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
)

TEMPLATES = (
    *_ONE_LINE_NOTICES,
    *_GNU_HEADERS,
    *_GRANTS,
    Template("proprietary", "reserved", "All rights reserved"),
)
