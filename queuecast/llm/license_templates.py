"""Templates for common licences, keyed by SPDX identifier: full texts, standard headers and common names.

The full texts are stored in the ``licenses`` directory, one file per identifier.
"""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a licence, with a ``category`` describing what the licence allows.

    ``is_fallback`` marks text that also appears alongside other licences, so it is reported only if no other matches.
    """

    license_id: str
    category: str
    text: str
    is_fallback: bool = False


ALL_RIGHTS_RESERVED = Template(
    "LicenseRef-Proprietary", "proprietary", "All rights reserved", is_fallback=True
)

# SPDX identifier -> category, followed by common names, the standard header and commonly quoted sentences.
NAMED_LICENSES = {
    "MIT": (
        "permissive",
        "the MIT License",
        "MIT License Copyright",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "apache.org/licenses/LICENSE-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "Artistic-1.0-Perl": (
        "permissive",
        "the Artistic License",
        "under the same terms as Perl itself",
    ),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License"),
    "BSD-3-Clause": (
        "permissive",
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "ISC": (
        "permissive",
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "MPL-1.1": (
        "copyleft",
        "Mozilla Public License Version 1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0"),
    "Unlicense": (
        "public_domain",
        "This is free and unencumbered software released into the public domain",
    ),
}
# GNU licences: SPDX identifier -> (name, version).
GNU_LICENSES = {
    "GPL-1.0": ("General Public", "1"),
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.0": ("Library General Public", "2"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
    "AGPL-3.0": ("Affero General Public", "3"),
    "GFDL-1.2": ("Free Documentation", "1.2"),
    "GFDL-1.3": ("Free Documentation", "1.3"),
}
# Standard GNU licence headers for programs and for documents.
GNU_PROGRAM_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {notice}, or (at your option) "
    "any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for "
    "more details"
)
GNU_DOCUMENT_HEADER = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the {name}, Version "
    "{version} or any later version published by the Free Software Foundation"
)
# Creative Commons licences: abbreviated terms -> (name, category).
CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}
CREATIVE_COMMONS_VERSIONS = ["2.0", "3.0", "4.0"]


def load_full_texts() -> dict[str, str]:
    """Load the licence texts bundled with the package, keyed by SPDX identifier."""
    files = sorted(
        resources.files(__package__).joinpath("licenses").iterdir(),
        key=lambda file: file.name,
    )
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files}


def standard_templates() -> list[Template]:
    """Build templates from the text variants above, the bundled full texts, and each licence's SPDX tag line."""
    licenses = dict(NAMED_LICENSES)
    for license_id, (family, version) in GNU_LICENSES.items():
        name = f"GNU {family} License"
        notice = f"{name} as published by the Free Software Foundation, either version {version} of the License"
        header_format = (
            GNU_DOCUMENT_HEADER if license_id.startswith("GFDL") else GNU_PROGRAM_HEADER
        )
        header = header_format.format(name=name, version=version, notice=notice)
        licenses[license_id] = (
            "copyleft",
            f"{name}, version {version}",
            notice,
            header,
        )
    for terms, (name, category) in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            variants = f"CC {terms} {version}", f"Creative Commons {name} {version}"
            licenses[f"CC-{terms}-{version}"] = (category, *variants)
    for license_id, text in load_full_texts().items():
        licenses[license_id] += (text,)
    return [ALL_RIGHTS_RESERVED] + [
        Template(license_id, category, text)
        for license_id, (category, *texts) in licenses.items()
        for text in (*texts, f"SPDX-License-Identifier: {license_id}")
    ]
