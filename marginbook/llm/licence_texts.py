"""Names, published terms and standard notices of common licences."""

from collections.abc import Iterator
from typing import NamedTuple

#: A passage that grants or withholds rights by itself.
CLAUSE = "clause"
#: A licence name. It only counts in a sentence that grants the licence.
NAME = "name"
#: A rights reservation. It also precedes most grants, so it is only used as a fallback.
RESERVATION = "reservation"


class Template(NamedTuple):
    """A reference text that identifies a licence: a clause, a name or a rights reservation."""

    family: str
    licence: str
    text: str
    kind: str = CLAUSE


# Common names, keyed by (family, licence). An unversioned name maps to its family.
_NAMES = {
    ("MIT", "MIT"): ("MIT", "Expat", "MIT-style"),
    ("Apache", "Apache"): ("Apache", "Apache Software"),
    ("Apache", "Apache-2.0"): (
        *(
            "Apache 2",
            "Apache-2.0",
            "Apache v2",
            "Apache License 2.0",
            "Apache License v2",
        ),
        "Apache License, Version 2.0",
    ),
    ("BSD", "BSD"): ("BSD", "BSD-style"),
    ("BSD", "BSD-2-Clause"): ("BSD-2-Clause", "2-clause BSD", "Simplified BSD"),
    ("BSD", "BSD-3-Clause"): (
        "BSD-3-Clause",
        "3-clause BSD",
        "New BSD",
        "Modified BSD",
    ),
    ("ISC", "ISC"): ("ISC",),
    ("MPL", "MPL"): ("MPL", "Mozilla Public License"),
    ("MPL", "MPL-1.1"): ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL", "MPL-2.0"): (
        *(
            "MPL-2.0",
            "MPLv2",
            "Mozilla Public License 2.0",
            "Mozilla Public License Version 2.0",
        ),
    ),
    ("LGPL", "LGPL-2.0"): ("GNU Library General Public License",),
    ("GFDL", "GFDL"): ("GFDL", "GNU FDL", "GNU Free Documentation License"),
    ("public-domain", "CC0-1.0"): ("CC0", "CC0 1.0 Universal", "Creative Commons Zero"),
    ("public-domain", "Unlicense"): ("Unlicense",),
    ("proprietary", "LicenseRef-Proprietary"): (
        "Proprietary",
        "LicenseRef-Proprietary",
    ),
}

# Distinctive passages from licence terms and notices, keyed by (family, licence).
_CLAUSES = {
    ("MIT", "MIT"): (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("Apache", "Apache-2.0"): (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as '
        "defined by Sections 1 through 9 of this document.",
    ),
    ("BSD", "BSD-2-Clause"): (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice",
    ),
    ("BSD", "BSD-3-Clause"): (
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    ("ISC", "ISC"): (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("MPL", "MPL-1.1"): (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        '"License"); you may not use this file except in compliance with the License.',
    ),
    ("MPL", "MPL-2.0"): (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    ("LGPL", "LGPL-2.1"): (
        "This license, the Lesser General Public License, applies to some specially designated "
        "software packages, typically libraries",
    ),
    ("LGPL", "LGPL-3.0"): (
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License, supplemented by the additional "
        "permissions listed below.",
    ),
    ("GFDL", "GFDL"): (
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
    ),
    ("public-domain", "CC0-1.0"): (
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
        "This work has been dedicated to the public domain.",
    ),
    ("public-domain", "Unlicense"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("proprietary", "LicenseRef-Proprietary"): (
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or "
        "by any means without the prior written permission of the publisher.",
    ),
}

# GNU licences and their versions, the versioned name formats, and the shared notice text.
_GNU = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_GNU_VERSIONS = (
    *(
        "{code}v{version}",
        "GNU {code}v{version}",
        "{code} v{version}",
        "GNU {code} v{version}",
    ),
    *("{code}-{version}", "{code} version {version}", "{name} v{version}"),
    "{name}, version {version}",
)
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)

# The Creative Commons licences.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[Template]:
    """Return templates for common open-source and Creative Commons licences, with SPDX IDs."""
    return [
        *(
            Template(*licence, text, NAME)
            for licence, texts in _NAMES.items()
            for text in texts
        ),
        *(
            Template(*licence, text)
            for licence, texts in _CLAUSES.items()
            for text in texts
        ),
        *_gnu_templates(),
        *_creative_commons_templates(),
        Template(
            "proprietary", "LicenseRef-Proprietary", "All rights reserved.", RESERVATION
        ),
    ]


def _gnu_templates() -> Iterator[Template]:
    for code, (name, versions) in _GNU.items():
        yield from (
            Template(code, code, text, NAME) for text in (code, f"GNU {code}", name)
        )
        for version in versions:
            licence = f"{code}-{float(version)}"
            yield Template(
                code, licence, _GNU_NOTICE.format(name=name, version=version)
            )
            for name_format in _GNU_VERSIONS:
                text = name_format.format(code=code, name=name, version=version)
                yield Template(code, licence, text, NAME)


def _creative_commons_templates() -> Iterator[Template]:
    for code, name in _CREATIVE_COMMONS.items():
        for version in ("", "3.0", "4.0"):
            licence = f"CC-{code}-{version}".rstrip("-")
            for text in (f"CC {code} {version}", f"Creative Commons {name} {version}"):
                yield Template(f"CC-{code}", licence, text.rstrip(), NAME)
