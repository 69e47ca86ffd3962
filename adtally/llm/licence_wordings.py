"""Training data for the licence classifier: public licence names, standard notices and hard negatives."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family's common ``names``, and ``notices`` taken from its licence texts or recommended headers."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


# Licence grant statements, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} License.",
    "This project is made available under the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)


def _build_gnu_family(short_name: str, name: str, *versions: str) -> LicenceFamily:
    name_formats = (
        "{name}, version {major}",
        "{name} v{version}",
        "{short}-{version}",
        "GNU {short}v{major}",
    )
    versioned_names = (
        fmt.format(
            name=name,
            short=short_name,
            version=version,
            major=version.removesuffix(".0"),
        )
        for version in versions
        for fmt in name_formats
    )
    return LicenceFamily(
        (name, f"GNU {short_name}", *versioned_names), (GNU_NOTICE.format(name),)
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    full_name_format = "Creative Commons {name}"
    name_formats = (
        "CC {code} 4.0",
        "CC {code} 3.0",
        f"{full_name_format} 4.0 International",
        full_name_format,
    )
    return LicenceFamily(
        tuple(
            fmt.format(code=code, name=name)
            for code, name in variants
            for fmt in name_formats
        )
    )


LICENCE_FAMILIES = {
    "mit": LicenceFamily(
        ("MIT", "MIT License", "MIT Licence"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "apache": LicenceFamily(
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache-2.0",
            "Apache License",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
        ),
    ),
    "bsd": LicenceFamily(
        (
            "BSD License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "3-Clause BSD License",
            "Simplified BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.",
        ),
    ),
    "isc": LicenceFamily(
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
    ),
    "mpl": LicenceFamily(
        ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "gpl": _build_gnu_family("GPL", "GNU General Public License", "2.0", "3.0"),
    "lgpl": _build_gnu_family(
        "LGPL", "GNU Lesser General Public License", "2.1", "3.0"
    ),
    "agpl": _build_gnu_family("AGPL", "GNU Affero General Public License", "3.0"),
    "cc-by": _build_creative_commons_family(("BY", "Attribution")),
    "cc-by-sa": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "cc-by-nd": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-nc": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced or transmitted in any form or by any means without prior "
            "written permission.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}

# Licences outside the known families. Placeholders are filled with random names during training.
OTHER_LICENCES = (
    "Eclipse Public License 2.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Open Database License",
    "SIL Open Font License, Version 1.1",
    "GNU Free Documentation License",
    "{}",
    "{} License",
    "{} Public License, version 3",
    "{} License, Version 2.0",
    "{} Community License 4.0",
)

# Hard negatives: synthetic sentences that use licence vocabulary but do not grant a licence.
NON_LICENCE_MENTIONS = (
    "They studied at MIT and moved to the coast.",
    "The Apache server was updated to version 2.0 last night.",
    "You need a license to drive on public roads.",
    "The general public was not told about the plan.",
    "All seats in the front are reserved for guests.",
    "Human rights apply to all people under the law.",
    "A gnu is a large antelope, and the lesser kudu a small one.",
    "The album was released under a different name.",
    "The clinic is staffed by licensed nurses.",
    "Creative work by students is shown in the commons.",
    "This work is part of a project that is available to members free of charge.",
    "Permission to use the hall was granted under the terms of the lease.",
    "A copy of this file can be sent by mail, with the office in cc.",
    "The source code of the program was written for BSD.",
)
