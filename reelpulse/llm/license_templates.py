"""Standard notices and opening sentences of common licenses, paired with their SPDX identifiers."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"under the {name}, version {version}")
        for spdx, (name, version) in _GNU.items()
    ),
    *(
        (
            spdx,
            f"under the terms of the {name} as published by the Free Software Foundation, "
            f"either version {version} of the License",
        )
        for spdx, (name, version) in _GNU.items()
    ),
    *(
        (f"CC-{terms}-{version}", notice)
        for terms, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for notice in (f"CC {terms} {version}", f"Creative Commons {name} {version}")
    ),
)
