"""Templates for common license notices. Phrases in brackets are required for a match."""

# Phrases that are reported wherever they occur, regardless of context.
MARKERS = (
    ("cc-by", "[CC BY]"),
    ("gpl", "[General Public License]"),
    ("reserved", "[All rights reserved]"),
)

_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_GNU_WORDINGS = (
    "licensed under the [{name}, version {version}]",
    "you can redistribute it and/or modify it under the terms of the [{name}] as published by the Free Software "
    "Foundation, either [version {version}] of the License, or (at your option) any later version",
)

_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_WORDINGS = (
    "licensed under [CC {code} {version}]",
    "licensed under a [Creative Commons {name} {version}] License",
)

# Labels are lowercase SPDX identifiers wherever the notice identifies one unambiguously.
NOTICES = (
    ("mit", "under the [MIT License]"),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to [deal in the Software without restriction]',
    ),
    ("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("apache-2.0", "under the [Apache License 2.0]"),
    ("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    (
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote products derived from this software] "
        "without specific prior written permission",
    ),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    ("mpl-2.0", "under the [Mozilla Public License], version [2.0]"),
    ("epl-2.0", "under the terms of the [Eclipse Public License] [2.0]"),
    ("bsl-1.0", "Distributed under the [Boost Software License], Version [1.0]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    ("cc0-1.0", "[CC0 1.0] Universal"),
    ("gfdl", "under the terms of the [GNU Free Documentation License]"),
    *(
        (label, template.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
        for template in _GNU_WORDINGS
    ),
    *(
        (f"cc-{code}-{version}", template.format(code=code, name=name, version=version))
        for code, name in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for template in _CREATIVE_COMMONS_WORDINGS
    ),
)
