"""Phrases and notice templates used to detect license declarations."""

from __future__ import annotations

# (label, phrase) pairs. A phrase matches wherever its words occur consecutively.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licenses as (label, name, version).
_GNU = (
    ("gpl-2", "General Public License", "2"),
    ("gpl-3", "General Public License", "3"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3", "Lesser General Public License", "3"),
    ("agpl-3", "Affero General Public License", "3"),
)

# (family, label, text) for standard notices and for distinctive sentences from the licenses themselves.
# Notices in the same family differ by only a few words.
TEMPLATES = (
    ("mit", "mit", "Released under the MIT License"),
    ("mit", "mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("apache", "apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache", "apache-2", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "mpl",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "cc0", "CC0 1.0 Universal"),
    ("reserved", "all-rights-reserved", "All rights reserved"),
    *(
        ("gnu", label, text)
        for label, name, version in _GNU
        for text in (
            f"under the GNU {name}, version {version}",
            f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} "
            "of the License",
        )
    ),
    *(
        ("cc", f"cc-{code}", text)
        for code, terms in _CREATIVE_COMMONS.items()
        for text in (
            f"under CC {code} 4.0",
            f"Creative Commons {terms} 4.0 International",
        )
    ),
)
