"""Default templates for the licence scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence wording and the label assigned to texts that match it.

    Any ``key_phrases`` must match word for word, while the rest of the wording may match
    approximately. If there are none, the whole wording is the key phrase.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Generic phrases that indicate a licence family wherever they appear.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# SPDX identifier prefixes of common licences, mapped to their labels.
SPDX_LABELS = {
    "AGPL": "agpl",
    "Apache-2.0": "apache-2.0",
    "BSD": "bsd",
    "CC0": "cc0",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "ISC": "isc",
    "LGPL": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2.0",
    "Unlicense": "unlicense",
}

# Standard short notices and opening sentences of common public licences.
NOTICES = (
    Template(
        "agpl",
        "under the GNU Affero General Public License",
        ("affero general public",),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    *(
        Template("cc-by", f"Creative Commons Attribution {suffix}")
        for suffix in ("license", "licence", "3.0", "4.0")
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", ("cc0",)),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("gnu general", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("gnu general", "version 3"),
    ),
    Template(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "lgpl",
        "under the GNU Lesser General Public License",
        ("lesser general public",),
    ),
    Template("mit", "Released under the MIT License", ("under the mit",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {prefix}")
        for prefix, label in SPDX_LABELS.items()
    ),
)
