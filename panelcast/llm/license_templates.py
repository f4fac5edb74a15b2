"""Notice templates for common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and its label. Notices in the same family differ by only a few words."""

    label: str
    family: str
    text: str


# Phrases that explicitly name a license, mapped to its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, name and version of the GNU licenses.
GNU_LICENSES = (
    ("gpl-2", "General", "2"),
    ("gpl-3", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3", "Lesser General", "3"),
    ("agpl-3", "Affero General", "3"),
)

# Short and full names of the Creative Commons licenses.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    Template("mit", "mit", "Released under the MIT License."),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    Template("apache-2", "apache", "Licensed under the Apache License, Version 2.0."),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    Template(
        "mpl-2",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        Template(label, "gnu", notice.format(name=name, version=version))
        for label, name, version in GNU_LICENSES
        for notice in (
            "Under the GNU {name} Public License, version {version}.",
            "You can redistribute it and/or modify it under the terms of the GNU {name} Public "
            "License as published by the Free Software Foundation, either version {version}.",
        )
    ),
    *(
        Template(f"cc-{short_name.lower()}", "cc", notice)
        for short_name, full_name in CREATIVE_COMMONS
        for notice in (
            f"Licensed under CC {short_name}.",
            f"Creative Commons {full_name} License.",
        )
    ),
    Template("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication."),
    Template("all-rights-reserved", "reserved", "All rights reserved."),
)
