"""Text templates for common license notices. Phrases in braces are required."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice template. ``text`` must mark at least one key phrase, as in ``released under {the MIT license}``."""

    label: str
    text: str


# Short phrases that identify a license and must match word for word.
PHRASES = (
    LicenseTemplate("mit", "{under the MIT license}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
)

# Standard license notices and common one-line declarations.
NOTICES = (
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    LicenseTemplate("mit", "under the terms of the {MIT license}"),
    LicenseTemplate("mit", "under the {MIT licence}"),
    LicenseTemplate("apache-2", "under the {Apache 2.0 license}"),
    LicenseTemplate("apache-2", "under the {Apache License 2.0}"),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate("gpl-2", "under the {GNU General Public License}, {version 2}"),
    LicenseTemplate("gpl-3", "under the {GNU General Public License}, {version 3}"),
    *(
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the {{GNU {name} Public License}} as "
            f"published by the Free Software Foundation, either {{version {version}}} of the License",
        )
        for label, name, version in (
            ("gpl-2", "General", "2"),
            ("gpl-3", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3", "Lesser General", "3"),
            ("agpl-3", "Affero General", "3"),
        )
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    LicenseTemplate(
        "epl-2", "made available under the terms of the {Eclipse Public License} {2.0}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    *(
        LicenseTemplate(label, f"{{SPDX-License-Identifier: {identifier}}}")
        for label, identifier in (
            ("mit", "MIT"),
            ("apache-2", "Apache-2.0"),
            ("bsd", "BSD"),
            ("isc", "ISC"),
            ("gpl-2", "GPL-2.0"),
            ("gpl-3", "GPL-3.0"),
            ("lgpl-2.1", "LGPL-2.1"),
            ("lgpl-3", "LGPL-3.0"),
            ("agpl-3", "AGPL-3.0"),
            ("mpl-2", "MPL-2.0"),
        )
    ),
)

TEMPLATES = (*PHRASES, *NOTICES)
