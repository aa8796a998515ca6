"""Default licence names and notice templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template. Those in a ``family`` are near-identical, so a notice may match several."""

    label: str
    family: str
    text: str


# Maps each licence name phrase to its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation"
)

# Standard one-line notices and opening sentences of widely used licences.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "apache",
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied",
    ),
    LicenseTemplate("gpl", "gnu", "under the GNU General Public License"),
    LicenseTemplate("gpl", "gnu", _GNU_NOTICE.format("General")),
    LicenseTemplate("lgpl", "gnu", "under the GNU Lesser General Public License"),
    LicenseTemplate("lgpl", "gnu", _GNU_NOTICE.format("Lesser General")),
    LicenseTemplate("agpl", "gnu", "under the GNU Affero General Public License"),
    LicenseTemplate("agpl", "gnu", _GNU_NOTICE.format("Affero General")),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies. The author disclaims all warranties with regard "
        "to this software",
    ),
    LicenseTemplate(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "cc", "licensed under CC BY"),
    LicenseTemplate("cc-by", "cc", "licensed under Creative Commons Attribution"),
    LicenseTemplate("cc-by-sa", "cc", "licensed under CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa", "cc", "licensed under Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate("cc-by-nd", "cc", "licensed under CC BY-ND"),
    LicenseTemplate(
        "cc-by-nd", "cc", "licensed under Creative Commons Attribution-NoDerivatives"
    ),
    LicenseTemplate("cc-by-nc", "cc", "licensed under CC BY-NC"),
    LicenseTemplate(
        "cc-by-nc", "cc", "licensed under Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate("cc-by-nc-sa", "cc", "licensed under CC BY-NC-SA"),
    LicenseTemplate("cc-by-nc-nd", "cc", "licensed under CC BY-NC-ND"),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)
