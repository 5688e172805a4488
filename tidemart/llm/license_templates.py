"""License names and standard notice templates used by the license scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and its label.

    Templates in the same `family` are nearly identical, so only the best match per block is kept.
    """

    label: str
    text: str
    family: str | None = None


# Maps each license name phrase to its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation"
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("gpl", _GNU_NOTICE.format("General Public License"), "gnu"),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("Lesser General Public License"), "gnu"),
    LicenseTemplate("agpl", _GNU_NOTICE.format("Affero General Public License"), "gnu"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(f"cc-{code.lower()}", notice, "creative-commons")
        for code, name in _CREATIVE_COMMONS.items()
        for notice in (
            f"Licensed under CC {code} 4.0",
            f"Licensed under a Creative Commons {name} 4.0 International License",
        )
    ),
)
