"""Reference texts for training the licence classifier and verifying its predictions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """The common names, SPDX identifiers and standard notice paragraphs of a licence family."""

    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        return [*self.names, *self._whole_paragraphs()]

    def examples(self) -> list[str]:
        """Render each name in every notice template, and oversample other paragraphs to about half a name's weight."""
        rendered = [
            template.format(name)
            for name in self.names
            for template in NOTICE_TEMPLATES
        ]
        return rendered + self._whole_paragraphs() * (len(NOTICE_TEMPLATES) // 2)

    def _whole_paragraphs(self) -> list[str]:
        return [
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in self.identifiers
            ),
            *self.notices,
        ]


# Common notice phrasings, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {} 4.0.",
    "Licensed under the {}, Version 2.0.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "This project is distributed under the terms of the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "Copyright (c) the authors. All rights reserved. Published under the {}.",
    "License: {}",
)

ALL_RIGHTS_RESERVED = "all-rights-reserved"

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation"
)

# The public names, identifiers and standard notices of common licences.
FAMILIES = {
    "mit": LicenseFamily(
        ("MIT License", "MIT licence", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
        ),
    ),
    "apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache 2.0"),
        ("Apache-2.0",),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
        ),
    ),
    "bsd": LicenseFamily(
        (
            "BSD License",
            "BSD 3-Clause License",
            "BSD 2-Clause License",
            "BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
        ),
    ),
    "mpl": LicenseFamily(
        ("Mozilla Public License", "MPL 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "gpl": LicenseFamily(
        ("GNU General Public License", "GNU GPL", "GPLv2", "GPLv3"),
        ("GPL-2.0", "GPL-3.0"),
        (_GNU_NOTICE.format("GNU General Public License"),),
    ),
    "lgpl": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
        ),
        ("LGPL-2.1", "LGPL-3.0"),
        (_GNU_NOTICE.format("GNU Lesser General Public License"),),
    ),
    "agpl": LicenseFamily(
        ("GNU Affero General Public License", "AGPL", "AGPLv3"),
        ("AGPL-3.0",),
        (_GNU_NOTICE.format("GNU Affero General Public License"),),
    ),
    "cc-by": LicenseFamily(
        (
            "CC BY",
            "Creative Commons Attribution",
            "Creative Commons Attribution License",
        ),
        ("CC-BY-4.0",),
    ),
    "cc-by-sa": LicenseFamily(
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"), ("CC-BY-SA-4.0",)
    ),
    "cc-by-nd": LicenseFamily(
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"), ("CC-BY-ND-4.0",)
    ),
    "cc-by-nc": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ),
        ("CC-BY-NC-4.0",),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Unlicense", "Public Domain Dedication"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
        ),
    ),
    ALL_RIGHTS_RESERVED: LicenseFamily(
        notices=(
            "All rights reserved.",
            "Copyright (c) the authors. All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without prior written permission.",
        )
    ),
}

# Training examples for the unknown class: licences outside the families above, some of them fictional.
OTHER_LICENSES = LicenseFamily(
    (
        "Eclipse Public License",
        "Boost Software License",
        "GNU Free Documentation License",
        "Open Data Commons Attribution License",
        "Open Government Licence",
        "Example Community License",
        "Example General Terms",
        "EUPL",
    ),
    ("ISC", "EPL-2.0", "OFL-1.1"),
)

# Non-licence sentences that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "She studied at MIT and now has work in the public sector.",
    "The Apache web server was released in a new version.",
    "The museum is open to the general public free of charge.",
    "He lost his driving license and may not use the car.",
    "Only licensed doctors are permitted to work under these conditions.",
    "All seats are reserved for members of the human rights foundation.",
    "The House of Commons published a creative project for the public library.",
    "The source code is distributed as a binary file for GNU and BSD systems.",
    "Mozilla released version 3.0 of the program under a new domain.",
    "The authors give further details in the text.",
    "Copyright is a subject of some debate.",
)
