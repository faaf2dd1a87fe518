"""Notices, titles and opening passages by which common licences are recognized."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text, the label it gives and the phrase in it that must stand word for word."""

    label: str
    text: str
    key_phrase: str


# Longer passages; single words may differ outside the key phrase.
PASSAGES = [
    Template("mit", "Released under the MIT License", "mit license"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0", "apache license"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Template("gpl-3", "This work is licensed under the GNU General Public License, version 3",
             "gnu general public license version 3"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
             "redistribution and use in source and binary forms"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
             "the MPL was not distributed with this file, You can obtain one at", "mozilla public license v 2 0"),
    Template("isc", "distribute this software for any purpose with or without fee is hereby granted, provided that the "
             "above copyright notice and this permission notice appear in all copies",
             "with or without fee is hereby granted provided that the above copyright notice"),
    Template("0bsd", "distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS "
             "PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
             "with or without fee is hereby granted the software is provided"),
    Template("unlicense", "This is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions",
             "permission is granted to anyone to use this software for any purpose"),
    Template("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
             "the software and accompanying documentation covered by this license",
             "to any person or organization obtaining a copy of the software"),
    Template("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse "
             "Public License 2.0 which is available at", "eclipse public license 2 0"),
    Template("epl-1", "This program and the accompanying materials are made available under the terms of the Eclipse "
             "Public License v1.0 which accompanies this distribution", "eclipse public license v1 0"),
]

# (label, name, version, date) of the GNU licences.
GNU = [
    ("gpl-3", "GNU General Public License", "3", "29 June 2007"),
    ("gpl-2", "GNU General Public License", "2", "June 1991"),
    ("lgpl-3", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("agpl-3", "GNU Affero General Public License", "3", "19 November 2007"),
]

# Names of the Creative Commons licences: in words and in short.
CREATIVE_COMMONS = [
    ("Attribution", "BY"), ("Attribution-ShareAlike", "BY-SA"), ("Attribution-NoDerivatives", "BY-ND"),
    ("Attribution-NonCommercial", "BY-NC"), ("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    ("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
]

# Short forms that must stand as a whole.  Other licences name some licences too, so a bare name is not enough.
NOTICES = [
    ("mit", "The MIT License (MIT)"), ("mit", "MIT License Copyright"), ("mit", "under the terms of the MIT License"),
    ("mpl-2", "Mozilla Public License Version 2.0 1. Definitions"), ("mpl-2", "under the Mozilla Public License, Version 2.0"),
    ("isc", "ISC License Copyright"), ("isc", "under the ISC License"),
    ("bsd", "under the BSD License"), ("bsd", "under the BSD 2-Clause License"), ("bsd", "under the BSD 3-Clause License"),
    ("boost", "Boost Software License, Version 1.0"), ("epl-2", "Eclipse Public License - v 2.0"),
    ("epl-1", "Eclipse Public License - v 1.0"), ("cc0", "CC0 1.0 Universal"), ("cc0", "under CC0 1.0"),
    *[(label, f"{name} Version {version}, {date}") for label, name, version, date in GNU],
    *[(label, f"{name} as published by the Free Software Foundation{form} version {version}")
      for label, name, version, _ in GNU for form in (",", ", either")],
    *[(label, f"under the {name}{form}{version}") for label, name, version, _ in GNU for form in (", version ", " v")],
    *[(label, f"under the terms of version {version} of the {name}") for label, name, version, _ in GNU],
    *[(f"cc-{short.lower()}", f"{form} {version}") for name, short in CREATIVE_COMMONS
      for form in (f"Creative Commons {name}", f"CC {short}") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")],
    *[(label, f"SPDX-License-Identifier: {name}") for label, name in [
        ("mit", "MIT"), ("apache-2", "Apache-2.0"), ("bsd", "BSD-2-Clause"), ("bsd", "BSD-3-Clause"), ("gpl-3", "GPL-3.0"),
        ("gpl-2", "GPL-2.0"), ("lgpl-3", "LGPL-3.0"), ("lgpl-2.1", "LGPL-2.1"), ("agpl-3", "AGPL-3.0"), ("mpl-2", "MPL-2.0"),
        ("isc", "ISC"), ("0bsd", "0BSD"), ("unlicense", "Unlicense"), ("zlib", "Zlib"), ("boost", "BSL-1.0"),
        ("epl-2", "EPL-2.0"), ("epl-1", "EPL-1.0"), ("cc0", "CC0-1.0")]],
]

TEMPLATES = PASSAGES + [Template(label, text, text) for label, text in NOTICES]
