"""License notices must be named right. The notices here are written for the tests."""

import re

import pytest

from panelcraft.llm.licenses import TEMPLATES, TemplateIndex

INDEX = TemplateIndex()


def _names(text):
    return [m[0] for m in INDEX.scan(f"Some words before. {text} Some words after.")]


@pytest.mark.parametrize("text, want", [
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", ["CC-BY-ND-4.0"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", ["CC-BY-NC-SA-4.0"]),
    ("Licensed under the Apache License, Version 1.1.", []),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation; either version 1, or (at your option) any later version.", []),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
     "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
     ["LGPL-2.1-or-later"]),
    ("This work is not licensed under the GNU General Public License, version 3.", []),
    ("It is not released under the MIT License.", []),
    ("// SPDX-License-Identifier: MIT\n", ["MIT"]),
    ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\n", ["GPL-2.0-only WITH Classpath-exception-2.0"]),
    ("Distributed under the MIT License.", ["MIT"]),
    ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
])
def test_notices_get_their_own_license_or_none(text, want):
    assert _names(text) == want


def test_swapped_names_versions_and_variants():
    """Each template with another license's name, version or variant is never reported as its own."""
    swaps = [("MIT", "BSD"), ("Apache", "Artistic"), ("GNU", "IBM"), ("Mozilla", "Netscape"), ("Attribution", "Attribution-Other"),
             ("BY", "XY"), ("2.0", "9.1"), ("version 3", "version 7"), ("version 2", "version 7"), ("4.0", "1.0")]
    tried = 0
    for name, notice in TEMPLATES:
        for old, new in swaps:
            changed = re.sub(rf"\b{re.escape(old)}\b(?!-)", new, notice)
            if changed != notice and "copy of the License" not in notice:
                tried += 1
                assert name not in _names(changed), (name, changed)
    assert tried > 30


def test_long_texts_are_scanned_whole():
    text = "word " * 200_000 + TEMPLATES[0][1]
    assert INDEX.scan(text) == [("MIT", 1.0, 1_000_000, len(text) - 1)]
