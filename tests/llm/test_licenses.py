"""Licence notices in their official wording."""

from __future__ import annotations

import pytest

from shopstream.llm.licenses import notices

GNU = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation{}"
LATER = "either version {} of the License, or (at your option) any later version."
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation.
"""
NOTICES = {
    "This program is free software; " + GNU.format("", "; ").replace("  ", " ") + LATER.format(2): "GPL-2.0-or-later",
    "This program is free software: " + GNU.format("", ", ").replace("  ", " ") + LATER.format(3): "GPL-3.0-or-later",
    "# This program is free software; you can redistribute it under the terms of the\n# GNU General Public License as published by the Free Software Foundation;\n"
    "# either version 2 of the License, or (at your option) any later version.": "GPL-2.0-or-later",
    "This library is free software; " + GNU.format("Library", "; ") + LATER.format(2): "LGPL-2.0-or-later",
    "This library is free software; " + GNU.format("Lesser", "; ") + LATER.format("2.1"): "LGPL-2.1-or-later",
    "This library is free software: " + GNU.format("Lesser", ", ") + LATER.format(3): "LGPL-3.0-or-later",
    "This program is free software: " + GNU.format("Affero", ", ") + LATER.format(3): "AGPL-3.0-or-later",
    "This program is free software; " + GNU.format("", "; version 2.").replace("  ", " "): "GPL-2.0",
    "This library is free software; " + GNU.format("Lesser", "; version 2.1."): "LGPL-2.1",
    "This program is free software: " + GNU.format("Affero", ", version 3."): "AGPL-3.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
    "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.': "Apache-2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, subject to the following conditions:\n\n"
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\n" + AS_IS: "MIT",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
    "the above copyright notice and this permission notice appear in all copies.\n\n" + AS_IS: "ISC",
    BSD: "BSD-2-Clause",
    BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.": "BSD-3-Clause",
    "This project is released under the MIT License.": "MIT",
    "This project is licensed under the BSD 3-Clause License.": "BSD-3-Clause",
    "This work is licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    "// SPDX-License-Identifier: MIT\nimport os\n": "MIT",
    "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */": "GPL-2.0-only WITH Linux-syscall-note",
    "# SPDX-License-Identifier: (Apache-2.0 OR BSD-3-Clause)": "(Apache-2.0 OR BSD-3-Clause)",
}


@pytest.mark.parametrize("text", NOTICES)
def test_official_wording(text):
    assert [n[0] for n in notices("Some program.\n\n" + text + "\n\nMore text.")] == [NOTICES[text]]


def test_a_tag_and_a_header_are_two_notices():
    text = "# SPDX-License-Identifier: MIT\n# Licensed under the Apache License, Version 2.0."
    assert [(name, text[start:end]) for name, start, end, _ in notices(text)] == [
        ("MIT", "SPDX-License-Identifier: MIT"), ("Apache-2.0", "# Licensed under the Apache License, Version 2.0.")
    ]
