import pytest

from vaultforge.llm.license_scan import Matcher, full_texts, known_notices, license_scan


def test_notices_and_inheritance(spark):
    filler = [(f"z/{i}.txt", f"plain words number {i} under the hood", 1) for i in range(60)]
    rows = [
        ("LICENSE", "Released under the MIT License.", 1),
        ("a/LICENSE.txt", "Copyright\n\nLicensed under the Apache License, Version 2.0.\n", 1),
        ("a/b/c/x.py", "no notice here", 1),
        ("a/b/y.py", "code\nThis work is licensed under the GNU General Public License, version 3.\ncode", 1),
        ("ab/z.py", None, 1),
        ("a/license/w.py", "", 1),
        ("a/b/c/x.py", "no notice here", 1),
        (None, "Released under the MIT License.", 1),
    ]
    df = spark.createDataFrame(rows + filler, "path string, text string, license int")
    got = {r.path: (r.own_license, r.license, r.licensed_by) for r in license_scan(df).collect()}
    assert len(got) == 67
    assert got["LICENSE"] == ("MIT", "MIT", None)
    assert got["a/b/c/x.py"] == got["a/license/w.py"] == (None, "Apache-2.0", "a")
    assert got["a/b/y.py"] == ("GPL-3.0", "GPL-3.0", None)
    assert got["ab/z.py"] == got["z/7.txt"] == (None, "MIT", "")
    assert got[None] == (None, None, None)
    assert license_scan(df.limit(0)).count() == 0


def test_every_template_finds_itself(spark):
    filler = [(f"z/{i}", f"text {i}") for i in range(100)]
    rows = [(f"{name}/{i}", f"first\n{text}.\nlast") for i, (name, text) in enumerate(known_notices() + full_texts())]
    got = {r.path: r.own_license for r in license_scan(spark.createDataFrame(rows + filler, "path string, text string")).collect()}
    assert {path: got[path] for path, _ in rows} == {path: path.split("/")[0] for path, _ in rows}


@pytest.mark.parametrize("others", [0, 4, 40])
def test_a_licence_is_found_however_many_files_share_it(spark, others):
    rows = [(f"a/{i}.py", "code\n# Licensed under the Apache License, Version 2.0\ncode") for i in range(5)]
    rows += [(f"b/{i}.py", "plain code") for i in range(others)]
    got = {r.path: r.own_license for r in license_scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: "Apache-2.0" if path[0] == "a" else None for path, _ in rows}


HEADER = """#!/bin/sh
# Copyright (C) 2019 Somebody
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {kind}General Public License as published by
# the Free Software Foundation, either version {version} of the License, or
# (at your option) any later version.
echo done
"""
TEXTS = dict(full_texts())


@pytest.mark.parametrize(
    ("text", "want"),
    [
        (HEADER.format(kind="", version=3), "GPL-3.0"),
        (HEADER.format(kind="", version=2), "GPL-2.0"),
        (HEADER.format(kind="Lesser ", version=2.1), "LGPL-2.1"),
        (HEADER.format(kind="", version=7), ""),
        ("Copyright (c) 2020 Somebody\n\n" + TEXTS["MIT"], "MIT"),
        ("/*\n * " + TEXTS["BSD-2-Clause"].replace("\n", "\n * ") + "*/\nint main() {}", "BSD-2-Clause"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("Licensed under CC BY-SA 4.0, a Creative Commons Attribution-ShareAlike license", "CC-BY-SA-4.0"),
        ("Licensed under the Apache License, Version 1.1", ""),
        (TEXTS["GPL-3.0"].split("END OF TERMS")[0], "GPL-3.0"),
        (TEXTS["GPL-3.0"].split("END OF TERMS")[0].replace("GNU GENERAL", "GNU AFFERO GENERAL"), "AGPL-3.0"),
        ("// SPDX-License-Identifier: Apache-2.0\nint main() {}", "Apache-2.0"),
        ("# SPDX-License-Identifier: MIT", "MIT"),
        ("/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0"),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        ("SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
        ("SPDX-License-Identifier: CC-BY-NC-SA-4.0", "CC-BY-NC-SA-4.0"),
        ("SPDX-License-Identifier: Apache-1.1", ""),
        ("She has a driving license and permission to use the car.", ""),
    ],
)
def test_headers_full_texts_and_versions(text, want):
    assert Matcher(known_notices(), full_texts()).best(text)[1] == want
