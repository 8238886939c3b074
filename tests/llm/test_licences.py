"""Licence notices in full licence texts, denials, choices of licences and repetitive files."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from widewright.llm.licences import file_licences

COMMON = Path("/usr/share/common-licenses")
OWN = {
    "Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0",
    "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0",
}


def licences(spark, texts):
    files = spark.createDataFrame([(f"{name}/x.txt", text) for name, text in texts.items()], "path string, text string")
    return {r.path.removesuffix("/x.txt"): r.licence for r in file_licences(files).collect()}


@pytest.mark.skipif(not COMMON.is_dir(), reason="this system has no folder of licence texts")
def test_full_licence_texts(spark):
    texts = {name: (COMMON / name).read_text() for name in OWN if (COMMON / name).is_file()}
    assert licences(spark, texts) == {name: OWN[name] for name in texts}


# Notices made up for the test.
def test_denied_and_combined_notices(spark):
    cases = {
        "Not licensed under the MIT License": None,
        "It is no longer released under the MIT License.": None,
        "This isn't licensed under the MIT License": None,
        "Formerly not free. Now released under the MIT License.": "MIT",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "MIT OR Apache-2.0",
        "Licensed under the Apache License, Version 2.0 or the MIT license": "Apache-2.0 OR MIT",
        "SPDX-License-Identifier: (MIT AND BSD-3-Clause)": "MIT AND BSD-3-Clause",
        "Licensed under the MIT License or not at all": "MIT",
    }
    got = licences(spark, {str(i): text for i, text in enumerate(cases)})
    assert {text: got[str(i)] for i, text in enumerate(cases)} == cases


def test_time_grows_with_the_licence_words(spark):
    line = "error {}: permission denied\n"
    licences(spark, {"warm": line})
    start = time.monotonic()
    assert licences(spark, {"log": "".join(line.format(i) for i in range(40_000)) + "Released under the MIT License."}) == {"log": "MIT"}
    assert time.monotonic() - start < 30
