"""Tests for license scanning on synthetic text."""

import re

import pytest
from tests.support import rows
from tillsight.llm import queries
from tillsight.llm.license_scan import MatchSettings

LINES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}


@pytest.mark.parametrize(
    ("template", "window"), [(1, 2), (5, 16), (33, 128), (128, 256)]
)
def test_lsh_bands_bound_miss_rate_at_minimum_similarity(template, window):
    settings = MatchSettings()
    similarity = settings.needed(template) / (
        window + template - settings.needed(template)
    )
    assert (1 - similarity**settings.rows_per_band) ** settings.bands(
        template, window
    ) <= settings.miss_rate
