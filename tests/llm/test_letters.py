"""Which texts have a language at all."""

from __future__ import annotations

import pytest

from admart.llm.language import UNDETERMINED, LanguageModel


@pytest.mark.parametrize("text, expected", [("½ ² ①", UNDETERMINED), ("12 _ Ⅷ", UNDETERMINED), ("", UNDETERMINED), ("½the", "en"), ("日本", "en"), ("É", "en")])
def test_numbers_are_no_letters(text, expected):
    assert LanguageModel(["en"], {"the": {"en": 3}}, {}).predict(text)[0] == expected
