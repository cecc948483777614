"""License notices with missing words and of close variants."""

from __future__ import annotations

from claimdesk.llm.license_scan import NOTICES, find_notices, notice_words


def names(text: str) -> list[str]:
    return [hit[0] for hit in find_notices(notice_words(text), [(n[0], notice_words(n[1])) for n in NOTICES])]


def test_a_notice_without_its_rarest_word():
    assert names("Released under MIT License.") == ["MIT"]


def test_variants_keep_their_own_names():
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
              "option) any later version.")
    assert [names(header.format(*kind)) for kind in (("", 2), ("", 3), ("Lesser ", "2.1"), ("Lesser ", 3), ("Affero ", 3))] == [
        ["GPL-2.0"], ["GPL-3.0"], ["LGPL-2.1"], ["LGPL-3.0"], ["AGPL-3.0"]]
    two, three = (next(n[1] for n in NOTICES if n[0] == name) for name in ("BSD-2-Clause", "BSD-3-Clause"))
    assert names(two) == ["BSD-2-Clause"] and names(three) == ["BSD-3-Clause"]
    assert names("Licensed under CC BY 3.0.") == [] and names("Licensed under CC BY-SA 4.0.") == ["CC-BY-SA-4.0"]
