"""Licence notices in made-up texts."""

import pytest
from pyspark.sql import functions as F

from tessitura.llm import licences

EXPECTED = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Copyright 2024 the authors. LICENSED UNDER CC BY-SA 4.0": "CC-BY-SA",
    "This work is licensed under the Example Public Terms, version 7.": "unknown",
}


@pytest.fixture(scope="module")
def found(documents):
    prose = ["The river is under the bridge of the old town.", "by the way this is free", "", "work and play"]
    texts = ["\n".join([*prose[:i % 4], notice, *prose]) for i, notice in enumerate(EXPECTED)]
    docs = documents([*texts, *prose * 10, None, ""]).withColumn("paragraph", F.lit("x"))
    return {(r.doc_id, r.paragraph): r for r in licences.licence_notices(docs).collect()}


def test_names_each_notice_and_nothing_else(found):
    assert {k: r.licence for k, r in found.items()} == {(i, i % 4): family for i, family in enumerate(EXPECTED.values())}


EVERYDAY = {
    "SPDX-License-Identifier: MIT": "MIT", "This project is MIT licensed.": "MIT", "MIT License": "MIT", "License: Apache 2.0": "Apache-2.0",
    "Licensed under the GPLv3": "GPL-3.0", "Released under the terms of the MIT licence.": "MIT", "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "ISC",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "The city council issued a license to the public house on Mill Street": None, "Her driving licence expired in March.": None,
}


def test_everyday_notices_and_other_uses_of_the_word(documents):
    docs = documents([*EVERYDAY, *["The river is under the bridge of the old town."] * 20])
    found = {r.doc_id: r.licence for r in licences.licence_notices(docs).collect()}
    assert found == {i: family for i, family in enumerate(EVERYDAY.values()) if family}


GNU = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""
WRAPPED = {
    GNU.format("General Public", 2): "GPL-2.0",
    GNU.format("General Public", 3): "GPL-3.0",
    GNU.format("Lesser General Public", 3): "LGPL",
    GNU.format("Affero General Public", 3): "AGPL",
    """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
""": "BSD",
    """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.
""": "MIT",
    """
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
""": "Apache-2.0",
}


def test_names_wrapped_headers_and_each_line_of_a_list(documents):
    listed = "The first part of it is released under the MIT License\nThe second part of it is released under the BSD License"
    docs = documents([*WRAPPED, listed, *["The river is under the bridge of the old town."] * 20])
    found = {(r.doc_id, r.paragraph): r.licence for r in licences.licence_notices(docs).collect()}
    assert found == {**{(i, 1): family for i, family in enumerate(WRAPPED.values())}, (len(WRAPPED), 0): "MIT", (len(WRAPPED), 1): "BSD"}


def test_every_known_notice_resembles_its_family():
    for family, notices in licences.NOTICES.items():
        for notice in notices:
            words = licences.plain_words(f"See here: {notice.upper()}. Thanks!")
            assert licences.similarity(words, notice.split()) == 1.0, family


def test_empty_table(documents):
    assert licences.licence_notices(documents([])).count() == 0
