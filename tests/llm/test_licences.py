"""Checks licence scanning on texts made up for the tests."""

import random

import pytest

from lakecurate.llm import licences

#: Notices that the classifier never saw in this wording, some wrapped or inside other text.
UNSEEN = [
    ("Copyright 2021 Example Inc. All rights reserved.", {"all-rights-reserved"}),
    ("This project is released under the MIT License, see the LICENSE file for details.", {"mit"}),
    ("Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated files", {"mit"}),
    ("# Redistribution and use in source and binary\n# forms, with or without modification,\n# are permitted provided that", {"bsd"}),
    ("The tools here are free software, licensed under the\nApache License, Version 2.0 (the License).", {"apache-2.0"}),
    ("it comes under the terms of the GNU Lesser General Public License, version 2.1 or later", {"lgpl"}),
    ("you can share it under the terms of the GNU General Public License, version 2", {"gpl"}),
    ("Our photos are licensed under CC BY-NC 4.0 unless marked", {"cc-by-nc"}),
    ("Text is available under the Creative Commons Attribution-ShareAlike License; more terms may apply", {"cc-by-sa"}),
    ("The parser is under the MIT License. The fonts that it needs to draw all of these pages and tables for readers "
     "on paper or screen come under the Mozilla Public License instead.", {"mit", "mpl-2.0"}),
]
CLEAN = [
    "A public license for version 2 of all the work is what the software wants.",
    "The driver lost his license, all rights and the car.",
    "Sold under the terms of the Acme license to the general public.",
    "She studied at MIT before the Apache helicopter tour.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    words = ["license", "version", "work", "public", "rights", "all", "software", *(f"word{i}" for i in range(200))]
    texts = [(i, "\n".join(" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(5))) for i in range(400)]
    return licences.train(spark.createDataFrame(texts, "doc_id long, text string"))


def families(spark, model, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    return [{n.family for n in r.notices} for r in licences.find_licences(df, model).orderBy("doc_id").collect()]


def test_finds_every_standard_notice(spark, model):
    known = [(f, n) for f, notices in licences.NOTICES.items() for n in notices]
    assert families(spark, model, [f"some words here\n{n}\nand more" for _, n in known]) == [{f} for f, _ in known]


def test_finds_unseen_wordings_and_leaves_clean_text(spark, model):
    got = families(spark, model, [t for t, _ in UNSEEN] + CLEAN)
    assert got == [f for _, f in UNSEEN] + [set()] * len(CLEAN)


def test_odd_rows_and_places(spark, model):
    long = "wörd " * 30_000 + "\nreleased under the  MIT\nlicense, ja"
    df = spark.createDataFrame([(1, None), (2, ""), (3, long), (3, long), (None, "\n\n")], "doc_id long, text string")
    got = licences.find_licences(df, model).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "2", "3", "3", "None"]
    assert [long[n.start : n.end] for r in got for n in r.notices] == ["under the  MIT\nlicense"] * 2


def test_empty_table(spark, model):
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
