import random
import re
import time

from pyspark.sql import functions as F

from productmaster.llm.licenses import PHRASES, detect, license_report, rules, uncontained

TEXTS = [
    "Released under the MIT License.",
    "mit-license MIT\nLICENSE; permit license",
    "Licensed under CC BY-NC 4.0. And CC BY",
    "This is free under the GNU General Public License, version 3. See the GNU Lesser General Public License v2.1",
    "SPDX-License-Identifier: Apache-2.0",
    "http://www.apache.org/licenses/LICENSE-2.0",
    "café naïve mit licenseé",
    "", None, "x " * 60000 + "Apache License",
]


def test_base_phrases_are_all_found():
    for text in TEXTS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((n, label) for p, label in PHRASES.items() for n in range(len(words)) if words[n : n + len(p.split())] == p.split())
        n_words, base, _ = detect(text and text.encode())
        assert (n_words, sorted((d.first, d.label) for d in base)) == (len(words), want), text


def test_higher_ranks_suppress_what_they_contain():
    def labels(text):
        return [d.label for d in detect(text.encode())[2]]

    assert len(rules()) > 200
    assert labels(TEXTS[0]) == labels("The MIT X11 License") == ["mit"]
    assert labels(TEXTS[2]) == ["cc-by-nc-4.0"]
    assert sorted(labels(TEXTS[3])) == ["gpl-3.0", "lgpl-2.1"]
    assert labels(TEXTS[4]) == labels(TEXTS[5]) == ["apache-2.0"]
    assert labels("a permit and a license to sing") == []


NOTICES = {
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl-2.1",
    "the GNU Affero General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or": "agpl-3.0",
    "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl-2.0",
    "BSD License": "bsd", "Mozilla Public License": "mpl", "the Eclipse Public License.": "epl", "GPLv3": "gpl-3.0", "LGPL v2.1": "lgpl-2.1",
    "GNU Lesser General Public License": "lgpl", "Mozilla Public License, v. 2.0": "mpl-2.0", "3-clause BSD license": "bsd-3-clause",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation": "bsl-1.0",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
    "This is free and unencumbered software released into the public domain.": "unlicense",
}


def test_usual_notices_and_license_texts():
    assert {text: [d.label for d in detect(text.encode())[2]] for text in NOTICES} == {text: [label] for text, label in NOTICES.items()}


def test_every_license_is_found_by_its_own_tag_and_address():
    for rule in rules():
        if rule.rank == 0:
            tag = rule.pattern.pattern.decode().removeprefix("(?<= )").split("(?")[0]
            assert rule.label in [d.label for d in detect(tag.encode())[2]], rule.label


def test_contained_detections_go_as_in_a_comparison_of_all():
    rng = random.Random(8)
    few = [rules()[n] for n in (0, 1, 100, 200, 250, -1)]
    for _ in range(300):
        found = [(a, a + rng.randrange(1, 9), rng.choice(few)) for a in rng.choices(range(20), k=rng.randrange(15))]
        kept = []
        for start, end, rule in sorted(found, key=lambda f: (f[2].rank, f[0] - f[1], f[0])):
            if not any(a <= start and end <= b for a, b, _ in kept):
                kept.append((start, end, rule))
        assert sorted((a, b, r.rank) for a, b, r in uncontained(found)) == sorted((a, b, r.rank) for a, b, r in kept)


def test_time_grows_with_the_text():
    sentence = b"This is under the MIT License and the GNU General Public License version 2, see Apache License 2.0. "
    detect(sentence)
    took = []
    for times in (1000, 8000):
        began = time.perf_counter()
        assert len(detect(sentence * times)[2]) == 3 * times
        took.append(time.perf_counter() - began)
    assert took[1] < 24 * took[0]


def test_report(spark, tmp_path):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("d", F.lit(1))
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in license_report(spark, str(tmp_path)).collect()}
    assert rows[2]["labels"] == "cc-by,cc-by-nc-4.0" and rows[2]["base_labels"] == "cc-by" and rows[2]["n_base"] == 2
    assert (rows[2]["first_word"], rows[2]["last_word"]) == (2, 8)
    assert rows[7]["first_word"] is None and rows[8]["base_labels"] == "" and rows[8]["score"] == 0
    assert rows[9]["n_words"] == 60002 and rows[9]["first_word"] == 60000
