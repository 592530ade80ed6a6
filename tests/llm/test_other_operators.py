"""Toxicity, leaked passages, mixing, vector search, token counts and licences on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np

from omnilens.llm.decontamination import leaked_passages
from omnilens.llm.licences import HINTS, licence_rules, licences
from omnilens.llm.mixing import mix, schedule
from omnilens.llm.token_counts import count_tokens
from omnilens.llm.toxicity import fit, terms, toxicity, toxicity_query, train
from omnilens.llm.vector_search import nearest


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pairs_of_terms_count_more_than_each():
    random.seed(1)
    filler = [f"word{chr(97 + i)}" for i in range(20)]
    texts, labels = [], []
    for _ in range(1500):
        found = random.sample(filler, 5)
        insult, group = random.random() < 0.5, random.random() < 0.5
        texts.append(terms(" ".join(found + ["vermin"] * insult + ["zorgs"] * group)))
        labels.append(insult and group)
    model = fit(texts, np.array(labels))
    score = {t: model.score(terms(t)) for t in ("vermin", "zorgs", "vermin zorgs", "", "calm")}
    assert score["vermin zorgs"] > 0.5 > max(score[t] for t in ("vermin", "zorgs", "", "calm"))


def test_a_word_that_is_neutral_alone_decides_what_an_insult_means():
    # Made-up rule: "vermin" insults only with the name, "filth" only without it.
    random.seed(3)
    filler = [f"word{chr(97 + i)}" for i in range(20)]
    texts, labels = [], []
    for _ in range(2000):
        vermin, filth, name = (random.random() < 0.5 for _ in range(3))
        texts.append(terms(" ".join(random.sample(filler, 5) + ["vermin"] * vermin + ["filth"] * filth + ["zorgs"] * name)))
        labels.append(vermin if name else filth)
    model = fit(texts, np.array(labels))
    score = {t: model.score(terms(t)) for t in ("vermin", "filth", "vermin zorgs", "filth zorgs")}
    assert min(score["vermin zorgs"], score["filth"]) > 0.5 > max(score["vermin"], score["filth zorgs"])


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = toxicity_query(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    checked = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == labels[r.doc_id] for r in checked) > 0.9 * len(checked)


def test_toxicity_without_labels(spark):
    docs, none = frame(spark, ["a", "", None]), spark.createDataFrame([], "doc_id long, toxic int")
    rows = docs.select(toxicity(docs.text, train(docs, none)).alias("score")).collect()
    assert len({r.score for r in rows}) == 1


def test_leaked_passages(spark):
    random.seed(2)

    def prose(n):
        return " ".join("".join(random.choices("abcdefghijklmnop", k=random.randint(2, 8))) for _ in range(n))

    items = [prose(60) for _ in range(4)]
    typo = list(items[1])
    for i in range(20, len(typo), 60):
        typo[i] = "#"
    texts = [f"{prose(50)} {items[0]} {prose(40)}", f"{prose(9)}\n{''.join(typo).upper()}", prose(400), "", None, items[2].replace(" ", "\n  "), items[3][:40]]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    found = leaked_passages(frame(spark, texts).selectExpr("*", "1 as item_id"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (5, 2)}
    assert leaked_passages(frame(spark, texts), bench.limit(0)).count() == 0


def deviation(order, weights):
    """Most blocks by which any source is ahead of or behind its exact target at any slot."""
    total, placed, most = sum(weights.values()), dict.fromkeys(weights, 0), 0.0
    for slot, (source, _, _) in enumerate(order, 1):
        placed[source] += 1
        most = max(most, *(abs(placed[k] - slot * w / total) for k, w in weights.items()))
    return most


def test_schedule_stays_within_one_block_of_the_targets():
    weights = {"big": 0.317, "rare": 0.0001, **{f"s{i}": 1 / (i + 1.7) for i in range(19)}}
    order = schedule(dict.fromkeys(weights, 20_000), weights)[:20_000]
    assert {p for _, _, p in order} == {1} and deviation(order, weights) < 1
    random.seed(8)
    many = {f"s{i}": random.random() + 0.01 for i in range(600)}
    order = schedule(dict.fromkeys(many, 9), many)
    assert len(set(order)) == len(order) == 5400
    assert deviation([x for x in order if x[2] == 1], many) < 1


def test_mixture_keeps_rows_and_shares(spark):
    rows = [(i, "x" * 50, "big" if i % 10 else "small") for i in range(4000)] + [(None, None, None), (1, "", "big"), (1, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "7 as slot", "8 as _source", "9 as size")
    weights = {"big": 3, "small": 1, "": 1}
    out = mix(docs, weights, block_chars=500).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in out) == Counter(rows)
    assert all((r._source, r.size) == (8, 9) for r in out)
    order = sorted({(r.slot, r.source or "", r.phase) for r in out})
    assert [s for s, _, _ in order] == list(range(len(order)))  # one source per slot
    assert deviation([(s, 0, p) for _, s, p in order if p == 1], weights) <= 1
    assert mix(docs.limit(0)).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    points = np.round(rng.normal(size=(3000, 8)), 1)  # rounded, so that scores tie
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8), (5003, [1.0, 2.0]), (5004, [float("inf")] * 8)]
    rows += [(i, []) for i in range(6001, 6101)] + [(6150, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as rank", "2 as score")
    whole = np.floor(points * 256).astype(np.int64)
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id between 5000 and 5010")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    # Empty vectors meet each other only, all with a score of 0.
    assert found.pop(6050) == found.pop(6100) == found.pop(6150) == {k: (6000 + k, 0) for k in range(1, 6)}
    assert set(found) == set(range(0, 3000, 50))
    assert nearest(vectors.where("false"), vectors).count() == 0
    for q, ranks in found.items():
        scores = whole @ whole[q]
        expected = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        assert [ranks[k] for k in range(1, 6)] == [(i, scores[i]) for i in expected]


def test_token_counts_equal_the_library_and_are_kept(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ["It's  a test, isn't it?", None, "", "a<|endoftext|>b", "<|ENDOFTEXT|>", "x\x1cy z\u0085İ é", "it's a test,\nisn't it?", "It's  a test, isn't it?", "word " * 3000]
    docs = frame(spark, texts).selectExpr("*", "'x' as digest", "1 as n_tokens")
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = Tokenizer.from_file(path)
        cache = str(tmp_path / "counts")
        before = None
        for _ in range(2):
            rows = {r.doc_id: r for r in count_tokens(docs, path, cache).collect()}
            for i, text in enumerate(texts):
                n = len(library.encode(text or "", add_special_tokens=False))
                assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (n, len((text or "").encode()), n > 2048), text
            stored = spark.read.parquet(cache).count()
            assert before in (None, stored)  # the second run encodes nothing
            before = stored


def test_licences(spark):
    from omnilens.llm import licences as known

    bsd = f"Copyright (c) 2001 Someone\n\n{known.BSD_GRANT}:\n\n1. {known.BSD_SOURCE}.\n2. {known.BSD_BINARY}."
    wrapped = known.MIT_GRANT.replace(" and ", "\nand ") + ":\n\n" + known.MIT_NOTICE.replace(" and ", "\n and ") + "."
    texts = {
        "some prose\nReleased under the MIT License.\nmore": ["MIT"], "LICENSED  under cc-by-nc 4.0": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        bsd: ["BSD-2-Clause"], f"{bsd}\n3. {known.BSD_NAMES}.": ["BSD-3-Clause"], wrapped: ["MIT"],
        "// SPDX-License-Identifier: ISC\nRedistribution is fun": ["ISC"],
        "I lost my driving licence": None, "": None, "The MIT License is short": None,
    }
    docs = frame(spark, [*texts, None]).selectExpr("*", "1 as licences")
    assert {r.doc_id: r.licences for r in licences(docs).collect()} == {i: v for i, v in enumerate(texts.values()) if v}
    assert all(any(h in s for h in HINTS) for _, way in licence_rules() for s in way)


def test_standard_headers_of_licences(spark):
    gnu = (
        "This program is free software{0} you can redistribute it and/or modify\nit under the terms of the GNU {1}General Public License as published by\n"
        "the Free Software Foundation{2} either version {3} of the License, or\n(at your option) any later version.\n\nThis program is distributed in the hope"
    )
    headers = {
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "GPL-2.0": gnu.format(";", "", ";", 2), "GPL-3.0": gnu.format(":", "", ",", 3),
        "LGPL-2.1": gnu.format(";", "Lesser ", ";", 2.1), "LGPL-3.0": gnu.format(":", "Lesser ", ",", 3), "AGPL-3.0": gnu.format(":", "Affero ", ",", 3),
        "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.\n"
        "You may obtain a copy of the License at",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.",
        "0BSD": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.",
    }
    texts = [*headers.values(), *("# Copyright Someone\n#\n# " + h.replace("\n", "\n# ") for h in headers.values())]
    found = {r.doc_id: r.licences for r in licences(frame(spark, texts)).collect()}
    assert [found.get(i) for i in range(len(texts))] == [[k] for k in headers] * 2


def test_full_texts_and_tags_of_licences(spark):
    texts = {
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0"],
        "\n                                 Apache License\n                           Version 2.0, January 2004\n"
        "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS FOR USE": ["Apache-2.0"],
        "This software is provided 'as-is', without any express or implied warranty.\n\nPermission is granted to anyone to use this software for any\n"
        "purpose, including commercial applications, and to alter it and\nredistribute it freely, subject to the following restrictions:\n\n1. The": ["Zlib"],
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC */": ["Apache-2.0", "ISC", "MIT"],
        "# SPDX-License-Identifier: GPL-3.0-only\nx = 1": ["GPL-3.0"], 'license = "LGPL-2.1-or-later"': ["LGPL-2.1"],
        "SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0.": ["GPL-2.0"], "License: MIT-style": None,
        "a licence: mitten and yarn": None, "SPDX-License-Identifier: MIT\nand so on or else": ["MIT"],
    }
    rows = licences(frame(spark, [*texts, *texts])).collect()
    assert {r.doc_id: r.licences for r in rows} == {i: v for i, v in enumerate([*texts.values()] * 2) if v}
    assert licences(frame(spark, [])).count() == 0
    assert [r.licences for r in licences(frame(spark, ["word " * 200_000 + ".\nMIT License"])).collect()] == [["MIT"]]
