"""Classifiers learn from made-up labels; fingerprints, components, licences, tokens and mixtures equal plain computations."""

from __future__ import annotations

import os
import random
import textwrap
import time

import numpy as np
import xxhash

from tillroll.llm import licences, packing, quality_classifier, simhash, source_mix, toxicity


def texts(n: int) -> tuple[list[bytes], np.ndarray]:
    """Made-up documents; those labelled 1 hold one sentence with a marked word."""
    r = random.Random(3)
    sentence = lambda: " ".join(r.choice("river mill village road stone tree house cloud".split()) for _ in range(8)) + "."
    y = np.array([k % 3 == 0 for k in range(n)], float)
    return [" ".join([sentence(), "You total numbskull!" if t else sentence(), sentence()]).encode() for t in y], y


def test_toxicity_finds_the_sentence():
    train, y = texts(300)
    w = toxicity.learn(train, y)
    s = toxicity.Sentences(train[:6])
    p = s.scores(w[:-1])
    assert ((toxicity.combined(p, s.owner, 6, w[-1]) >= 0.5) == y[:6]).all()
    assert {s.text(k) for k in np.flatnonzero(p >= 0.5)} == {"you total numbskull!"}


def test_length_alone_is_not_toxic():
    """Harmless texts joined to 40,000 words stay harmless; one toxic sentence among them still shows."""
    train, y = texts(300)
    w = toxicity.learn(train, y)
    harmless = [t for t, label in zip(train, y) if not label]
    long = b"\n".join(harmless * (40_000 // sum(len(t.split()) for t in harmless) + 1))
    s = toxicity.Sentences([long, long + b"\nyou total numbskull!", b""])
    scores = toxicity.combined(s.scores(w[:-1]), s.owner, 3, w[-1])
    assert scores[0] < 0.5 <= scores[1] and scores[2] == 0


def test_quality_learns_from_word_pairs():
    train, y = texts(300)
    w = quality_classifier.learn(train, y)
    owner, index = quality_classifier.grams(train[:30])
    z = np.bincount(owner, w[index], 30) + w[-1]
    assert z[y[:30] == 1].min() > z[y[:30] == 0].max()


def test_fingerprint_votes_bit_by_bit():
    words = "The quick brown fox THE quick brown fox jumps".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).lower(), 42) for k in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" \t".join(words).encode()) % 2**64 == want


def test_near_links_connect_what_brute_force_connects(spark):
    r = random.Random(4)
    prints = {0}
    for _ in range(60):
        x = r.getrandbits(64)
        for _ in range(r.randint(1, 6)):
            prints.add(x)
            for b in r.sample(range(64), r.randint(1, 4)):
                x ^= 1 << b
    signed = sorted(x - 2**64 if x >> 63 else x for x in prints)
    group = {x: {x} for x in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) % 2**64).bit_count() <= 3 and group[a] is not group[b]:
                joined = group[a] | group[b]
                group.update(dict.fromkeys(joined, joined))
    for tree_size in (50_000, 2):  # one tree per shard, and shards cut into blocks
        links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "print long"), tree_size=tree_size)
        found = {r.node: r.label for r in simhash.connected_components(links).collect()}
        assert {x: found.get(x, x) for x in signed} == {x: min(group[x]) for x in signed}


def test_licence_rules(spark):
    rows = [(1, "Text here.\nReleased under the MIT License."), (2, "All rights reserved. Licensed under the Apache License, Version 2.0."), (3, "no licence"),
            (4, "Permission is granted.\nThe above copyright notice and this permission\nnotice shall be included in all copies or substantial portions of the Software.")]
    found = {r.id: (r.licences, r.sentences) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (["MIT"], ["mit-notice"]), 2: (["Apache-2.0", "all-rights-reserved"], ["reserved", "apache-2.0-notice"]), 3: ([], []), 4: ([], ["mit-include"])}


GPL_HEADER = """
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""


def test_every_licence_rule_on_wrapped_text(spark):
    """Each rule's sentences as a paragraph each, wrapped at two widths, plain and as a comment."""
    rows, names = [(0, GPL_HEADER)], ["GPL-3.0"]
    for name, ids in licences.RULES:
        for width, sign in ((70, ""), (48, ""), (70, "# "), (61, " * ")):
            for nth in (0, -1):
                lines = [line for i in ids for line in [*textwrap.wrap(licences.SENTENCES[i][nth] + ".", width), ""]]
                rows.append((len(rows), "\n".join(sign + line for line in ["Copyright 2020 The Authors", "", *lines, "Own text follows."])))
                names.append(name)
    found = {r.id: r.licences for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k] for k in range(len(rows))] == [[name] for name in names]


def test_related_licences_are_told_apart(spark):
    second = GPL_HEADER.replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2")
    lesser = second.replace("GNU General Public License as", "GNU Lesser General Public License as").replace("version 2", "version 2.1").replace("program", "library")
    affero = GPL_HEADER.replace("GNU General Public License as", "GNU Affero General Public License as")
    docs = spark.createDataFrame(list(enumerate([GPL_HEADER, second, lesser, affero])), "doc_id long, text string")
    found = {r.id: r.licences for r in licences.scan_licences(docs).collect()}
    assert found == {0: ["GPL-3.0"], 1: ["GPL-2.0"], 2: ["LGPL-2.1"], 3: ["AGPL-3.0"]}


def test_licence_sentences_stand_alone(spark):
    rows = [(1, "Code: released under the MIT License; all rights\nreserved"), (2, "It is not\nreleased under the MIT License."), (3, "All rights. Reserved."),
            (4, "Released under the MIT License for now."), (5, "Licensed under CC BY 4.0\n- All rights reserved!\n")]
    found = {r.id: r.licences for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT", "all-rights-reserved"], 2: [], 3: [], 4: [], 5: ["CC-BY-4.0", "all-rights-reserved"]}


def licences_of(spark, texts):
    found = {r.id: r.licences for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    return [found[k] for k in range(len(texts))]


def bsd(*clauses):
    """The usual text of a BSD licence with these clauses after the first two."""
    words = {i: licences.SENTENCES[i][0] for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise")}
    items = [words["bsd-source"], words["bsd-binary"], *(words.get(c, c) for c in clauses)]
    numbered = "\n\n".join(textwrap.fill(f"{k}. {x}.", 60) for k, x in enumerate(items, 1))
    return f"Copyright (c) 2020, The Authors\nAll rights reserved.\n\n{textwrap.fill(words['bsd-grant'] + ':', 60)}\n\n{numbered}\n"


def test_bsd_texts_by_their_clauses(spark):
    endorse = licences.SENTENCES["bsd-endorse"][0]
    named = endorse.replace("the copyright holder", "Google Inc.")
    texts = [bsd(), bsd(endorse), bsd(named), bsd(endorse.replace("the copyright holder", "Example and Sons")), bsd("bsd-advertise", endorse), bsd(named) + "\n\n" + bsd()]
    assert licences_of(spark, texts) == [["BSD-2-Clause"], *[["BSD-3-Clause"]] * 3, ["BSD-4-Clause"], ["BSD-3-Clause", "BSD-2-Clause"]]


def test_gpl_of_one_version_and_tags(spark):
    only = ["This program is free software; you can redistribute it and/or modify it under the terms of the\nGNU General Public License version 2 as published by the Free Software Foundation.",
            "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation; version 2 of the License."]
    tags = ["// SPDX-License-Identifier: MIT\n// Copyright 2020", "/* SPDX-License-Identifier: GPL-2.0-only */\nint x;", "SPDX-License-Identifier: Unknown-1.0"]
    assert licences_of(spark, only + tags) == [["GPL-2.0"], ["GPL-2.0"], ["MIT"], ["GPL-2.0"], []]


def test_mentions_name_the_sentences_that_state_a_licence(spark, tmp_path):
    rows = [(1, "All rights reserved. Released under the MIT License."), (2, "no licence"), (3, None), (None, "Licensed under CC BY 4.0")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {(r.doc_id, r.licence, *r.sentences) for r in licences.licence_mentions(spark, str(tmp_path)).collect()}
    assert found == {(1, "MIT", "mit-notice"), (1, "all-rights-reserved", "reserved"), (None, "CC-BY-4.0", "cc-by-4.0-notice")}


def test_long_runs_of_blank_lines_and_signs_take_linear_time(spark):
    notice = "Released under the MIT License."
    runs = ["\n" * 1_000_000, " \n" * 500_000, "#\n" * 500_000, ". " * 500_000, "The\n" * 50_000, "-" * 1_000_000]
    start = time.monotonic()
    assert licences_of(spark, [run + "\n" + notice for run in runs]) == [["MIT"]] * len(runs)
    assert time.monotonic() - start < 60


def test_tokens_equal_the_tokenizer_file():
    words = packing.WordTokens(os.environ["TOKENIZER_DIR"])
    for text in ("", " ", "a  b", "Don't stop, caf\u00e9 x1 22!\n\n next\tline ", "\n x\n", "a<|endoftext|> b", "nul\0 byte", "\u00a0wide \u2003blank"):
        assert words.encode(text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_packs_take_several_pieces_of_one_short_length():
    histogram = {600: 1000, 100: 4000}
    patterns = packing.pack_histogram(histogram, 1024)
    assert sum(n for _, n in patterns) == 1000 and all(sum(p) <= 1024 for p, _ in patterns)
    assert {length: sum(p.count(length) * n for p, n in patterns) for length in histogram} == histogram


def test_mixture_meets_capped_targets(spark):
    rows = [(k, "w " * (k % 7 + 1), s) for k, s in enumerate("a" * 300 + "b" * 10 + "c" * 40)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size = {s: sum(r.size for r in found if r.source == s) for s in "abc"}
    limit, weight, target = {s: 3 * n for s, n in size.items()}, {"a": 1, "b": 2, "c": 3}, {}
    while len(target) < 3:  # hold those over their limit, share out the rest
        left, rest = sum(size.values()) - sum(target.values()), [s for s in size if s not in target]
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        target |= {s: limit[s] for s in rest if share[s] > limit[s]} or share
    for s in "abc":
        taken = sum(r.taken for r in found if r.source == s)
        assert abs(taken - target[s]) <= 1 and abs(next(r.target for r in found if r.source == s) - target[s]) < 1e-6
    assert all(0 <= r.taken <= 3 * r.size for r in found)
