"""Licence recognition by sentence rules.

A text is cut into sentences once. Each sentence, without regard to case, punctuation,
line wraps and comment signs, is looked up in a table of known licence sentences, and
the resulting sequence of identifiers is matched against rules: ordered lists of
identifiers that together state a licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import rows

#: Licences of the GNU family: short name -> (word in its title, versions).
GNU = {"GPL": ("", ["2", "3"]), "LGPL": ("Lesser ", ["2.1", "3"]), "AGPL": ("Affero ", ["3"])}

#: Licences that a source file may name by a tag: identifier in the tag -> licence.
TAGS = {name: name for name in ("Apache-2.0", "MIT", "ISC", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")}
TAGS |= {f"{kind}-{full}{end}": f"{kind}-{full}" for kind, (_, versions) in GNU.items() for v in versions
         for full in [v if "." in v else f"{v}.0"] for end in ("", "-only", "-or-later", "+")}


def _gnu_sentences() -> dict[str, list[str]]:
    """The usual header of the GNU licences, which older texts cut with a semicolon before the version."""
    out = {}
    for kind, (word, versions) in GNU.items():
        name, by = f"GNU {word}General Public License", "as published by the Free Software Foundation"
        terms = "you can redistribute it and/or modify it under the terms of the " + name
        out[f"{kind}-terms"] = [f"{terms} {by}"]
        for v in versions:
            later = f"either version {v} of the License, or (at your option) any later version"
            out[f"{kind}-{v}-terms"] = [f"{terms} {by}, {later}", f"{terms} version {v} {by}", f"{terms}, version {v}, {by}", f"{terms} {by}, version {v} of the License",
                                        f"{terms} {by}, version {v}"]
            out[f"{kind}-{v}-notice"] = [f"{start} under the {name}, version {v}" for start in ("This work is licensed", "Licensed")]
            out[f"version-{v}"] = [later, f"version {v} of the License", f"either version {v} of the License"]
    return out


#: Known licence sentences: identifier -> wordings. A wording is one sentence; it holds no ``;`` or ``:`` before a blank.
SENTENCES = {
    "apache-2.0-notice": ["Licensed under the Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "apache-2.0-comply": ["you may not use this file except in compliance with the License"],
    "apache-2.0-asis": ["Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "mit-include": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "mpl-2.0-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-advertise": ["All advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
                    "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission"],
    "cc-by-nc-4.0-notice": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
    "cc-by-4.0-notice": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-4.0-notice": ["Licensed under CC BY-SA 4.0"],
    "reserved": ["All rights reserved"],
} | _gnu_sentences() | {f"tag-{tag}": [f"SPDX-License-Identifier: {tag}"] for tag in TAGS}

BSD = ["bsd-grant", "bsd-source", "bsd-binary"]

#: Ordered licence rules: the identifiers must follow each other among the known sentences of a text.
RULES = [
    ("Apache-2.0", ["apache-2.0-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-include"]),
    *[(f"{kind}-{v if '.' in v else v + '.0'}", ids) for kind, (_, versions) in GNU.items() for v in versions
      for ids in ([f"{kind}-{v}-notice"], [f"{kind}-{v}-terms"], [f"{kind}-terms", f"version-{v}"])],
    ("MPL-2.0", ["mpl-2.0-notice"]),
    ("ISC", ["isc-grant"]),
    # The header of these licences says "All rights reserved" before it grants some.
    *[(name, lead + ids) for name, ids in (("BSD-4-Clause", [*BSD, "bsd-advertise", "bsd-endorse"]), ("BSD-3-Clause", [*BSD, "bsd-endorse"]), ("BSD-2-Clause", BSD))
      for lead in ([], ["reserved"])],
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-notice"]),
    ("CC-BY-4.0", ["cc-by-4.0-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-notice"]),
    *[(name, [f"tag-{tag}"]) for tag, name in TAGS.items()],
    ("all-rights-reserved", ["reserved"]),
]

#: Words that the name of a copyright holder may have where a wording names one.
NAME_WORDS = 40

#: Steps that leave of a text its words in lower case, ``\n`` where a line ends that may or may not end a sentence,
#: and ``|\n`` where a sentence ends. Every step passes the text once, however long a run of blank lines or signs is.
STEPS = [
    (r"(License-Identifier:[^\n]*+)\n", "$1\n\n"),  # a tag ends with its line
    (r"(?! [A-Za-z0-9.!?:;\n])[^A-Za-z0-9.!?:;\n]++", " "),  # all but single blanks, which may stay
    (r"\n ?\n[ \n]*+", "|"),  # an empty line ends a sentence
    (r"\n ?(?=[a-z])", " "),  # a line that starts with a small letter goes on
    (r"[.!?:;](?=[ \n|]|\z)(?<!\b(?:v|Inc|Ltd|Co|Corp|License.Identifier).)", "|"),
    (r"(?! [A-Za-z0-9|\n])[^A-Za-z0-9|\n]++", " "),
    (r" ?\n? ?\|[ \n|]*+", "|\n"),
    (r" ?\n ?", "\n"),
    (r"\|\n[0-9]++ ", "|\n"),  # numbers of clauses
]


def pieces(text: Column) -> Column:
    """The lines and sentences of a text as an array; those that end a sentence end with ``|``."""
    for pattern, by in STEPS:
        text = F.regexp_replace(text, pattern, by)
    return F.split(F.lower(F.trim(text)), "\n")


def plain(wording: str) -> str:
    """A known wording as it is looked up, without the name of a copyright holder."""
    return re.sub("^neither the name of .*? nor ", "neither nor ", re.sub("[^a-z0-9]+", " ", wording.lower()).strip())


def telling_words(wordings: list[str]) -> list[str]:
    """A few long words of which every wording has one, so a text without them holds none of the wordings."""
    left, chosen = {w: {x for x in w.split() if len(x) >= min(7, max(map(len, w.split())))} for w in wordings}, []
    while left:
        chosen.append(max(sorted(set().union(*left.values())), key=lambda x: sum(x in w for w in left)))
        left = {w: long for w, long in left.items() if chosen[-1] not in w}
    return chosen


def known_sentences(text: Column, known: dict[str, list[str]]) -> Column:
    """Identifiers of the ``known`` sentences of a text, in its order.

    A sentence starts and ends at a sentence end or a line end. A line that starts with
    a capital may also go on with the sentence before it, so a line whose first word
    starts a known sentence is looked up together with the lines after it, as far as the
    longest such sentence reaches.
    """
    table = {plain(w): name for name, wordings in known.items() for w in wordings}
    heads: dict[str, list[str]] = {}
    for wording in sorted(table, key=len, reverse=True):
        heads.setdefault(wording.split()[0], []).append(wording)
    reach = {head: max(len(w.split()) + NAME_WORDS * w.startswith("neither nor ") for w in wordings) for head, wordings in heads.items()}
    entry = lambda w: F.struct(F.lit(w).alias("wording"), F.lit(table[w]).alias("name"))
    by_head = F.create_map(*[x for head, wordings in heads.items() for x in (F.lit(head), F.array(*map(entry, wordings)))])
    words = F.create_map(*[F.lit(x) for pair in reach.items() for x in pair])

    def starting(all_lines: Column, line: Column, at: Column) -> Column:
        """The identifier of the longest known sentence that starts with this line and ends with it or a later one."""
        head = F.substring_index(F.rtrim(line, F.lit("|")), " ", 1)
        lines = F.substring_index(F.array_join(F.slice(all_lines, at + 1, F.try_element_at(words, head)), "\n"), "|", 1)
        lines = F.regexp_replace(lines, r"^neither\sthe\sname\sof\s[^|]*?\snor\s", "neither nor ")
        same = lambda lines, known: (F.translate(lines, "\n", " ").startswith(known["wording"])
                                     & F.substring(lines, F.length(known["wording"]) + 1, F.lit(1)).isin("", "\n"))
        hits = F.transform(F.array(lines), lambda lines: F.filter(F.try_element_at(by_head, head), lambda known: same(lines, known)))
        return F.when(F.try_element_at(words, head).isNotNull(), F.try_element_at(F.element_at(hits, 1), F.lit(1))["name"])

    # The value of an array's element is computed once, not once per use: hence the arrays of one element.
    found = F.transform(F.array(pieces(text)), lambda all_lines: F.transform(all_lines, lambda line, at: starting(all_lines, line, at)))
    return (F.when(F.lower(text).rlike("|".join(telling_words(list(table)))), F.array_compact(F.element_at(found, 1)))
            .otherwise(F.array().cast("array<string>")))


def stated(sentences: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Each licence that the identifiers state, with the identifiers of its rule.

    Long rules come first and use up what they match, so two clauses of a three-clause
    text are no licence of their own, while another two-clause text beside it is.
    """
    mark = lambda ids: "".join(f"<{i}>" for i in ids)
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, ids)).alias("sentences"), F.lit(mark(ids)).alias("mark")) for name, ids in ordered])
    hit = "struct<licence: string, sentences: array<string>>"
    start = F.struct(F.concat(F.lit("<"), F.array_join(sentences, "><"), F.lit(">")).alias("line"), F.array().cast(f"array<{hit}>").alias("hits"))

    def step(so_far: Column, rule: Column) -> Column:
        one = F.array(F.struct(rule["licence"].alias("licence"), rule["sentences"].alias("sentences")).cast(hit))
        return F.struct(F.replace(so_far["line"], rule["mark"], F.lit("<>")).alias("line"),
                        F.when(so_far["line"].contains(rule["mark"]), F.concat(so_far["hits"], one)).otherwise(so_far["hits"]).alias("hits"))

    return F.when(F.size(sentences) > 0, F.aggregate(table, start, step, lambda x: x["hits"])).otherwise(F.array().cast(f"array<{hit}>"))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  known: dict[str, list[str]] | None = None, rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fp``, ``licences`` (in rule order, each once), ``sentences`` (identifiers in text order), ``stated``.

    A licence is found when one of its rules occurs without a gap in the sequence of
    known sentences; unknown sentences in between don't count. ``stated`` holds each
    licence with the identifiers that state it. Missing and empty texts give empty
    arrays, and so do licences that no rule names: an empty array means that none of the
    known ones is stated, not that there is no licence. A tag that combines several
    licences isn't known. Repeated rows each keep a row. Each row is judged by itself: no shuffle.
    """
    known, rules = known or SENTENCES, rules or RULES
    seen = docs.select(*rows.key_of(id_col, text_col), known_sentences(rows.text_of(text_col), known).alias("sentences"))
    seen = seen.select("id", "fp", "sentences", stated(F.col("sentences"), rules).alias("stated"))
    names = F.array(*[F.lit(name) for name in dict.fromkeys(name for name, _ in rules)])
    licences = F.when(F.size("stated") > 0, F.array_intersect(names, F.col("stated.licence"))).otherwise(F.array().cast("array<string>"))
    return seen.select("id", "fp", licences.alias("licences"), "sentences", "stated")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences stated in each document: ``doc_id``, ``licences``, ``sentences``."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(rows.shown_id("doc_id"), "licences", "sentences")


def licence_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A row per document and licence it states: ``doc_id``, ``licence``, ``sentences`` (identifiers of the sentences that state it)."""
    found = scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(rows.shown_id("doc_id"), F.inline("stated"))
