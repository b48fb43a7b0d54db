"""Measures and line frequency on small made-up documents."""

from __future__ import annotations

import random

from tillroll.llm import quality_rules


def test_boilerplate_goes_and_copies_stay(spark):
    r = random.Random(1)
    prose = lambda n: " ".join(str(r.random()) for _ in range(n))
    footer, copied = "Home  |  Contact and imprint", [prose(30), prose(30)]
    rows = [(k, f"{prose(25)}\n{footer}\n{prose(5)}", "a") for k in range(20)]  # own text around a footer
    rows += [(100 + k, "\n".join(copied), "a") for k in range(20)]  # copies of one document
    rows += [(200, (footer + "\n") * 9 + prose(2), "a"), (201, f"{prose(25)}\n{footer}", "b")]
    judged = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_docs=10, max_repeat_percent=100)
    found = {x.id: x for x in judged.collect()}
    assert all(found[k].kept and found[k].words_left == 30 for k in range(20))
    assert all(found[100 + k].kept and not found[100 + k].removed for k in range(20))
    assert not found[200].kept and found[200].words_left == 2 and not found[200].base_failed
    assert found[201].kept and not found[201].removed  # another host
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {x.doc_id: x.text for x in quality_rules.clean_documents(docs, judged).collect()}
    assert footer not in clean[0] and clean[100] == rows[20][1] and 200 not in clean


def test_boilerplate_of_several_lines_goes(spark):
    r = random.Random(2)
    prose = lambda n: " ".join(str(r.random()) for _ in range(n))
    menu, footer = [f"Menu entry {k}" for k in range(12)], ["Contact", "All prices with tax", "Back to top"]
    copied = [prose(20) for _ in range(4)]
    rows = [(k, "\n".join([*menu, prose(30), prose(30), *footer]), "a") for k in range(60)]
    rows += [(100 + k, "\n".join([*menu, *copied, *footer]), "a") for k in range(20)]  # copies of one document with the same template
    rows += [(200 + k, "\n".join([*menu, prose(2), *footer]), "a") for k in range(20)]  # hardly anything but the template
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = quality_rules.quality_rules(docs, max_docs=10, max_repeat_percent=100)
    found = {x.id: x for x in judged.collect()}
    assert {found[k].words_left for k in range(60)} == {60}
    assert {found[100 + k].words_left for k in range(20)} == {80}
    assert {found[200 + k].words_left for k in range(20)} == {2} and not any(found[200 + k].kept for k in range(20))
    clean = {x.doc_id: x.text for x in quality_rules.clean_documents(docs, judged).collect()}
    assert clean[0] == "\n".join(rows[0][1].split("\n")[12:14]) and clean[100] == "\n".join(copied)


def test_small_hosts_lose_boilerplate_too(spark):
    r = random.Random(3)
    rows = [(k, " ".join(str(r.random()) for _ in range(30)) + "\nAll prices with tax", host) for host, n in (("small", 10), ("large", 400)) for k in range(n)]
    judged = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {(x.host, x.words_left) for x in judged.collect()} == {("small", 30), ("large", 30)}


def test_what_is_left_must_be_long_enough(spark):
    r = random.Random(4)
    notice = " ".join(f"notice{k}" for k in range(22))
    rows = [(k, " ".join(str(r.random()) for _ in range(3 if k < 10 else 20)) + "\n" + notice, "a") for k in range(20)]
    judged = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {(x.words_left, x.kept) for x in judged.collect()} == {(3, False), (20, True)}


def test_measures(spark):
    text = "a b c d e f g h\nx # é*\nx # é*\n\na b c d e f g h i"
    row = quality_rules.quality_rules(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (23, 25, 4, 1, 16, True)
