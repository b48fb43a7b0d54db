"""Every corpus operator and pipeline stage on odd rows: NULLs, empty and long texts, repeats, clashing columns, no rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tillroll.llm import (exact_dedup, licences, packing, quality_classifier, quality_rules, simhash, source_mix,
                          substring_dedup, suffix_dedup, toxicity)

LONG = " ".join(f"word{k % 977} and{k % 89}" for k in range(60_000))
PLAIN = "The small river runs past the old mill and the people of the village walk there every evening when it is warm enough outside"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, row string, size int, kept string, batch int, digest int"
ROWS = [(k, t, None if k == 3 else "en", s, None, "x", "y", 1, "z", 5, 6) for k, t, s in [
    (1, PLAIN, "a"), (2, PLAIN + " again", "a"), (2, PLAIN + " again", "a"), (3, None, "b"), (4, "", None), (5, " \n\t ", "b"),
    (None, PLAIN, None), (None, None, "a"), (6, LONG, "c"), (7, "\u00e9\0\U0001f600 <|endoftext|>  two  blanks", "c"), (-(2**63) + 1, PLAIN.upper(), "c")]]

OPERATORS = {
    "exact": exact_dedup.exact_dedup, "mix": source_mix.mix_sources, "licences": licences.scan_licences, "rules": quality_rules.quality_rules,
    "simhash": simhash.near_duplicates, "words": substring_dedup.without_passages, "bytes": suffix_dedup.without_repeats,
    "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.learn([], [])), "quality": lambda d: quality_classifier.quality_scores(d, quality_classifier.learn([], [])),
}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(odd, name):
    found = OPERATORS[name](odd).collect()
    assert len(found) == len(ROWS)
    assert sum(r.id == -(2**63) for r in found) == 2


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows(odd, name):
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_packing_keeps_every_token(odd):
    pieces = packing.pack_documents(odd).collect()
    assert sum(r.start == 0 for r in pieces) == len(ROWS)
    assert packing.pack_documents(odd.limit(0)).collect() == []
    places: dict = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=lambda x: x if isinstance(x, str) else "")
def test_stages(spark, odd, tmp_path, name, stage):
    for k, docs in enumerate((odd, odd.limit(0))):
        out = stage(spark, docs, "")
        out.write.parquet(f"{tmp_path}/{k}")
        kept = spark.read.parquet(f"{tmp_path}/{k}").collect()
        if name != "packing":
            assert out.columns == odd.columns
            assert {(r.doc_id, r.text) for r in kept} <= {(r[0], r[1]) for r in ROWS}
        assert bool(kept) == (k == 0)


def test_exact_stage_keeps_one_of_repeated_rows(spark, odd):
    kept = corpus_pipeline.drop_exact_copies(spark, odd, "").collect()
    texts = ["".join((r.text or "").split()) for r in kept]
    assert len(texts) == len(set(texts)) == len({"".join((r[1] or "").split()) for r in ROWS})
