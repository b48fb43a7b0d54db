"""Token alignment against a plain merge of whole texts, on small made-up texts with odd ones among them."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm import alignment

TEXTS = ["The quick brown fox jumps over the lazy dog", "the quicker brown foxes", "Größe, naïve café 東京 😀", "a\n b \n\tc", " leading and trailing ",
         "two  blanks   and more", "", None, "marks <|endoftext|> </s> in a text", "a ▁ mark that one side changes", "nul \0 and é", "word " * 400 + "end",
         "The quick brown fox jumps over the lazy dog", "x" * 3000]


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spans(lengths: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(lengths).tolist()
    return list(zip([0, *ends], ends))


def plain(text: str | None, first, second) -> tuple[int, int, int, str, list]:
    """Tokens of both sides, groups, their digest and all overlapping pairs of ids, token by token."""
    none = (0, 0, 0, "", [])
    if not text:
        return none
    encoded = first.encode(" " + text, add_special_tokens=False)
    a, b = encoded.ids, second.encode(text)
    # Every token of the byte-level side shows each of its bytes as one character.
    spans_a = spans([len(first.id_to_token(k)) for k in a])
    pieces = [bytes([int(second.id_to_piece(k)[3:-1], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
    if b"".join(pieces) != (" " + text).encode():
        return none
    spans_b = spans([len(p) for p in pieces])
    links = [(x, y) for x, (s, e) in zip(a, spans_a) for y, (t, f) in zip(b, spans_b) if max(s, t) < min(e, f)]
    groups, start = [], 0
    for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
        groups.append("|".join(",".join(str(x) for x, (s, e) in zip(ids, where) if start <= s and e <= end) for ids, where in ((a, spans_a), (b, spans_b))))
        start = end
    return len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


def expected(texts: list, sides) -> list[tuple]:
    found = [plain(t, *sides) for t in texts]
    docs = Counter(pair for *_, links in found for pair in set(links))
    top: dict = {}
    for (a, _), n in docs.items():
        top[a] = max(top.get(a, 0), n)
    return [(*counts, len(links), sum(docs[p] == top[p[0]] for p in links), sum(docs[p] for p in links)) for *counts, links in found]


def aligned(spark, texts: list) -> list[tuple]:
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, pairs int, n_a string").repartition(3)
    found = alignment.align_tokens(docs).orderBy("id").collect()
    return [(r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_links, r.n_best, r.count_sum) for r in found]


def test_texts_align_as_token_by_token(spark, sides):
    assert aligned(spark, TEXTS) == expected(TEXTS, sides)


def test_a_table_of_pairs_in_many_slices_counts_the_same(spark, sides, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 40)
    assert aligned(spark, TEXTS[:5]) == expected(TEXTS[:5], sides)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string")
    found = alignment.align_tokens(docs).collect()
    assert len(found) == 3 and {r.count_sum for r in found} == {3 * found[0].n_links}
    assert alignment.align_tokens(docs.limit(0)).collect() == []
