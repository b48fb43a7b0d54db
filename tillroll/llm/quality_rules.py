"""Quality rules with cross-document line frequency.

Boilerplate shows in lines that many documents of one host share. Each document's
lines are normalised and hashed, documents are counted per host and line, lines
above the limit are removed, and documents that little is left of are rejected,
beside those that fail the rules on length and repetition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import rows
from tillroll.llm.strings import Words, mix

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8

MEASURES = ("id long, fp long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, lines array<struct<line: long, before: long, after: long, words: int>>")


def line_hash(line: bytes) -> int:
    """Hash of a line without regard to letter case and white space; 0 for a line without words."""
    words = line.lower().split()
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63 if words else 0


def _lines(text: bytes) -> tuple[int, list[dict]]:
    """Lines equal to an earlier one, and for each distinct line its hash, its neighbours' hashes and its words."""
    lines = [x for x in text.split(b"\n") if x.strip(BLANKS)]
    hashes = [0, *map(line_hash, lines), 0]
    out: dict[int, dict] = {}
    for k, line in enumerate(lines, 1):
        n = len(line.split())
        if hashes[k] in out:
            out[hashes[k]]["words"] += n
        else:
            out[hashes[k]] = {"line": hashes[k], "before": hashes[k - 1], "after": hashes[k + 1], "words": n}
    return len(lines) - len(set(lines)), list(out.values())


def repeated_words(words: Words, width: int = REPEAT_WIDTH) -> np.ndarray:
    """Per text, the words inside windows of ``width`` words that the text holds twice or more."""
    at, h = words.windows(width)
    _, inverse, counts = np.unique(h ^ mix(words.owner[at].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    at = at[counts[inverse] > 1]
    edges = np.bincount(at, minlength=len(words.owner) + 1)[: len(words.owner) + 1] - np.bincount(at + width, minlength=len(words.owner) + 1)
    covered = np.cumsum(edges)[: len(words.owner)] > 0
    return np.bincount(words.owner[covered], minlength=len(words.counts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("fp", pa.int64()), ("host", pa.string()), *((c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                        ("lines", pa.list_(pa.struct([("line", pa.int64()), ("before", pa.int64()), ("after", pa.int64()), ("words", pa.int32())])))])
    for held in rows.batched(batches):
        repeats = repeated_words(Words([r["bytes"].split() for r in held]))
        out = []
        for r, n_repeat in zip(held, repeats.tolist()):
            text = r["bytes"]
            blanks = len(text) - len(text.translate(None, BLANKS))
            dup, lines = _lines(text)
            out.append({"id": r["id"], "fp": r["fp"], "host": r["host"], "n_words": sum(x["words"] for x in lines),
                        "word_chars": len(text.decode("utf-8", "replace")) - blanks,
                        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)), "n_dup_lines": dup,
                        "n_repeat_words": n_repeat, "lines": lines})
        yield pa.RecordBatch.from_pylist(out, schema)


def measure(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row of measures per row of ``docs``, with its distinct lines."""
    host = F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host")
    return rows.texts(docs, id_col, text_col, host).mapInArrow(_measure, MEASURES)


def boilerplate(found: list[dict], max_copied: float) -> list[int]:
    """Those of a host's widespread lines whose surroundings differ, taking lines in a fixed order as one block.

    Each line comes with its ``docs``, its most common neighbours ``before`` and
    ``after``, and ``copied``, the documents that have it between those two. A line
    with ``copied`` up to ``max_copied`` of its documents is boilerplate. Another one
    is if it keeps to a boilerplate line whose own surroundings differ as much among
    the documents of both: so a footer is followed from its first line to its last,
    and never on into the text of a document that exists in many copies.
    """
    beside, alike = defaultdict(list), {}
    for x in found:
        if x["copied"] <= max_copied * x["docs"]:
            alike[x["line"]] = x["copied"]
        else:
            beside[x["before"]].append(x)
            beside[x["after"]].append(x)
    # The most documents that can have a line in the same surroundings, smallest first.
    todo = [(n, line) for line, n in alike.items()]
    heapify(todo)
    while todo:
        n, line = heappop(todo)
        for x in beside[line]:
            if x["line"] not in alike and n <= max_copied * x["docs"]:
                alike[x["line"]] = max(n, x["docs"] - x["copied"])
                heappush(todo, (alike[x["line"]], x["line"]))
    return list(alike)


def frequent_lines(lines: DataFrame, hosts: DataFrame, max_docs: int, max_share: float, max_copied: float) -> DataFrame:
    """(``host``, ``line``) of lines that too many documents of a host hold in differing surroundings.

    Too many are more than ``max_share`` of the host's documents (``host_docs`` in
    ``hosts``), and more than ``max_docs``, as a few may share a line by chance.

    In copies of one document a line keeps its neighbours, and so do those. Such lines
    are copied content, which deduplication handles, and not boilerplate.
    """

    def judge(host: pa.Table) -> pa.Table:
        found = boilerplate(host.to_pylist(), max_copied)
        return pa.table({"host": pa.array([host["host"][0].as_py()] * len(found), pa.string()), "line": pa.array(found, pa.int64())})

    placed = lines.groupBy("host", "line", "before", "after").agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.struct("n", "before", "after")).alias("most")
    # A host has at most its mean number of lines per document / max_share such lines, whatever its size.
    return (placed.groupBy("host", "line").agg(F.sum("n").alias("docs"), most).filter(F.col("docs") > max_docs)
            .join(hosts, "host").filter(F.col("docs") > max_share * F.col("host_docs"))
            .select("host", "line", "docs", F.col("most.n").alias("copied"), "most.before", "most.after")
            .groupBy("host").applyInArrow(judge, "host string, line long"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  max_docs: int = 5, max_share: float = 0.01, max_copied: float = 0.5, min_left: float = 0.1, min_words: int = 20,
                  max_repeat_percent: int = 30) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fp``, the measures, ``base_failed``, ``words_left``, ``removed`` (line hashes), ``kept``.

    A document fails the base rules with under ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of its words in repeated passages. Of the others,
    those with under ``min_words`` words, or less than ``min_left`` of their words,
    outside frequent lines are rejected. Missing texts count as empty and fail; documents without a host share
    one; repeated rows count as documents and share a verdict.
    """
    measured = rows.stored(measure(docs, id_col, text_col, host_col), "quality-measures")
    lines = measured.select("id", "fp", "host", F.explode("lines").alias("l")).select("id", "fp", "host", "l.*")
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"))
    removed = (lines.join(frequent_lines(lines, hosts, max_docs, max_share, max_copied), ["host", "line"])
               .groupBy("id", "fp", "host").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("n"), F.collect_set("line").alias("removed")))
    # Repeated rows each bring their lines: the sum over a key covers size(removed) distinct lines n times.
    removed = removed.select("id", "fp", "host", (F.col("words") * F.size("removed") / F.col("n")).cast("long").alias("words_removed"), "removed")
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measured.drop("lines").join(removed, ["id", "fp", "host"], "left")
            .withColumn("words_left", F.col("n_words") - F.coalesce("words_removed", F.lit(0)))
            .withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= min_words) & (F.col("words_left") >= min_left * F.col("n_words")))
            .drop("words_removed"))


def clean_documents(docs: DataFrame, judged: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length_col: str | None = "n_chars") -> DataFrame:
    """The kept documents, without their frequent lines; ``length_col``, if there, is brought up to date.

    Columns and their order stay as in ``docs``; repeated rows all stay.
    """

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean: list[str | None] = [None] * len(batch)
            removed, text = batch["removed"], batch["row"].field(text_col)
            for k in np.flatnonzero(removed.is_valid().to_numpy(zero_copy_only=False)).tolist():
                drop = set(removed[k].as_py())
                clean[k] = "\n".join(x for x in text[k].as_py().split("\n") if line_hash(x.encode()) not in drop)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(clean, pa.string())], ["row", "clean"])

    kept = judged.filter("kept").select("id", "fp", "removed").dropDuplicates(rows.KEY)
    joined = (docs.select(*rows.key_of(id_col, text_col), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
              .join(kept, rows.KEY).select("row", "removed"))
    out = joined.mapInArrow(without, joined.select("row").schema.add("clean", "string"))
    new = {text_col: F.coalesce("clean", F.col("row")[text_col])}
    if length_col in docs.columns:
        new[length_col] = F.coalesce(F.length("clean").cast(docs.schema[length_col].dataType), F.col("row")[length_col])
    return out.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict per document."""
    judged = quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select(rows.shown_id("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "words_left")
