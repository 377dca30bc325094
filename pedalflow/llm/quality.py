"""Quality rules with thresholds learned from each language and source.

Every document is measured on its whole text: symbols and repeated words per
word, repeated lines per line, and capitals per word. Fixed cutoffs suit no
two corpora, so the limit of each measure comes from the documents
themselves. KLL quantile sketches are built per (language, source), merged
into one per language and one for the whole corpus, and a document is
rejected when a measure lies far outside the middle half of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import words as W
from pedalflow.llm.scratch import saved
from pedalflow.storage import read_input

MEASURES = "n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long"
SYMBOLS = "#*$%&|<>"

#: Measures that are judged, with the least distance from the middle half that counts as far.
JUDGED = {"symbols_per_word": 0.3, "repeated_share": 0.15, "dup_line_share": 0.3, "capitals_per_word": 1.0}

#: Interquartile ranges beyond the middle half at which a measure is far outside.
FENCE = 4.0

#: A group with fewer documents uses the quartiles of its language, or of the whole corpus.
LEAST_GROUP = 100


def _covered_by_repeats(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of `size` words that occurs twice or more in its row."""
    counts = np.diff(offsets)
    windows, ends = W.hash_windows(hashes, offsets, size)
    again = W.repeated(windows, ends)
    rows = W.row_numbers(ends)
    at = offsets[:-1][rows] + np.arange(len(windows)) - ends[:-1][rows]
    at = at[again & (counts[rows] >= size)]
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + size, -1)
    return np.cumsum(steps[:-1]) > 0


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text of a column; null counts as empty."""
    raw, offsets = W.text_bytes(column)
    hashes, ends = W.hash_words(column, fold_case=False)
    inside = ~W.SPACE[raw]
    lines, line_ends = W.hash_words(column, fold_case=False, gaps=W.NEWLINE)
    starts, stops = W.word_spans(raw, offsets, W.NEWLINE)
    seen = W.running(inside)
    filled = seen[stops] > seen[starts]
    line_rows = W.row_numbers(line_ends)[filled]
    filled_ends = np.searchsorted(line_rows, np.arange(len(column) + 1))
    later = W.repeated(lines[filled], filled_ends, but_first=True)
    covered = _covered_by_repeats(hashes, ends, 5)
    symbol = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
    per_row = lambda flags, at: np.diff(W.running(flags)[at])
    return {
        "n_words": np.diff(ends),
        "word_chars": per_row(inside & ((raw & 0xC0) != 0x80), offsets),
        "n_symbols": per_row(symbol[raw], offsets),
        "n_capitals": per_row((raw >= ord("A")) & (raw <= ord("Z")), offsets),
        "n_lines": np.diff(filled_ends),
        "n_dup_lines": per_row(later, filled_ends),
        "n_repeat_words": per_row(covered, ends),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text"):
            found = measure_texts(part.column("text"))
            keys = [part.column(c) for c in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays(
                [*keys, *(pa.array(v, pa.int64()) for v in found.values())], ["doc_id", "lang", "source", *found])


def _ratios(measured: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return measured.withColumns({
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capitals_per_word": F.col("n_capitals") / words,
    })


def thresholds(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure per (lang, source).

    Null languages and sources are groups of their own. The sketches of the
    groups are merged for the levels above, so documents are read once.
    """
    groups = saved(
        measured.where("n_words > 0").groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in JUDGED)), "quality-sketches")

    def level(*keys: str) -> DataFrame:
        merged = groups.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in JUDGED))
        return merged.select(*keys, F.struct("n", *(
            F.kll_sketch_get_quantile_double(m, F.array(F.lit(0.25), F.lit(0.75))).alias(m) for m in JUDGED)).alias("q"))

    by_lang = level("lang").select(F.col("lang").alias("of_lang"), F.col("q").alias("q_lang"))
    joined = (level("lang", "source").join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
              .crossJoin(level().select(F.col("q").alias("q_all"))))
    chosen = (F.when(F.col("q.n") >= LEAST_GROUP, F.col("q"))
              .when(F.col("q_lang.n") >= LEAST_GROUP, F.col("q_lang")).otherwise(F.col("q_all")))
    limits = joined.select("lang", "source", chosen.alias("q"))
    reach = {m: F.greatest(FENCE * (F.col(f"q.{m}")[1] - F.col(f"q.{m}")[0]), F.lit(least)) for m, least in JUDGED.items()}
    return limits.select("lang", "source", *(
        F.struct((F.col(f"q.{m}")[0] - reach[m]).alias("low"), (F.col(f"q.{m}")[1] + reach[m]).alias("high"))
        .alias(f"{m}_limits") for m in JUDGED))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Needs doc_id, text, lang and source; other columns are ignored. A text
    without words (null, empty or blank) has zero measures and fails the base
    rule. Repeated rows are judged alike. An empty table gives no rows.
    """
    columns = docs.select("doc_id", "text", "lang", "source")
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "lang", "source"))
    measured = saved(columns.mapInArrow(_measured, f"{kinds}, {MEASURES}"), "quality-measures")
    ratios = _ratios(measured)
    limits = saved(thresholds(ratios), "quality-limits").withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = ratios.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                         & F.col("source").eqNullSafe(F.col("of_source")), "left")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    broken = F.array_compact(F.array(*(
        F.when(~F.col(m).between(F.col(f"{m}_limits.low"), F.col(f"{m}_limits.high")), F.lit(m)) for m in JUDGED)))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every row of `documents`."""
    return judge_quality(read_input(spark, data_dir, "documents"))
