"""Find spelling variants (rare words one edit from a much more frequent word) by dense tiling.

Each word's positions are split into a few windows. A single edit affects only one window, so words
at edit distance 1 share a block: all words with the same prefix and suffix around that window.
Blocks are split into strips of bounded size, and each pair of strips forms a tile, whose padded
code point matrices are compared by common prefix and suffix. A tile emits one row per word rather
than one per matching pair.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.kernels.batches import rebatch_by_key
from basketkin.llm.frames import CHUNK_BYTES, text_or_empty
from basketkin.llm.kernels.edits import find_single_edit_matches
from basketkin.operators.relational import shuffle_partitions, union_all
from basketkin.sources.scratch import ScratchChain, materialize

MIN_LENGTH = 7
_LETTERS = "[A-Za-zÀ-ÿ]"
_WINDOWS = 4


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` letters in `text`.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lowercased. Null texts yield no rows.
    """
    words = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{_LETTERS}{{{min_length:d},}}"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(words).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Count each `word` of at least `min_length` code points, keeping counts `n` >= `min_count`."""
    words = occurrences.filter(F.length("word") >= min_length).groupBy("word")
    return words.agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def group_spellings(
    words: DataFrame, ratio: int = 10, strip_chars: int = 8192
) -> DataFrame:
    """Map each distinct `word` to its preferred spelling, based on the counts in `n`.

    Neighbours differ by one inserted, deleted or substituted code point. Adds `n_near`, the number
    of neighbours; `form` and `form_n`, the most frequent neighbour (ties broken by code point
    order) and its count if it is at least `ratio` times as frequent, otherwise null; and `root`,
    the last word in the chain of forms. Rows with a null or empty word or without a positive count
    are ignored, as are other columns.

    Each strip holds about `strip_chars` code points, or one word; this only affects performance.
    """
    if ratio <= 1:
        raise ValueError(
            "A form has to be commoner than its variants, or forms lead in circles."
        )
    scratch = ScratchChain()
    with scratch.step():
        words = words.select("word", F.col("n").cast("long")).filter(
            "word <> '' AND n > 0"
        )
        words = materialize(words)
        candidates = union_all(
            [words, _compare_tile_words(_build_tiles(words, strip_chars))]
        )
        sort_key = F.when(
            F.isnotnull("form"), F.struct((-F.col("form_n")).alias("rarity"), "form")
        )
        word_stats = candidates.groupBy("word").agg(
            F.max("n").alias("n"),
            F.zeroifnull(F.sum("n_near")).alias("n_near"),
            F.min(sort_key).alias("best"),
        )
        form_n = -F.col("best.rarity")
        is_variant = form_n >= ratio * F.col("n")
        forms = {
            "form": F.when(is_variant, F.col("best.form")),
            "form_n": F.when(is_variant, form_n),
        }
        word_stats = scratch.keep(word_stats.withColumns(forms).drop("best"))
    with_roots = word_stats.join(
        _resolve_roots(word_stats.select("word", "form").dropna()), "word", "left"
    )
    root = F.coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _window_bounds() -> dict[str, Column]:
    """Return the start and end offsets of a block's `window` in a word of the given `length`."""
    bounds = {"start": "window", "end": "(window + 1)"}
    return {
        name: F.expr(f"INT({bound} * length DIV {_WINDOWS})")
        for name, bound in bounds.items()
    }


def _blocks(words: DataFrame) -> DataFrame:
    """Assign each word a `block` key per window, as both the longer and shorter word of a pair."""
    word_length = F.length("word")
    windowed = (
        words.withColumn("length", F.explode(F.array(word_length, word_length + 1)))
        .withColumn("window", F.explode(F.lit(list(range(_WINDOWS)))))
        .withColumns(_window_bounds())
        .filter("start < end")
    )
    affixes = F.left("word", "start"), F.right("word", F.col("length") - F.col("end"))
    return windowed.withColumn("block", F.xxhash64("length", "window", *affixes)).drop(
        *_window_bounds()
    )


def _build_tiles(words: DataFrame, strip_chars: int) -> DataFrame:
    """Pair strips into tiles of `rows` and `columns`, the latter sorted by descending `counts`."""
    blocks = _blocks(words)
    num_strips = F.least(F.count("*"), F.ceil(F.sum("length") / strip_chars)).alias(
        "strips"
    )
    large_blocks = materialize(
        blocks.groupBy("block").agg(num_strips).filter("strips > 1")
    )
    strip, other = F.col("strip"), F.col("other")

    def collect_strip(side: str) -> Column:
        entry = F.struct((-F.col("n")).alias("rarity"), "word", "n")
        return F.sort_array(F.collect_list(F.when(strip == F.col(side), entry))).alias(
            f"{side}s"
        )

    def make_tile(rows: str, columns: str) -> Column:
        fields = {
            "rows": f"{rows}.word",
            "columns": f"{columns}.word",
            "counts": f"{columns}.n",
        }
        return F.struct(*(F.col(source).alias(name) for name, source in fields.items()))

    tiles = (
        blocks.join(large_blocks, "block", "left")
        .fillna(1, "strips")
        .withColumn("strip", F.pmod(F.xxhash64("word"), "strips"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)))
        .withColumns({"low": F.least(strip, other), "high": F.greatest(strip, other)})
        .repartition(shuffle_partitions(words), "block", "low", "high")
        .groupBy("block", "low", "high", "length", "window")
        .agg(collect_strip("low"), collect_strip("high"))
        .filter("least(size(lows), size(highs)) > INT(low = high)")
    )
    transposed = F.when(F.col("low") < F.col("high"), make_tile("highs", "lows"))
    orientations = F.inline(F.array(make_tile("lows", "highs"), transposed))
    return (
        tiles.select("length", "window", orientations)
        .dropna()
        .withColumns(_window_bounds())
    )


def _compare_tile_words(tiles: DataFrame) -> DataFrame:
    """Return the neighbour count and best neighbour (`form`) for each matched word in each tile."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_key(batches, [], CHUNK_BYTES):
            n_near, best_indices = find_single_edit_matches(chunk)
            best = (
                chunk[name].flatten().take(best_indices)
                for name in ("columns", "counts")
            )
            names = ["word", "n_near", "form", "form_n"]
            yield pa.record_batch(
                [chunk["rows"].flatten(), n_near, *best], names
            ).filter(n_near > 0)

    return tiles.mapInArrow(
        compare, "word string, n_near long, form string, form_n long"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each variant's `root` by pointer jumping, doubling the hops on every iteration."""
    roots = forms.toDF("word", "root")
    scratch = ScratchChain()
    while True:
        with scratch.step():
            jumps = roots.join(roots.toDF("root", "further"), "root", "left")
            jumps, metrics = scratch.keep_measured(jumps, moved=F.count("further"))
        roots = jumps.select("word", F.coalesce("further", "root").alias("root"))
        if not metrics["moved"]:
            return roots
