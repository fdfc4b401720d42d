"""Language model scoring using online logistic context mixing, with a unigram baseline.

Training counts the bytes that follow each context across all training texts. Counts are stored per
context in a Spark table that grows with the corpus. During scoring, each batch of texts looks up
the log odds of its distinct contexts in that table's buckets. Each text is then encoded bit by bit,
with its own adaptive gated mixer and probability map.

Counts and requests are routed through relays, so their row counts grow linearly with the corpus.
Long texts are counted and encoded in windows, with context and mixer state carried between them.

To reduce disk usage, the contexts within a word are shuffled as a single path, batches are scored
in a few waves, and shuffle files are deleted after each step. None of this affects the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketkin.llm.frames import ddl_to_arrow_schema, text_or_empty
from basketkin.llm.kernels.context_mixing import (
    SPACE,
    AdaptationState,
    HuffmanCode,
    Predictor,
    code_lengths,
    windows,
)
from basketkin.llm.kernels.context_scheme import ContextScheme
from basketkin.llm.kernels.context_tallies import (
    ContextCounts,
    build_responses,
    merge_requests,
    read_responses,
    share_answers,
)
from basketkin.llm.kernels.parcels import initial_span
from basketkin.llm.kernels.text import (
    lengths_to_offsets,
    texts_to_bytes,
    rebatch_by_size,
    segment_sums,
    unflatten_lists,
    pack_rows,
    rows_to_table,
    unpack_rows,
    split_words,
)
from basketkin.llm.kernels.word_paths import SplitDepths
from basketkin.llm.routing import (
    ROUTING_COLUMNS,
    ROUTING_SCHEMA,
    FAN_OUT,
    Exchange,
    sender_group,
)
from basketkin.operators.relational import shuffle_partitions
from basketkin.session import FREE_SHUFFLE_FILES, bind_to_session, clone_session
from basketkin.sources.scratch import (
    materialize_with_metrics,
    scratch_folder,
    scratch_scope,
)

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""
_KEYS_PER_PAGE = 1 << 17
# Each bucket holds the counts for about this much text; a batch is a fraction of this size.
_MODEL_CHUNK_BYTES = 12 << 20
_BATCHES_PER_BUCKET = 3
# Words following a hot context are split across buckets above this fraction of the chunk size.
_SKEW_THRESHOLD = 1 / 256
_WORD_CHUNK_BYTES = 8 << 20
# Each wave scans the full model, so cap the number of waves and set a minimum size in buckets.
_MOST_WAVES = 6
_BUCKETS_PER_WAVE = 3
# Packed rows can be several megabytes, so Parquet must check the row group size frequently.
_PACKED_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_CONTEXT_COLUMNS = "keys binary, roots binary, sizes binary, paths binary"
_PAGES_SCHEMA = f"bucket long, {_CONTEXT_COLUMNS}, counts binary, path_counts binary"
_COUNTS_SCHEMA = (
    f"{ROUTING_SCHEMA}, {_CONTEXT_COLUMNS}, counts binary, path_counts binary"
)
_REQUESTS_SCHEMA = f"{ROUTING_SCHEMA}, {_CONTEXT_COLUMNS}"
_RESPONSES_SCHEMA = f"{ROUTING_SCHEMA}, log_odds binary, path_odds binary"
_BATCHES_SCHEMA = "number long, size long, rows binary"


@dataclass(frozen=True)
class MixingSettings:
    """Predictors and mixer adaptation settings for a language model.

    `fan_out` caps the rows emitted per text window or relay, and only affects performance.
    """

    predictors: tuple[Predictor, ...] = (
        Predictor("byte", 2, (0.25, 0.1, 0.1, 0.1)),
        Predictor("byte", 5, (0.3, 0.2, 0.2, 0.35)),
        Predictor("word", 1, (0.25, 0.6, 0.6, 0.5)),
        Predictor("word", 2, (0.2, 0.1, 0.1, 0.1)),
    )
    update_bytes: int = 256
    learning_rate: float = 1.5
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class LanguageModel:
    """A trained model whose `pages` and `vocabulary` (`token`, `count`) are Spark DataFrames.

    Each page is a packed `ContextCounts` assigned to one `bucket` out of `buckets`. Contexts are
    never pruned; two collide only if both their 48-bit hash and their last byte match.
    """

    settings: MixingSettings
    scheme: ContextScheme
    pages: DataFrame
    buckets: int
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int

    @property
    def code(self) -> HuffmanCode:
        """The Huffman code that maps each byte to a sequence of binary decisions."""
        return self.scheme.code

    @property
    def contexts(self) -> DataFrame:
        """The expanded per-byte counts as packed `keys` and `counts`; much larger than `pages`."""
        scheme = self.scheme

        def expand_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[ContextCounts]:
            pages = (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            )
            return (scheme.spell_out(ContextCounts.read(page)) for page in pages)

        pages = _aggregate_counts(
            self.pages, expand_pages, self.buckets, self.settings.fan_out
        )
        return pages.select("bucket", "keys", "counts")


def train_language_model(
    docs: DataFrame, settings: MixingSettings = MixingSettings()
) -> LanguageModel:
    """Train a model on the `text` column. With empty input, every bit has probability 0.5."""
    spark = docs.sparkSession
    texts = _with_shuffle_cleanup(docs.select(text_or_empty()))
    vocabulary, metrics = materialize_with_metrics(
        _count_tokens(texts),
        tokens=F.sum("count"),
        distinct=F.count("*"),
        size=F.sum(F.col("count") * (F.octet_length("token") + 1)),
    )
    num_tokens = metrics["tokens"] or 0
    skew_limit = _MODEL_CHUNK_BYTES * _SKEW_THRESHOLD
    hot_tokens = _select_frequent_tokens(
        vocabulary.where(F.col("count") > skew_limit), 1 << 16
    ).toArrow()
    code = HuffmanCode(_count_byte_pairs(vocabulary))
    splits = SplitDepths(hot_tokens, num_tokens, skew_limit)
    scheme = ContextScheme(code, settings.predictors, splits)
    split_windows = _make_window_splitter(settings)
    num_buckets = max(
        math.ceil((metrics["size"] or 0) / _MODEL_CHUNK_BYTES),
        shuffle_partitions(texts),
    )
    batch_bytes = _batch_bytes()

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[ContextCounts]:
        for chunk in rebatch_by_size(batches, "text", batch_bytes):
            yield from (
                scheme.count(stream) for _, stream in split_windows(chunk["text"])
            )

    path = scratch_folder(spark)
    with scratch_scope():
        _aggregate_counts(
            texts, count_contexts, num_buckets, settings.fan_out
        ).write.mode("append").parquet(path)
    pages = spark.read.schema(_PAGES_SCHEMA).parquet(path)
    vocabulary = bind_to_session(vocabulary, spark)
    return LanguageModel(
        settings,
        scheme,
        pages,
        num_buckets,
        vocabulary,
        num_tokens,
        metrics["distinct"],
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, common_tokens: int = 1 << 18
) -> DataFrame:
    """Score each row's `text`, tokenized as ASCII-lowercased words followed by an end token.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10
    probability under add-one unigrams), `score` (log10 probability under the mixed model),
    `n_bytes` (words, separating spaces and the end token) and `bits_per_byte`. An empty text
    consists of just the end token. Each text is scored independently of the other rows.

    Counts for up to `common_tokens` words are broadcast and the rest are joined, so this
    parameter only affects performance.
    """
    common_vocab = (
        _select_frequent_tokens(model.vocabulary, common_tokens)
        .toArrow()
        .combine_chunks()
    )
    texts = docs.select(
        "doc_id", text_or_empty(), F.monotonically_increasing_id().alias("row")
    )
    scored = _score_in_waves(texts, model, common_vocab)
    # Frequent words are excluded from this join, so key skew is negligible.
    rare_tokens = scored.select("row", F.explode("rare").alias("token"))
    rare_sums = (
        rare_tokens.join(model.vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum(F.log10(F.col("count") + 1).cast("decimal(18,14)")).alias(
                "rare_logs"
            ),
        )
    )
    log_count_sum = F.col("common_logs") + F.coalesce(
        F.col("rare_logs").cast("double"), F.lit(0.0)
    )
    log_normalizer = math.log10(model.tokens + model.distinct_tokens + 1)
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * log_normalizer).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _select_frequent_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Select the end token and up to `limit` frequent words, using a histogram of the counts."""
    count_bin = F.floor(8 * F.log2("count"))
    num_words, cutoff_bin = 0, -1
    for bin_id, bin_size in sorted(
        vocabulary.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (num_words := num_words + bin_size) > limit:
            cutoff_bin = bin_id
            break
    return vocabulary.where((count_bin > cutoff_bin) | (F.col("token") == _END_TOKEN))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", _WORD_CHUNK_BYTES):
            words, _ = split_words(pc.ascii_lower(chunk["text"]))
            yield pa.record_batch(words.value_counts().flatten(), ["token", "count"])
            end_counts = [pa.array([_END_TOKEN], words.type), pa.array([len(chunk)])]
            yield pa.record_batch(end_counts, ["token", "count"])

    counts = texts.mapInArrow(count_partition, "token string, count long")
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def _count_byte_pairs(vocabulary: DataFrame) -> np.ndarray:
    """Count byte bigrams, treating the end of a text as a space."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << 16, np.int64)
        for batch in batches:
            data, offsets = texts_to_bytes(batch["word"])
            pairs = np.append(SPACE, data[:-1]) << 8 | data
            np.add.at(
                totals, pairs, np.repeat(batch["count"].to_numpy(), np.diff(offsets))
            )
        yield pa.record_batch(
            {"pair": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    words = vocabulary.where(F.col("token") != _END_TOKEN).selectExpr(
        "token || ' ' word", "count"
    )
    totals = (
        words.mapInArrow(count_partition, "pair long, count long")
        .groupBy("pair")
        .sum("count")
    )
    pair_counts = dict(totals.collect())
    return np.array([pair_counts.get(pair, 0) for pair in range(1 << 16)])


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Bind `df` to a session that deletes shuffle files after each step."""
    return bind_to_session(
        df, clone_session(df.sparkSession, FREE_SHUFFLE_FILES | _PACKED_PARQUET_OPTIONS)
    )


def _batch_bytes() -> int:
    return _MODEL_CHUNK_BYTES // _BATCHES_PER_BUCKET


def _make_window_splitter(settings: MixingSettings) -> Callable[[pa.Array], Iterator]:
    """Return a splitter with windows slightly larger than a batch, so most batches fit in one."""
    limit = _batch_bytes() * 5 // 4
    block_bytes = settings.update_bytes
    return partial(
        windows, predictors=settings.predictors, limit=limit, block_bytes=block_bytes
    )


def _aggregate_counts(
    df: DataFrame, count_fn: Callable, num_buckets: int, fan_out: int
) -> DataFrame:
    """Apply `count_fn` to the Arrow batches of `df` and sum the resulting counts into pages."""
    count_schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)
    page_schema = ddl_to_arrow_schema(_PAGES_SCHEMA)
    span = initial_span(num_buckets, fan_out)

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender, counts in enumerate(count_fn(batches)):
            messages = [
                (sender, 0, span, *message)
                for message in counts.parcels(num_buckets, span)
            ]
            yield from rows_to_table(messages, count_schema).to_batches()

    def forward_counts(messages: pa.Table, span: int) -> list[tuple]:
        return ContextCounts.read(messages).merged().parcels(num_buckets, span)

    def merge_bucket(messages: pa.Table) -> pa.Table:
        bucket = messages["bucket"][0].as_py()
        counts = ContextCounts.read(messages).merged()
        return rows_to_table(
            [(bucket, *page) for page in counts.pages(_KEYS_PER_PAGE)], page_schema
        )

    messages = df.mapInArrow(emit_counts, _COUNTS_SCHEMA)
    messages = messages.withColumn(
        "sender", F.xxhash64(F.spark_partition_id(), "sender")
    )
    delivered = Exchange(messages, forward_counts, num_buckets, fan_out).delivered
    return (
        delivered.select(page_schema.names)
        .groupBy("bucket")
        .applyInArrow(merge_bucket, _PAGES_SCHEMA)
    )


def _score_in_waves(
    texts: DataFrame, model: LanguageModel, common_vocab: pa.Table
) -> DataFrame:
    """Run `_score_batches` on all texts, keeping only one wave's requests and responses on disk."""
    spark = texts.sparkSession
    path = scratch_folder(spark)
    broadcast_vocab = spark.sparkContext.broadcast(common_vocab)
    with scratch_scope():
        batches, batch_id_bound, total_bytes = _materialize_batches(
            _with_shuffle_cleanup(texts)
        )
        num_waves = min(
            max(total_bytes // (_BUCKETS_PER_WAVE * _MODEL_CHUNK_BYTES), 1), _MOST_WAVES
        )
        # If the input is much larger than the training set, replicate buckets to spread the load.
        num_replicas = max(
            total_bytes // (num_waves * model.buckets * _batch_bytes()), 1
        )
        for wave in range(num_waves):
            with scratch_scope():
                wave_batches = batches.where(F.col("turn") % num_waves == wave).select(
                    "batch", "rows"
                )
                responses = _lookup_log_odds(
                    wave_batches, batch_id_bound, model, num_replicas
                )
                scored = _score_batches(
                    wave_batches,
                    responses,
                    model,
                    broadcast_vocab,
                    texts.drop("text").schema,
                )
                scored.write.mode("append").parquet(path)
    return spark.read.schema(scored.schema).parquet(path)


def _materialize_batches(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the batches (`batch`, `turn`, packed `rows`), a batch id upper bound and total bytes.

    Materializing ensures each batch has the same rows when building requests and reading responses.
    """
    schema = ddl_to_arrow_schema(_BATCHES_SCHEMA)
    batch_bytes = _batch_bytes()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, chunk in enumerate(rebatch_by_size(batches, "text", batch_bytes)):
            yield from rows_to_table(
                [(index, chunk.nbytes, pack_rows(chunk))], schema
            ).to_batches()

    batches, metrics = materialize_with_metrics(
        texts.mapInArrow(pack_batches, _BATCHES_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        ),
        parts=F.max("part") + 1,
        numbers=F.max("number") + 1,
        size=F.sum("size"),
    )
    num_partitions, max_batches, total_bytes = (
        metrics[name] or 1 for name in ("parts", "numbers", "size")
    )
    columns = (
        f"number * {num_partitions} + part AS batch",
        "number + part AS turn",
        "rows",
    )
    return batches.selectExpr(*columns), num_partitions * max_batches, total_bytes


def _lookup_log_odds(
    batches: DataFrame, batch_id_bound: int, model: LanguageModel, num_replicas: int
) -> DataFrame:
    """Look up log odds for the distinct contexts of each `batch` and `window`, by bucket range."""
    scheme = model.scheme
    code = model.code
    num_buckets = model.buckets
    request_schema = ddl_to_arrow_schema(_REQUESTS_SCHEMA)
    response_schema = ddl_to_arrow_schema(_RESPONSES_SCHEMA)
    split_windows = _make_window_splitter(model.settings)
    span = initial_span(num_buckets, model.settings.fan_out)

    def emit_requests(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_id, rows in (
            row
            for batch in record_batches
            for row in zip(batch["batch"], batch["rows"])
        ):
            for window, (_, stream) in enumerate(
                split_windows(unpack_rows(rows.as_py())["text"])
            ):
                address = window * batch_id_bound + batch_id.as_py(), 0, span
                messages = scheme.count(stream).requests(num_buckets, span)
                requests = rows_to_table(
                    [(*address, *message) for message in messages], request_schema
                )
                yield from requests.to_batches()

    def forward_requests(requests: pa.Table, span: int) -> list[tuple]:
        return merge_requests(requests, num_buckets, span)

    def handle_requests(requests: pa.Table, pages: pa.Table) -> pa.Table:
        addresses = zip(*requests.select(ROUTING_COLUMNS).to_pydict().values())
        responses = zip(addresses, build_responses(requests, pages, code))
        return rows_to_table(
            [(*address, *response) for address, response in responses], response_schema
        )

    requests = batches.mapInArrow(emit_requests, _REQUESTS_SCHEMA)
    exchange = Exchange(
        requests,
        forward_requests,
        num_buckets,
        model.settings.fan_out,
        copies=num_replicas,
    )
    requests = exchange.delivered.withColumn(
        "copy", sender_group(num_replicas).cast("int")
    )
    pages = model.pages.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    cogrouped = requests.groupBy("bucket", "copy").cogroup(
        pages.groupBy("bucket", "copy")
    )
    responses = cogrouped.applyInArrow(handle_requests, _RESPONSES_SCHEMA)
    responses = exchange.returned(responses, partial(share_answers, code=code))
    sender_columns = (
        f"sender % {batch_id_bound} AS batch",
        f"sender DIV {batch_id_bound} AS window",
    )
    return responses.selectExpr(*sender_columns, "bucket", "log_odds", "path_odds")


def _score_batches(
    batches: DataFrame,
    responses: DataFrame,
    model: LanguageModel,
    broadcast_vocab: Broadcast,
    passthrough_schema: StructType,
) -> DataFrame:
    """Compute each text's code length and common-token statistics, and list its `rare` words."""
    scheme = model.scheme
    code = model.code
    predictors = model.settings.predictors
    mixer_params = model.settings.update_bytes, model.settings.learning_rate
    split_windows = _make_window_splitter(model.settings)
    score_schema = StructType.fromDDL(
        "n_tokens long, common_known long, common_logs double, rare array<string>, "
        "n_bytes long, bits double"
    )
    schema = StructType([*passthrough_schema, *score_schema])
    arrow_schema = to_arrow_schema(schema)

    def compute_sizes_and_bits(
        texts: pa.Array, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.zeros(len(texts), np.int64)
        bits = np.zeros(len(texts))
        state = None
        for window, (text_indices, stream) in enumerate(split_windows(texts)):
            if not stream.history.data:
                state = AdaptationState(predictors, len(text_indices))
            window_responses = responses.filter(pc.equal(responses["window"], window))
            log_odds, slots = scheme.locate(stream, *read_responses(window_responses))
            sizes[text_indices] += np.diff(stream.bounds)
            bits[text_indices] += code_lengths(
                stream, code, predictors, log_odds, *mixer_params, state, slots
            )
        return sizes, bits

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        rows = unpack_rows(batch["rows"][0].as_py())
        texts = rows["text"]
        common_vocab = broadcast_vocab.value
        tokens = common_vocab["token"]
        log_counts = np.log10(np.append(common_vocab["count"].to_numpy(), 0) + 1)
        words, offsets = split_words(pc.ascii_lower(texts))
        token_indices = (
            pc.index_in(words, tokens.cast(words.type)).fill_null(-1).to_numpy()
        )
        end_index = tokens.index(_END_TOKEN).as_py()
        rare_offsets = lengths_to_offsets(token_indices < 0)[offsets]
        columns = [
            np.diff(offsets) + 1,
            np.diff(offsets) - np.diff(rare_offsets) + (end_index >= 0),
            segment_sums(log_counts[token_indices], offsets) + log_counts[end_index],
            unflatten_lists(words.filter(token_indices < 0), rare_offsets),
            *compute_sizes_and_bits(texts, responses),
        ]
        return pa.table([rows["doc_id"], rows["row"], *columns], schema=arrow_schema)

    return (
        batches.groupBy("batch")
        .cogroup(responses.groupBy("batch"))
        .applyInArrow(score_batch, schema)
    )
