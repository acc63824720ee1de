"""Score documents with an n-gram language model smoothed by deleted interpolation.

    p_n(w | h) = weight[n][bucket(c(h))] * c(h w) / c(h) + (1 - that weight) * p_n-1(w | shorter h)

The recursion ends at p_0, which is uniform over the vocabulary plus one unknown word. Frequent
contexts give more reliable estimates than rare ones, so weights are tied by context frequency.
They are fitted by expectation-maximisation (EM), holding out each training document in turn and
predicting it from all the others.

No n-gram is pruned, and the model stays distributed. The corpus is stored in blocks of about a
million tokens. Each block sends its distinct n-grams, as sorted 64-bit hashes with local counts,
to the tasks that own those hashes, and receives the corpus totals in the same order. Even the most
frequent word therefore costs one entry per block, and a token a few shuffled bytes per order.
When there are so many owners that a block would send only a few n-grams to each, intermediate
relays merge the requests of many blocks, so messages stay large and their number stays linear.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from airledger.llm.arrays import (
    GOLDEN_GAMMA,
    hash_texts,
    lengths_to_offsets,
    compress_ints,
    row_sums,
    lengths_to_row_indices,
    run_lengths,
    mix64,
    split_words,
    text_slices,
    decompress_ints,
)
from airledger.llm.frames import materialize_and_release_shuffles, sanitize_text

# Words cannot contain a line feed, so it is safe to use as the end-of-document token.
_END_TOKEN = "\n"
# Per order, a held-out token is summarised by its bucket and its estimate's binary exponent.
_BUCKET_BITS, _EXPONENT_BITS = 5, 6
_MAX_ORDER = 3
_CELL_STATS = ("tokens", "unigram_sum", "bigram_sum", "trigram_sum")
_EM_STEPS, _EM_TOLERANCE = 200, 1e-4
# An owner is identified by the leading bits of the hashes it is responsible for.
_REQUEST_SCHEMA = "block long, owner long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, owner long, totals binary, distinct long"


class NgramCounts(NamedTuple):
    """Tokenised `blocks`, corpus `totals` for each block's n-grams, and training set statistics."""

    blocks: DataFrame
    totals: DataFrame
    order: int
    tokens: int
    documents: int
    distinct_tokens: int


class _TokenBlock:
    """A block of documents as one token stream, with an end token after each document."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.trains = np.asarray(row["trains"][0].values)
        self.lengths = decompress_ints(row["lengths"][0].as_py())
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self._words = np.frombuffer(row["words"][0].as_py(), np.uint64)
        self._tokens = decompress_ints(row["tokens"][0].as_py())

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if n == 1:
            keys, key_indices = np.unique(self._words, return_inverse=True)
            return keys, key_indices[self._tokens]
        hashes = word_hashes = self._words[self._tokens]
        for _ in range(n - 1):
            hashes = mix64(self.previous(hashes, 1) * GOLDEN_GAMMA + word_hashes)
        return np.unique(hashes, return_inverse=True)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Count how often each token's n-gram occurs within the same document."""
        sorted_keys = np.sort(ngram_indices << 32 | np.arange(len(ngram_indices)))
        positions = sorted_keys & 0xFFFFFFFF
        runs = run_lengths(
            sorted_keys - positions + lengths_to_row_indices(self.lengths)[positions]
        )
        counts = np.empty(len(ngram_indices), np.int64)
        counts[positions] = np.repeat(runs, runs)
        return counts


def count_ngrams(
    docs: DataFrame,
    is_train: Column,
    order: int = 3,
    block_bytes: int = 6 << 20,
    hop_bits: int = 13,
) -> NgramCounts:
    """Count n-grams in the documents matching `is_train` and look up totals for all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
    empty text yields only the end token, text larger than `block_bytes` gets its own block, and
    duplicate rows are each counted. Only doc_id, text and the columns in `is_train` are read.
    A block or relay sends at most 2 ** `hop_bits` messages per order. Neither `block_bytes` nor
    `hop_bits` affects the counts.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
    texts = docs.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        coalesce(is_train, lit(False)).alias("trains"),
    )
    schema = (
        "doc_ids array<long>, trains array<boolean>, lengths binary, words binary, tokens binary, "
        "size long, train_tokens long, train_documents long"
    )
    blocks = texts.mapInArrow(partial(_make_blocks, block_bytes=block_bytes), schema)
    blocks = materialize_and_release_shuffles(
        blocks.withColumn("block", monotonically_increasing_id())
    )
    sum_exprs = (
        zeroifnull(F.sum(name)) for name in ("size", "train_tokens", "train_documents")
    )
    total_bytes, tokens, documents = blocks.agg(*sum_exprs).first()
    owner_bits = (total_bytes // block_bytes // 2).bit_length()

    def look_up_totals(n: int) -> DataFrame:
        bits = min(owner_bits, hop_bits)
        requests = blocks.mapInArrow(
            partial(_emit_ngram_requests, n=n, bits=bits), _REQUEST_SCHEMA
        )
        return materialize_and_release_shuffles(
            _resolve_requests(requests, bits, owner_bits, hop_bits).withColumn(
                "n", lit(n)
            )
        )

    totals = [look_up_totals(n) for n in range(1, order + 1)]
    (vocab_size,) = totals[0].agg(zeroifnull(F.sum("distinct"))).first()
    return NgramCounts(
        blocks, reduce(DataFrame.union, totals), order, tokens, documents, vocab_size
    )


def fit_weights(counts: NgramCounts) -> np.ndarray:
    """Fit interpolation weights: one row per order, one column per power of 4 of context count.

    All training tokens are held out, one document at a time. Tokens with the same buckets and with
    estimates within the same powers of 2 are aggregated into one cell, represented by their mean
    estimates. Only the cells are collected to the driver, and their number depends on the logarithm
    of the corpus size. Column 0, for unseen contexts, is 0. A weight with no observations is 1/2.
    """
    compute_stats = partial(
        _compute_held_out_stats,
        order=counts.order,
        tokens=counts.tokens,
        documents=counts.documents,
    )
    stat_cols = _CELL_STATS[: counts.order + 1]
    cells = _apply_per_block(
        counts,
        compute_stats,
        ", ".join(["cell long", *(f"{x} double" for x in stat_cols)]),
    )
    cells = (
        materialize_and_release_shuffles(cells.groupBy("cell").sum(*stat_cols))
        .toArrow()
        .sort_by("cell")
    )
    cell_keys, token_counts, *estimate_sums = (
        column.to_numpy() for column in cells.columns
    )
    fields = [
        cell_keys >> n * (_BUCKET_BITS + _EXPONENT_BITS) for n in range(counts.order)
    ]
    buckets = [(field >> _EXPONENT_BITS) % (1 << _BUCKET_BITS) for field in fields]
    estimates = [total / token_counts for total in estimate_sums]

    weights = np.full((counts.order, 1 << _BUCKET_BITS), 0.5)
    weights[:, 0] = 0
    for _ in range(_EM_STEPS):
        previous_weights = weights.copy()
        probability = 1 / (counts.distinct_tokens + 1)
        posteriors = []
        for order_weights, bucket, estimate in zip(weights, buckets, estimates):
            probability = (
                order_weights[bucket] * estimate
                + (1 - order_weights[bucket]) * probability
            )
            posteriors.append(order_weights[bucket] * estimate / probability)
        remaining = token_counts
        for n in reversed(range(counts.order)):
            expected = remaining * posteriors[n]
            bucket_expected, bucket_total = (
                np.bincount(buckets[n], x, len(weights[n]))
                for x in (expected, remaining)
            )
            weights[n, 1:] = ((bucket_expected + 1) / (bucket_total + 2))[1:]
            remaining = remaining - expected
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def score_documents(counts: NgramCounts, weights: np.ndarray) -> DataFrame:
    """Return doc_id, trains, n_tokens, n_known and two log10 probabilities for each corpus row.

    `score` comes from the interpolated model and `base_score` from an add-one unigram baseline.
    With no training tokens, every token is the unknown word and both scores are 0.
    """
    order, tokens, documents, vocab_size = counts[2:]

    def score_block(block: _TokenBlock, totals: pa.Table) -> pa.Table:
        probability = 1 / (vocab_size + 1)
        context_counts = np.array([tokens])
        for n in range(1, order + 1):
            ngram_counts = _decode_totals(totals, n)[block.ngrams(n)[1]]
            if n == 1:
                n_known = row_sums(ngram_counts > 0, block.lengths)
                base_score = row_sums(
                    np.log10((ngram_counts + 1) / (tokens + vocab_size + 1)),
                    block.lengths,
                )
            weight = weights[n - 1][_bucket_context_counts(context_counts)]
            probability = (
                weight * ngram_counts / np.maximum(context_counts, 1)
                + (1 - weight) * probability
            )
            context_counts = block.previous(ngram_counts, documents)
        log_probability = row_sums(np.log10(probability), block.lengths)
        columns = [
            block.doc_ids,
            block.trains,
            block.lengths,
            n_known,
            base_score,
            log_probability,
        ]
        return pa.table(
            columns, ["doc_id", "trains", "n_tokens", "n_known", "base_score", "score"]
        )

    schema = "doc_id long, trains boolean, n_tokens long, n_known long, "
    return _apply_per_block(
        counts, score_block, schema + "base_score double, score double"
    )


def _apply_per_block(
    counts: NgramCounts, func: Callable[[_TokenBlock, pa.Table], pa.Table], schema: str
) -> DataFrame:
    def apply(block: pa.Table, totals: pa.Table) -> pa.Table:
        return func(_TokenBlock(block), totals)

    cogrouped = counts.blocks.groupBy("block").cogroup(counts.totals.groupBy("block"))
    return cogrouped.applyInArrow(apply, schema)


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], block_bytes):
            doc_ids, texts, is_train = batch[row_slice].columns
            word_ids, lengths, vocabulary = split_words(pc.ascii_lower(texts))
            tokens = np.insert(word_ids + 1, lengths_to_offsets(lengths)[1:], 0)
            words = pa.concat_arrays(
                [pa.array([_END_TOKEN], vocabulary.type), vocabulary]
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(texts)], doc_ids),
                    "trains": pa.ListArray.from_arrays([0, len(texts)], is_train),
                    "lengths": [compress_ints(lengths + 1)],
                    "words": [hash_texts(words).tobytes()],
                    "tokens": [compress_ints(tokens)],
                    "size": [texts.nbytes],
                    "train_tokens": [(lengths + 1)[np.asarray(is_train)].sum()],
                    "train_documents": [is_train.true_count],
                }
            )


def _emit_ngram_requests(
    batches: Iterator[pa.RecordBatch], n: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and training counts as one lookup request per owner."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = _TokenBlock(row)
        keys, ngram_indices = block.ngrams(n)
        counts = np.bincount(
            ngram_indices[np.repeat(block.trains, block.lengths)], minlength=len(keys)
        )
        yield from _build_requests(row["block"][0], keys, counts, bits).to_batches()


def _resolve_requests(
    requests: DataFrame, bits: int, owner_bits: int, hop_bits: int
) -> DataFrame:
    """Resolve requests keyed by a `bits`-bit hash prefix, via relays if `owner_bits` is larger."""

    def respond(request_group: pa.Table) -> pa.Table:
        _, totals, key_indices = _merged(request_group)
        return _build_responses(
            request_group, totals, key_indices, np.count_nonzero(totals)
        )

    def relay_requests(request_group: pa.Table) -> pa.Table:
        keys, counts, _ = _merged(request_group)
        return _build_requests(request_group["relay"][0], keys, counts, next_bits)

    def relay_responses(request_group: pa.Table, response_group: pa.Table) -> pa.Table:
        return _build_responses(
            request_group,
            _decode_totals(response_group),
            _merged(request_group)[2],
            pc.sum(response_group["distinct"]).as_py(),
        )

    if bits == owner_bits:
        return requests.groupBy("owner").applyInArrow(respond, _RESPONSE_SCHEMA)
    next_bits = min(bits + hop_bits, owner_bits)
    relay_id = pmod(xxhash64("block"), lit(1 << (owner_bits - bits)))
    relay_groups = requests.withColumn("relay", relay_id).groupBy("relay", "owner")
    forwarded_requests = relay_groups.applyInArrow(relay_requests, _REQUEST_SCHEMA)
    responses = materialize_and_release_shuffles(
        _resolve_requests(forwarded_requests, next_bits, owner_bits, hop_bits)
    )
    responses = responses.withColumn("asker", shiftright("owner", next_bits - bits))
    return relay_groups.cogroup(responses.groupBy("block", "asker")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _build_requests(
    block: pa.Scalar, keys: np.ndarray, counts: np.ndarray, bits: int
) -> pa.Table:
    """Partition ascending keys and their counts into one request per owner."""
    owners = (keys >> 1 >> (63 - bits)).view(np.int64)
    offsets = lengths_to_offsets(run_lengths(owners))
    spans = [slice(*bounds) for bounds in pairwise(offsets)]
    return pa.table(
        {
            "block": pa.repeat(block, len(spans)),
            "owner": owners[offsets[:-1]],
            "keys": [
                compress_ints(np.diff(keys[span], prepend=np.uint64(0)))
                for span in spans
            ],
            "counts": [compress_ints(counts[span]) for span in spans],
        }
    )


def _merged(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Merge requests into distinct keys, their summed counts and each request's key indices."""
    keys = [
        decompress_ints(deltas.as_py(), np.uint64).cumsum()
        for deltas in requests["keys"]
    ]
    counts = np.concatenate(
        [decompress_ints(encoded.as_py()) for encoded in requests["counts"]]
    )
    distinct_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    end_offsets = np.cumsum([len(request_keys) for request_keys in keys])
    return (
        distinct_keys,
        np.bincount(key_indices, counts).astype(np.int64),
        np.split(key_indices, end_offsets[:-1]),
    )


def _build_responses(
    requests: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    n_distinct: int,
) -> pa.Table:
    """Build one response per request. Only the first carries the distinct training key count."""
    return (
        requests.select(["block", "owner"])
        .append_column(
            "totals",
            pa.array([compress_ints(totals[indices]) for indices in key_indices]),
        )
        .append_column(
            "distinct",
            pa.array([n_distinct] + [0] * (len(key_indices) - 1), pa.int64()),
        )
    )


def _decode_totals(responses: pa.Table, n: int | None = None) -> np.ndarray:
    """Decode one requester's totals in key order, optionally filtered to n-gram order `n`."""
    responses = (
        responses if n is None else responses.filter(pc.equal(responses["n"], n))
    )
    return np.concatenate(
        [
            decompress_ints(encoded.as_py())
            for encoded in responses.sort_by("owner")["totals"]
        ]
    )


def _bucket_context_counts(context_counts: np.ndarray) -> np.ndarray:
    """Bucket counts by powers of 4: 0 maps to 0, 1-3 to 1, 4-15 to 2, and so on."""
    return (np.frexp(context_counts)[1] + 1) >> 1


def _compute_held_out_stats(
    block: _TokenBlock, totals: pa.Table, order: int, tokens: int, documents: int
) -> pa.Table:
    """Aggregate a block's training tokens into cells by their leave-one-document-out estimates."""
    train_mask = np.repeat(block.trains, block.lengths)
    context_counts = np.repeat(tokens - block.lengths * block.trains, block.lengths)
    cell_keys, estimates = 0, []
    for n in range(1, order + 1):
        _, ngram_indices = block.ngrams(n)
        ngram_counts = (
            _decode_totals(totals, n)[ngram_indices]
            - block.own_counts(ngram_indices) * train_mask
        )
        estimates.append((ngram_counts / np.maximum(context_counts, 1))[train_mask])
        exponent = (2 - np.frexp(estimates[-1])[1]) * (estimates[-1] > 0)
        field = (
            _bucket_context_counts(context_counts[train_mask]) << _EXPONENT_BITS
            | exponent
        ).astype(np.int64)
        cell_keys = cell_keys | field << (n - 1) * (_BUCKET_BITS + _EXPONENT_BITS)
        context_counts = block.previous(ngram_counts, max(documents - 1, 0))
    cell_indices, cells = pd.factorize(cell_keys)
    sums = (
        np.bincount(cell_indices, values).astype(float) for values in (None, *estimates)
    )
    return pa.table({"cell": cells, **dict(zip(_CELL_STATS, sums))})
