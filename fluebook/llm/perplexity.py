"""Score documents with a word-level Kneser-Ney language model and a unigram baseline."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fluebook.llm.batches import SLICE_BYTES, map_texts
from fluebook.llm.exchange import Exchange
from fluebook.llm.hash_arrays import (
    HashArrays,
    distinct,
    new_shared_dir_uri,
    write_shard,
)
from fluebook.llm.kneser_ney import FIRST_SYMBOL, Alphabet, NgramModel, train_model
from fluebook.llm.tallies import (
    NgramCounts,
    count_texts,
    reduce_shards,
    make_shard_summary,
    collect_shard_summaries,
)
from fluebook.llm.words import TokenizedTexts, split_words, hash_tuples

ORDER = 3
TOKENS_PER_SHARD = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each word in the training data to its symbol id and count."""

    table: HashArrays
    n_texts: int
    n_words: int
    n_distinct: int

    def lookup(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol id and count of each word. Both are zero for out-of-vocabulary words."""
        return tuple(self.table.lookup(hash_tuples(words.hashes()[None])).T)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a flat array of symbol ids and the offset of each text in that array."""
        words = split_words(texts)
        return self.lookup(words)[0], words.bounds

    def unigram_scores(self, counts: np.ndarray | int) -> np.ndarray:
        """Return unigram log10 probabilities for the given counts, with add-0.5 smoothing that covers unknown tokens."""
        n_types = self.n_distinct + (self.n_texts > 0)
        return np.log10(
            (counts + 0.5) / (self.n_words + self.n_texts + 0.5 * (n_types + 1))
        )


@dataclass(frozen=True)
class WordNgramModel:
    """An n-gram model and the vocabulary that maps words to its symbol ids."""

    vocabulary: Vocabulary
    ngrams: NgramModel


def train_word_model(
    docs: DataFrame, order: int = ORDER, tokens_per_shard: int = TOKENS_PER_SHARD
) -> WordNgramModel:
    """Train on the full ``text`` of every row. Words are split on ASCII whitespace, with A-Z lowercased.

    Null text is treated as empty, duplicate rows are each counted, and empty input gives an empty vocabulary.
    """
    vocabulary = _build_vocabulary(docs)
    n_shards = 1 + (vocabulary.n_words + vocabulary.n_texts) // tokens_per_shard
    alphabet = Alphabet(vocabulary.n_distinct + 2, vocabulary.encode)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return WordNgramModel(
        vocabulary, train_model(docs, alphabet, order, max(n_shards, n_cores))
    )


def score_documents(docs: DataFrame, model: WordNgramModel) -> DataFrame:
    """Score each ``(doc_id, text)`` row. Tokens are the words plus an end-of-text token, so null text has one token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``
    (the text's log10 probability under the unigram baseline and the model) and per-token ``perplexity``.
    Every input row produces one output row, including duplicates and rows with null ids.
    Texts are never truncated, and working memory can reach 50 times the size of a text.
    """
    vocabulary = model.vocabulary

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        symbols, counts = vocabulary.lookup(words)
        n_tokens = words.counts() + 1
        n_known = words.sum_per_text(counts > 0) + (vocabulary.n_texts > 0)
        base_scores = words.sum_per_text(
            vocabulary.unigram_scores(counts)
        ) + vocabulary.unigram_scores(vocabulary.n_texts)
        scores = model.ngrams.log10_probabilities(symbols, words.bounds)
        return [n_tokens, n_known, base_scores, scores, 10 ** (-scores / n_tokens)]

    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return map_texts(docs, score_batch, schema, slice_bytes=2 * SLICE_BYTES)


def _build_vocabulary(docs: DataFrame) -> Vocabulary:
    spark = docs.sparkSession
    shard_dir = new_shared_dir_uri(spark, "words")
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count_words(texts: pa.Array) -> NgramCounts:
        hashes = split_words(texts).hashes()
        positions, codes = distinct(hashes)
        return NgramCounts(
            hashes[None, positions].view(np.int64), np.bincount(codes)[None]
        )

    def write_vocabulary_shard(shard: int, word_counts: NgramCounts) -> Iterator[list]:
        # Assign small symbol ids to frequent words so that the n-gram shuffles compress well.
        keys = hash_tuples(word_counts.grams)
        counts = word_counts.sums[0]
        frequency_order = np.lexsort((keys, -counts))
        symbols = FIRST_SYMBOL + shard + n_shards * np.arange(len(word_counts))
        write_shard(
            shard_dir,
            shard,
            keys[frequency_order],
            np.stack([symbols, counts[frequency_order]]),
        )
        yield make_shard_summary(shard, 0, [counts.sum(), len(word_counts)])

    exchange = Exchange.to(spark, n_shards)
    shard_summaries = reduce_shards(
        count_texts(docs, count_words, exchange), exchange, write_vocabulary_shard
    )
    n_stored, n_words, n_distinct = collect_shard_summaries(shard_summaries, 1, 2)[
        0
    ].tolist()
    return Vocabulary(
        HashArrays(shard_dir, n_shards, n_stored, 2).on_executors(spark),
        docs.count(),
        n_words,
        n_distinct,
    )
