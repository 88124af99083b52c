import functools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.llm.katz import train_and_score
from starledger.llm.parcels import pack_columns, unpack_columns
from starledger.llm.queries import language_model_scores
from tests.llm.corpora import documents, make_edge_case_rows, split_words

START, END = " start", " end"


class ReferenceKatz:
    """Pure-Python reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.spectra = defaultdict(Counter)
        for context, word_counts in self.after.items():
            self.spectra[len(context)].update(word_counts.values())
        n1, n2 = self.spectra[0][1], self.spectra[0][2]
        self.unseen_words = max(1, n1 * (n1 - 1) / (2 * n2 + 2))
        self.seen = functools.cache(self.seen)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        ngrams = zip(*(tokens[shift:] for shift in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def seen(self, context: tuple) -> dict[str, float]:
        n = self.spectra[len(context)]
        word_counts = self.after[context]
        discounted = {}
        for word, r in word_counts.items():
            discount = 1
            if r <= 5 and 6 * n[6] < n[1]:
                discount = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
                    1 - 6 * n[6] / n[1]
                )
            discounted[word] = r * (discount if 0 < discount <= 1 else 1)
        total = word_counts.total() + (discounted == dict(word_counts))
        return {word: count / total for word, count in discounted.items()}

    def chance(self, context: tuple, word: str) -> float:
        seen_probs = self.seen(context)
        if word in seen_probs:
            return seen_probs[word]
        if not context:
            return (1 - sum(seen_probs.values())) / self.unseen_words
        normalizer = 1 - sum(
            self.chance(context[1:], seen_word) for seen_word in seen_probs
        )
        return (
            (1 - sum(seen_probs.values())) / normalizer * self.chance(context[1:], word)
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(*ngram)) for ngram in self.events(text))


def make_zipf_rows() -> list[tuple]:
    rng = random.Random(7)
    lengths = [rng.randint(0, 40) for _ in range(300)]
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.4))}" for _ in range(n)) for n in lengths
    ]
    return [*enumerate(texts), *make_edge_case_rows(1000)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_normalized_reference_model(spark, order):
    rows = make_zipf_rows()
    _, scores = train_and_score(documents(spark, rows), F.col("doc_id") % 4 != 0, order)
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id and doc_id % 4], order
    )
    actual, texts = scores.collect(), dict(rows)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]), rel=1e-8)
    for context, _ in reference.events(texts[4] + " never seen long long"):
        vocab_mass = sum(
            reference.chance(context, word) for word in reference.after[()]
        )
        assert vocab_mass + reference.unseen_words * reference.chance(
            context, "new"
        ) == pytest.approx(1)


@pytest.mark.parametrize("training", [[], ["a b"] * 9])
def test_model_trained_on_empty_or_tiny_corpus_scores_new_documents(spark, training):
    model, _ = train_and_score(documents(spark, list(enumerate(training))))
    texts = ["A b", "b a c", None]
    actual = (
        model.score(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    expected = [ReferenceKatz(training, 2).score(text) for text in texts]
    assert [row.score for row in actual] == pytest.approx(expected)


def test_query_trains_on_90_percent_and_beats_baseline_on_held_out_set(
    spark, sample_data
):
    docs = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    tokens = {
        doc_id: [*split_words(text), END]
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = train_counts.total()
    rows = language_model_scores(spark, sample_data).collect()
    assert len(rows) == len(tokens)
    for row in rows:
        token_counts = np.array([train_counts[token] for token in tokens[row.doc_id]])
        expected = (
            row.doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == expected
        probs = (token_counts + 0.1) / (total + 0.1 * (len(train_counts) + 1))
        assert row.base_score == pytest.approx(np.log10(probs).sum(), rel=1e-10)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.floats(allow_nan=False)))
def test_packed_columns_round_trip(integers, floats):
    columns = unpack_columns(
        pack_columns([np.array(integers, np.int64), np.array(floats, float)])
    )
    assert [column.tolist() for column in columns] == [integers, floats]
