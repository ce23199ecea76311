"""Test the subsequence kernel against a reference implementation and the toxicity classifier on held-out texts."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapledger.llm import toxicity
from snapledger.llm.sentences import split_sentences
from snapledger.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from snapledger.llm.toxicity import score_toxicity, train_toxicity, filter_out_toxic
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    generate_words,
    add_dirty_rows_and_columns,
)

# Mild insults that mark a synthetic text as toxic.
INSULTS = ["nincompoop", "blockhead", "dimwit", "numskull"]


def generate_text_with_words(rng, *extra_words):
    words = [word + rng.choice(["."] + [""] * 7) for word in generate_words(rng, 40)]
    for word in extra_words:
        words.insert(rng.randrange(40), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark,
        {
            n: generate_text_with_words(rng, *rng.sample(INSULTS, n % 4 == 0))
            for n in range(1600)
        },
    )
    return docs_df, docs_df.select(
        "doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(length=2, max_gaps=7, degree=1)]
)
def test_kernel_matches_cosine_similarity_of_weighted_subsequences(kernel):
    def vectorize(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[index] for index in indices)] += (
                    kernel.decay**gaps
                )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    landmarks = ["dimwit", "banana", "é口"]
    words = [*landmarks, "dximxwit", "aaaa", "a", ""]
    similarities = LandmarkIndex(kernel, landmarks).similarities(pa.array(words))
    for row, vector in zip(similarities, map(vectorize, words)):
        cosines = [
            sum(
                weight * vector.get(key, 0)
                for key, weight in vectorize(landmark).items()
            )
            for landmark in landmarks
        ]
        assert row.tolist() == pytest.approx(
            [cosine**kernel.degree for cosine in cosines], abs=1e-6
        )


def test_split_sentences_covers_every_word():
    sentences = split_sentences(
        pa.array(['He said "No." O-k\nso d i m', "", "w " * 2 + "word " * 40])
    )
    words = sentences.vocabulary.take(sentences.words).to_pylist()
    assert words[:10] == ["he", "said", "no", "ok", "so", "dim", "i", "m", "w", "w"]
    assert (sentences.bounds.tolist(), sentences.text_bounds.tolist()) == (
        [0, 3, 4, 8, 40, 50],
        [0, 3, 3, 5],
    )


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(1)
    # Deliberately obfuscated spellings that do not occur in the training data.
    obfuscated = [
        "BLOCKHEAD!!",
        "n.u.m.s.k.u.l.l",
        "d i m w i t",
        "nincomxpoop",
        "blockhead",
        "dim7wit",
        "numskulll",
    ]
    texts = {
        n: generate_text_with_words(rng, word) for n, word in enumerate(obfuscated)
    }
    texts |= {n: generate_text_with_words(rng) for n in range(100, 500)} | {
        500: generate_text_with_words(rng, "block", "head", "skull", "dim")
    }
    scores = collect_by_id(score_toxicity(make_documents_df(spark, texts), model))
    assert {n for n, (score,) in scores.items() if score >= 0.5} == set(
        range(len(obfuscated))
    )


def test_score_covers_end_of_long_text_and_ignores_adjacent_rows(spark, model):
    rng = random.Random(2)
    benign_prefix = " ".join(generate_text_with_words(rng) for _ in range(300))
    texts = {
        1: benign_prefix,
        2: benign_prefix + " You dimwit." * 300,
        3: "d i m",
        4: "w i t",
    }
    batch_scores = collect_by_id(
        score_toxicity(
            make_documents_df(spark, texts).orderBy("doc_id").coalesce(1), model
        )
    )
    assert [batch_scores[n][0] >= 0.5 for n in texts] == [False, True, False, False]
    assert score_toxicity(
        make_documents_df(spark, {2: texts[2]}), model
    ).first().score == pytest.approx(batch_scores[2][0])


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = add_dirty_rows_and_columns(
        make_documents_df(spark, make_edge_case_texts())
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == 3 * len(make_edge_case_texts())
    assert all(0 <= score < 0.5 for score in scores)
    filtered_df = filter_out_toxic(docs_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (docs_df.columns, len(scores))
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_training_sample_respects_size_limits_and_ignores_duplicates(
    training, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "fit_model",
        lambda column, toxic, *_: (column.to_pylist(), toxic.tolist()),
    )
    docs_df, labels_df = training
    texts, toxic = train_toxicity(docs_df, labels_df, max_texts=100)
    assert (len(texts), sum(toxic)) == (100, 50)
    assert train_toxicity(
        add_dirty_rows_and_columns(docs_df),
        add_dirty_rows_and_columns(labels_df),
        max_texts=100,
    ) == (texts, toxic)
    assert (
        4000
        < sum(
            len(text.encode())
            for text in train_toxicity(docs_df, labels_df, max_bytes=5000)[0]
        )
        <= 5000
    )


@pytest.mark.parametrize("labelled", ["false", "toxic = 0", "toxic = 1"])
def test_scores_are_zero_when_training_data_lacks_a_class(training, labelled):
    docs_df, labels_df = training
    assert set(
        collect_by_id(
            score_toxicity(docs_df, train_toxicity(docs_df, labels_df.filter(labelled)))
        ).values()
    ) == {(0.0,)}
