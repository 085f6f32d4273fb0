"""Test the window network and pseudo-likelihood scoring on a synthetic language."""

from math import exp, isfinite, log
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyboard.llm import pseudo_likelihood
from tallyboard.llm.pseudo_likelihood import (
    fit_and_score,
    fit_masked_model,
    score_pseudo_likelihood,
)
from tallyboard.llm.queries import language_model_scores, read_table
from tallyboard.llm.window_network import NetworkShape, WindowNetwork
from tests.support.compare import collect_dicts, collect_sorted_tuples


def make_counting_sequence(seed: int, length: int = 200) -> list[str]:
    """Generate words that count upward modulo 50, occasionally skipping a number."""
    steps = Random(seed).choices([1, 2], [9, 1], k=length)
    return [f"n{total % 50}" for total in np.cumsum(steps) + seed]


def reference_log_probability(
    network, weights, context: list[int], target: int
) -> float:
    """Compute the target token's log probability with a pure-Python forward pass."""
    embeddings, hidden, hidden_bias, output = (
        layer.tolist() for layer in network._layers(weights)
    )
    inputs = [value for token in context for value in embeddings[token]]
    activations = [
        max(0, bias + sum(x * row[unit] for x, row in zip(inputs, hidden, strict=True)))
        for unit, bias in enumerate(hidden_bias)
    ]
    exp_logits = [
        exp(sum(x * w for x, w in zip([*activations, 1], row, strict=True)))
        for row in output
    ]
    classes = network._class_of.tolist()
    class_exp_logits = exp_logits[network.padding :]
    within_class_sum = sum(
        exp_logits[token]
        for token, class_id in enumerate(classes)
        if class_id == classes[target]
    )
    return log(
        class_exp_logits[classes[target]]
        / sum(class_exp_logits)
        * exp_logits[target]
        / within_class_sum
    )


@pytest.fixture
def network():
    network = WindowNetwork(
        np.array([9, 50, 9, 5, 4, 2, 1, 1]), NetworkShape(2, 3, 5, 4)
    )
    return network, np.random.default_rng(1).normal(
        size=len(network.initial_weights(0))
    )


@pytest.mark.parametrize("scale", [1, 100])
def test_probabilities_sum_to_one(network, scale):
    network, weights = network[0], scale * network[1]
    log_probs = network.log_probabilities(
        weights, np.tile([8, 0, 3, 7], (8, 1)), np.arange(8)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    network, weights = network
    rng = np.random.default_rng(2)
    examples = (rng.integers(0, 9, (30, 4)), rng.integers(0, 8, 30))
    gradient = 0 * weights
    loss = -network.log_probabilities(weights, *examples, gradient).sum()
    perturbed = weights + 1e-7 * np.eye(len(weights))
    numerical_gradient = [
        (-network.log_probabilities(row, *examples).sum() - loss) / 1e-7
        for row in perturbed
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(" ".join(make_counting_sequence(seed)),) for seed in range(6000)] + [
        (None,),
        ("",),
    ]
    return fit_masked_model(spark.createDataFrame(texts, "text string").coalesce(2))


def test_held_out_text_has_lower_perplexity_than_shuffled_text(corpus, model):
    words = make_counting_sequence(9999)
    texts = [words, Random(1).sample(words, len(words)), ["zzqx"] * len(words)]
    scored = score_pseudo_likelihood(corpus(list(map(" ".join, texts))), model).orderBy(
        "doc_id"
    )
    in_order, shuffled, unknown = (
        row["pseudo_perplexity"] for row in collect_dicts(scored)
    )
    assert in_order < 2 and 50 < shuffled < unknown


def test_score_sums_log_probabilities_given_bidirectional_context(corpus, model):
    words = make_counting_sequence(1, 20_000)
    padding = [model.network.padding] * 2
    word_to_id = {
        word.decode(): n for n, word in enumerate(model.vocabulary.to_pylist(), start=1)
    }
    tokens = padding + [word_to_id[word] for word in words] + padding
    contexts = [tokens[n : n + 2] + tokens[n + 3 : n + 5] for n in range(len(words))]
    examples = np.array(contexts), np.array(tokens[2:-2])
    log_probs = model.network.log_probabilities(model.weights, *examples)
    documents = corpus(["n1 n2", " ".join(words).upper(), "n3"], partitions=1)
    row = collect_dicts(score_pseudo_likelihood(documents, model))[1]
    assert row["pseudo_log_likelihood"] == pytest.approx(log_probs.sum(), rel=1e-4)
    assert row["pseudo_perplexity"] == pytest.approx(exp(-log_probs.mean()), rel=1e-4)


def test_score_matches_reference_forward_pass(corpus, model):
    words = make_counting_sequence(3, 30) + ["n7", "n7", "n40"]
    padding = [model.network.padding] * 2
    word_to_id = {
        word.decode(): n for n, word in enumerate(model.vocabulary.to_pylist(), start=1)
    }
    tokens = padding + [word_to_id[word] for word in words] + padding
    windows = (tokens[n : n + 5] for n in range(len(words)))
    expected = sum(
        reference_log_probability(
            model.network, model.weights, window[:2] + window[3:], window[2]
        )
        for window in windows
    )
    (row,) = collect_dicts(score_pseudo_likelihood(corpus([" ".join(words)]), model))
    assert row["pseudo_log_likelihood"] == pytest.approx(expected, rel=1e-4)


def test_scores_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "_SHARD_WORDS", 10_000)
    rows = [
        (n, " ".join(make_counting_sequence(n if n % 3 else 0))) for n in range(600)
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    single_partition, multi_partition = (
        [
            row[1]
            for row in collect_sorted_tuples(
                fit_and_score(df, stages=2)["doc_id", "pseudo_perplexity"]
            )
        ]
        for df in (documents.coalesce(1), documents.repartition(32))
    )
    assert (
        single_partition == pytest.approx(multi_partition, rel=1e-5)
        and max(single_partition) < 40
    )


def test_large_vocabulary_probabilities_are_proportional_to_word_counts(corpus):
    words = [f"w{n}" for n in range(70_000)]
    model = fit_masked_model(corpus([" ".join(words)] * 10 + [" ".join(words[::2])]))
    scored = score_pseudo_likelihood(corpus(words), model).toArrow().sort_by("doc_id")
    probs = np.exp(scored["pseudo_log_likelihood"].to_numpy())
    assert probs.sum() == pytest.approx(1, abs=1e-3)
    assert np.allclose(probs[::2] / probs[1::2], 11 / 10)


def test_rare_words_map_to_frequency_class_as_target_and_context(corpus):
    model = fit_masked_model(
        corpus(["the " * 100_000] * 2 + ["ab cd ef ef", "ab cd ef own own"])
    )
    the_id = 1
    freq3_id = 2
    freq2_id = 3
    pad_id = model.network.padding
    assert model.lexicon.token_counts.tolist() == [2, 200_000, 3, 4]
    contexts = [
        [pad_id, pad_id, the_id, freq3_id],
        [pad_id, freq2_id, freq3_id, pad_id],
        [freq2_id, the_id, pad_id, pad_id],
    ]
    examples = np.array(contexts), np.array([freq2_id, the_id, freq3_id])
    expected = model.network.log_probabilities(model.weights, *examples).sum() + np.log(
        2 / 4
    )
    (row,) = collect_dicts(score_pseudo_likelihood(corpus(["ab the ef"]), model))
    assert row["pseudo_log_likelihood"] == pytest.approx(expected, rel=1e-4)


def test_every_position_is_a_training_target(corpus):
    words = make_counting_sequence(1)
    model = fit_masked_model(corpus([" ".join(words)] * 2, partitions=1), stages=1)
    word_to_id = {
        word.decode(): n for n, word in enumerate(model.vocabulary.to_pylist(), start=1)
    }
    padding = [model.network.padding] * 2
    tokens = padding + [word_to_id[word] for word in words] + padding
    contexts = [tokens[n : n + 2] + tokens[n + 3 : n + 5] for n in range(len(words))]
    examples = np.array(contexts * 2), np.array(tokens[2:-2] * 2)
    initial_weights = model.network.initial_weights(0)
    gradient = np.zeros_like(initial_weights)
    model.network.log_probabilities(initial_weights, *examples, gradient)
    expected_weights = initial_weights - 0.1 * gradient / np.sqrt(1 + gradient**2)
    assert np.allclose(model.weights, expected_weights, atol=1e-5)


def test_handles_edge_case_rows_and_column_name_collisions(corpus, model):
    rows = [(None, None), (1, "..."), (2, "n1 n2"), (2, "n1 n2"), (3, "q" * 100_000)]
    scored = score_pseudo_likelihood(
        corpus(rows).withColumn("n_words", F.lit("x")), model
    )
    null_row, empty_row, original_row, duplicate_row, long_row = collect_sorted_tuples(
        scored.drop("text")
    )
    assert (null_row, empty_row) == ((None, 0, 0, None), (1, 0, 0, None))
    assert original_row == pytest.approx(duplicate_row) and isfinite(long_row[-1])


def test_model_fitted_on_empty_corpus_can_score(corpus):
    model = fit_masked_model(corpus([]))
    assert score_pseudo_likelihood(corpus([]), model).count() == 0
    assert (
        collect_dicts(score_pseudo_likelihood(corpus(["ab"]), model))[0][
            "pseudo_log_likelihood"
        ]
        < 0
    )


def test_high_quality_sample_documents_have_lower_perplexity(spark, medium):
    labels = read_table(spark, medium, "labels")
    scored = language_model_scores(spark, medium).join(labels, "doc_id")
    medians = dict(
        collect_sorted_tuples(
            scored.groupBy("quality").agg(F.median("pseudo_perplexity"))
        )
    )
    assert medians[1] < medians[0]
