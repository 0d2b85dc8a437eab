"""Tests that ordinal regression recovers known parameters and toxicity grading generalizes to held-out documents."""

import os
import random

import numpy as np
import pytest

from tests.compare import collect_tuples
from tests.llm.rows import documents, generate_text, table
from tillhouse.llm.arrays import Ragged, lengths_to_offsets
from tillhouse.llm.ordinal import SparseFeatures, fit_cumulative_logit
from tillhouse.llm.tables import read_corpus
from tillhouse.llm.toxicity import drop_toxic, train_toxicity


def test_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 1.0, 0.0, 3.0])
    thresholds = [1.0, 2.5, 4.0]
    present = rng.random((4, 8000)) < 0.3
    levels = np.searchsorted(thresholds, weights @ present + rng.logistic(size=8000))
    features = SparseFeatures(
        Ragged(np.nonzero(present)[1], lengths_to_offsets(present.sum(axis=1))),
        np.ones(present.sum()),
    )
    fitted_weights, fitted_thresholds = fit_cumulative_logit(
        features, levels, penalty=0.3
    )
    assert fitted_weights == pytest.approx(weights, abs=0.15)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.15)


def test_collinear_features_share_weight_unless_one_has_higher_penalty():
    levels = np.repeat([1, 0], [20, 80])
    features = SparseFeatures(
        Ragged(np.tile(np.arange(20), 3), lengths_to_offsets([20] * 3)), np.ones(60)
    )
    (first, second, penalized), _ = fit_cumulative_logit(
        features, levels, np.array([0.1, 0.1, 5.0]), ridge=0.1
    )
    assert first == pytest.approx(second, abs=0.05) and first > 1 and penalized == 0


def test_precision_and_recall_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_corpus(spark, folder, "documents")
    labels = read_corpus(spark, folder, "labels")
    model = train_toxicity(docs, labels.filter("doc_id % 4 > 0"))
    held_out = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id").select(
        "toxic", model.assess("text")["toxic"]
    )
    toxic, flagged = np.array(collect_tuples(held_out), bool).T
    assert (
        list(model.grades) == [0, 1, 2]
        and toxic[flagged].mean() > 0.95
        and flagged[toxic].mean() > 0.9
    )


def test_severity_matches_label_grades_on_edge_case_texts(spark):
    # Synthetic toxic words: one stem with varying suffixes for grade 1, and a fixed word for grade 3.
    rng = random.Random(6)
    insults = {0: "", 1: "grumx{}", 3: "«ZÖRQ»!"}
    grades = rng.choices(list(insults), [4, 1, 1], k=400)
    docs = [
        (n, f"{generate_text(rng, 30)} {insults[grade].format(generate_text(rng, 1))}")
        for n, grade in enumerate(grades)
    ]
    labels = [
        *enumerate(grades),
        (0, grades[0]),
        (1, None),
        (None, 3),
        (400, 3),
        (999, 3),
    ]
    docs = documents(spark, [*docs, *docs[:9], (400, None), (None, "x")])
    model = train_toxicity(
        docs, table(spark, "doc_id long, level int", labels), "level"
    )
    texts = [
        None,
        "",
        generate_text(rng, 100_000),
        "such a grumxify",
        "such a grumxify",
        "zörq, " * 50_000,
    ]
    input_df = documents(spark, [(None, text) for text in texts])
    severities = [
        severity
        for (severity,) in collect_tuples(
            input_df.select(model.assess("text")["severity"])
        )
    ]
    assert severities == pytest.approx([0, 0, 0, 1, 1, 3], abs=0.2)
    non_toxic_df = drop_toxic(input_df, model)
    assert non_toxic_df.columns == input_df.columns and collect_tuples(
        non_toxic_df.select("text")
    ) == list(zip(texts[:3]))
