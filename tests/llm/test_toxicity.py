import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import corpus, queries
from playmart.llm.toxicity import drop_toxic, risk_gradient, train_toxicity_model
from tests.helpers import collect_sorted
from tests.llm.made_up import (
    INSULTS,
    documents,
    make_df,
    make_toxic_text,
    prose,
    random_words,
)


def train(spark, num_partitions):
    """Train on a corpus where 20% of texts are toxic and 25% of those are labelled positive."""
    texts = [prose(n) if n % 5 else make_toxic_text(n) for n in range(800)] + [None, ""]
    positives_df = make_df(
        spark, [(n,) for n in [*range(0, 800, 20), 0, None, -1]], "doc_id bigint"
    )
    return train_toxicity_model(
        documents(spark, texts, num_partitions), positives_df, prior=0.2
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, 2)


def test_classifies_unseen_texts_without_negative_labels(model):
    assert (
        model.score(pa.array([make_toxic_text(n) for n in range(1000, 1200)])).min()
        >= 0.3
    )
    assert (
        model.score(pa.array([prose(n) for n in range(1000, 1200)] + [""])).max() < 0.3
    )


def test_score_is_robust_to_case_quotes_inflections_and_length(model):
    # Synthetic toxic text.
    texts = [
        "“DOLTS”—buffoonish…Halfwitted!",
        prose(1, 300_000) + " dolt buffoon" * 3000,
    ]
    assert model.score(pa.array(texts)).min() >= 0.3
    assert model.score(pa.array([prose(1, 300_000)]))[0] < 0.3


def test_detects_toxic_passage_in_long_text(model):
    # Synthetic toxic text: ten insults in 20,000 words, at both ends and across window boundaries.
    clean_words = random_words(1, 20_001)
    toxic_words = (INSULTS * 3)[:10]
    texts = [
        " ".join(clean_words[:n] + toxic_words + clean_words[n:])
        for n in (0, 395, 9_995, 20_001)
    ]
    empty_score, *toxic_scores, clean_score = model.score(
        pa.array(["", *texts, " ".join(clean_words)])
    )
    assert max(empty_score, clean_score) < 0.3 <= min(toxic_scores) == max(toxic_scores)


def test_training_does_not_depend_on_partitions(spark, model):
    retrained = train(spark, 1)
    assert (retrained.terms, list(retrained.weights)) == (
        model.terms,
        list(model.weights),
    )


@pytest.mark.parametrize("unlabelled_logit", [0.0, -6.0])
def test_non_negative_pu_risk_gradient_matches_finite_differences(unlabelled_logit):
    is_labelled = np.arange(10) < 4
    logits = np.where(is_labelled, 2.0, unlabelled_logit) + np.linspace(-1, 1, 10)

    def objective(logits):
        positive_probs, unlabelled_probs = np.split(1 / (1 + np.exp(-logits)), [4])
        clean_risk = unlabelled_probs.mean() - 0.3 * positive_probs.mean()
        assert (clean_risk < 0) == (unlabelled_logit < 0)
        return (
            -clean_risk
            if clean_risk < 0
            else 0.3 * (1 - positive_probs).mean() + clean_risk
        )

    numerical_gradient = [
        (objective(logits + h) - objective(logits - h)) / 2e-6
        for h in 1e-6 * np.eye(10)
    ]
    assert risk_gradient(logits, is_labelled, 0.3) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


@pytest.mark.parametrize("texts", [[], [None], ["same", "same"]])
def test_model_trained_on_degenerate_data_flags_nothing(spark, texts):
    df = documents(spark, texts)
    model = train_toxicity_model(df, df.filter("doc_id = 0"), prior=0.1)
    assert 0 <= model.score(pa.array(["", make_toxic_text(1)])).max() < 0.3


def test_drop_toxic_preserves_other_rows_and_all_columns(spark, model):
    df = documents(spark, [prose(1), None, make_toxic_text(2)]).withColumn(
        "score", F.lit("mine")
    )
    assert collect_sorted(drop_toxic(df, model)) == collect_sorted(df)[:2]


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels_df = corpus.read_table(spark, large_dir, "labels")
    predictions_df = (
        queries.document_toxicity(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, actual = np.array(
        collect_sorted(predictions_df.select("predicted", "toxic")), bool
    ).T
    assert actual[predicted].mean() > 0.95 and predicted[actual].mean() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.expr(
        "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic)"
    )
    labels_df = corpus.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline, retrained = (
        corpus.train_toxicity_on_corpus(spark, str(path))
        for path in (sample_dir, tmp_path)
    )
    assert (retrained.terms, list(retrained.weights)) == (
        baseline.terms,
        list(baseline.weights),
    )
