import random
import zlib

import pytest
from pyspark.sql.functions import col

from pricetide.llm import queries
from pricetide.llm.labels import with_sampled_labels
from pricetide.llm.quality import host_and_path, prior_strength, with_site_priors
from pricetide.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from pricetide.operators.frames import create_small_df
from tests.llm.corpora import make_corpus_df, generate_text, read_column_by_key
from tests.support import collect_sorted_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def held_out_accuracy(predictions, labels):
    correct = [
        predictions[doc_id] == label
        for doc_id, label in labels.items()
        if is_held_out(doc_id)
    ]
    return sum(correct) / len(correct)


def test_toxicity_model_is_accurate_without_label_leakage(spark, medium_data, tmp_path):
    scores = collect_sorted_rows(queries.toxicity_scores(spark, medium_data))
    assert scores == [
        (doc_id, is_held_out(doc_id), score, score >= 0.5)
        for doc_id, _, score, _ in scores
    ]
    labels = read_column_by_key(medium_data, "labels", "toxic")
    assert held_out_accuracy({row[0]: row[3] for row in scores}, labels) >= 0.94

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    flipped_df = create_small_df(spark, flipped_labels, "doc_id long, toxic int")
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, medium_data, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == scores


def test_skip_grams_capture_word_order_with_sparse_weights(spark):
    # The synthetic toxic pattern is "zorp <any word> blat". Non-toxic texts reverse the order.
    texts = [
        f"{generate_text(n, 9)} {first} {generate_text(-n, 1)}x {second} {generate_text(9_000 + n, 9)}"
        for n in range(1, 401)
        for first, second in [("zorp", "blat") if n % 2 else ("blat", "zorp")]
    ]
    docs = make_corpus_df(spark, texts)
    labels = create_small_df(
        spark, [(n, 1 - n % 2) for n in range(300)], "doc_id long, toxic int"
    )
    model = fit_toxicity(docs, labels, TrainingConfig(shards=2))
    assert 0 < len(model.weights) < 10
    assert all(
        (score >= 0.5) == (n % 2 == 0)
        for n, score in collect_sorted_rows(score_toxicity(docs, model))
    )


def test_toxicity_model_distinguishes_repeated_word_from_single_occurrence(spark):
    # "zorp" is a synthetic toxic word. Toxic texts contain it twice, non-toxic texts once.
    phrases = {
        n: f"zorp {generate_text(-n, 5)} zorp" if n % 4 == 0 else "zorp"
        for n in range(400)
    }
    texts = [
        f"{generate_text(1_000 + n, 9)} {phrase} {generate_text(9_000 + n, 9)}"
        for n, phrase in phrases.items()
    ]
    docs = make_corpus_df(spark, texts)
    train_labels = [(n, int(n % 4 == 0)) for n in range(300)]
    model = fit_toxicity(
        docs, create_small_df(spark, train_labels, "doc_id long, toxic int")
    )
    assert all(
        (score >= 0.5) == (n % 4 == 0)
        for n, score in collect_sorted_rows(score_toxicity(docs, model))
    )


def test_toxicity_score_is_one_half_without_valid_labels(spark):
    docs = make_corpus_df(spark, ["words", None])
    model = fit_toxicity(
        docs, create_small_df(spark, [(0, None), (None, 1)], "doc_id long, toxic int")
    )
    assert collect_sorted_rows(score_toxicity(docs, model)) == [(0, 0.5), (1, 0.5)]


def test_label_sample_is_capped_and_weighted_per_class(spark):
    labels = spark.range(1_000).select(
        col("id").alias("doc_id"), (col("id") < 30).alias("bad")
    )
    sample = with_sampled_labels(
        labels.select("doc_id"), labels.union(labels), "bad", 97
    )
    assert collect_sorted_rows(sample.groupBy("label", "weight").count()) == [
        (0, 10.0, 97),
        (1, 1.0, 30),
    ]


def test_quality_model_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = dict(
        collect_sorted_rows(
            queries.quality_scores(spark, medium_data), "doc_id", "keep"
        )
    )
    assert (
        held_out_accuracy(
            predictions, read_column_by_key(medium_data, "labels", "quality")
        )
        >= 0.98
    )


def test_site_priors_are_leave_one_out_with_shrinkage_for_sparse_sites(spark):
    sites = [
        ("good", "/", 0.9, 200),
        ("spam", "/", 0.1, 200),
        ("mixed", "/news", 0.9, 100),
    ]
    sites += [("mixed", "/ads", 0.1, 100), ("small", "/", 0.1, 2), (None, None, 0.1, 1)]
    rows = [site[:3] for site in sites for _ in range(site[3])]
    scored = create_small_df(spark, rows, "host string, path string, text_score double")
    priors = {
        (row.host, row.path): row.path_prior
        for row in with_site_priors(scored).collect()
    }
    assert priors[None, None] == pytest.approx(0.5, abs=0.01)
    assert priors["spam", "/"] < 0.11 < priors["small", "/"] < 0.45
    assert priors["mixed", "/ads"] < 0.15 and priors["mixed", "/news"] > 0.85


@pytest.mark.parametrize("strength", [4, 60])
def test_recovers_beta_prior_strength(spark, strength):
    rng = random.Random(strength)
    rates = [rng.betavariate(0.7 * strength, 0.3 * strength) for _ in range(2_000)]
    sites = [(rng.randint(1, 200), rate) for rate in rates]
    groups = [(n, sum(rng.random() < rate for _ in range(n))) for n, rate in sites]
    estimate = prior_strength(create_small_df(spark, groups, "n long, good long"), [])
    assert estimate == pytest.approx(strength, rel=0.15)


def test_parses_host_and_path_from_url(spark):
    urls = [
        ("https://WWW.Example.org/en/1.html?x=/y/",),
        ("http://example.net/top",),
        ("no url",),
    ]
    parsed = create_small_df(spark, urls, "url string").select(
        *host_and_path(col("url"))
    )
    assert collect_sorted_rows(parsed) == [
        ("example.net", ""),
        ("example.org", "en"),
        (None, None),
    ]
