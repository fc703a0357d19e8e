"""Test toxicity and quality scores against held-out labels and reference implementations. Toxic and spam texts are synthetic."""

import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from meterlab.llm import quality, toxicity
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose

SITES_SCHEMA = "doc_id bigint, text string, url string"


def make_low_quality_text(seed):
    words = generate_prose(seed, 40).split(" ")
    return [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        f"{words[0]} " * 50,
    ][seed % 3]


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.5, 0.4, 0.5], [0.01, 0.02, 0.01, 0.1, 0.05]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(votes)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = toxicity.LabelModel(
        6,
        lambda current_model: current_model.expectations(
            patterns, np.full(len(patterns), -1), counts
        ),
    )
    assert model.accuracies == pytest.approx(
        [is_toxic[flagged].mean() for flagged in votes.T], abs=0.1
    )
    assert model.parents[5] == 4 or model.parents[4] == 5


def test_distributed_label_model_fit_matches_driver_fit(spark, monkeypatch):
    rng = np.random.default_rng(1)
    votes = rng.random((3000, 30)) < np.where(rng.random((3000, 1)) < 0.3, 0.4, 0.02)
    votes_df = spark.createDataFrame(
        [(row, -1) for row in votes.tolist()], "votes array<boolean>, label int"
    )
    monkeypatch.setattr(toxicity, "EM_ROUNDS", 4)
    driver_model = toxicity.fit_label_model(votes_df, 30)
    monkeypatch.setattr(toxicity, "MAX_COLLECTED_VOTES", 1000)
    distributed_model = toxicity.fit_label_model(votes_df, 30)
    unknown_labels = np.full(len(votes), -1)
    assert distributed_model.posteriors(votes, unknown_labels) == pytest.approx(
        driver_model.posteriors(votes, unknown_labels)
    )


def reference_toxicity(model, text):
    """Compute the expected toxicity score in plain Python by looking up every word of the text."""
    words = {f"{word} " for word in re.findall(r"[^\W_]+", (text or "").lower())}

    def count_matches(terms):
        return sum(word.startswith(tuple(terms)) for word in words)

    n_mined = count_matches(
        term for tier in toxicity.MINED_TIERS for term in model.lexicons[tier]
    )
    features = {
        "@several": n_mined > 1,
        "@dense": toxicity.DENSE_WORDS * n_mined > len(words),
    }
    features |= {
        f"@{name}": re.search(pattern, text or "", re.ASCII)
        for name, pattern in model.patterns.items()
    }
    features |= {
        f"@{name}": count_matches(terms) for name, terms in model.lexicons.items()
    }
    active_weights = (
        weight
        for name, weight in model.weights.items()
        if features.get(name, count_matches([name]))
    )
    return 1 / (1 + math.exp(-model.intercept - sum(active_weights)))


def test_partial_labels_extend_and_correct_fixed_lexicons(spark):
    rng = random.Random(1)
    suffixes = ["o", "as", "ón", "ita", "ero"]
    term_factories = {
        0: lambda: f"Grumzl{rng.choice(suffixes)},",
        1: lambda: rng.choice(["idiot", "SCUM!"]),
    }
    # "vile" is a common, non-toxic word in this synthetic language.
    term_factories[5] = lambda: "vile"
    texts = [
        f"{generate_prose(seed, 80)} {term_factories.get(seed % 10, str)()} {generate_prose(-seed, 20)}"
        for seed in range(400)
    ]
    docs_df = spark.createDataFrame(
        [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0]), (0, texts[0])],
        DOCUMENTS_SCHEMA,
    )
    labels = [(seed, int(seed % 10 < 2)) for seed in range(200)] + [
        (None, 1),
        (5, None),
        (0, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id int, toxic int")
    model = toxicity.fit_toxicity(docs_df.withColumn("label", lit(1)), labels_df)

    toxic = ["«grumzlandia»", f"{generate_prose(1000, 50_000)} idiots", "what a moron"]
    clean = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1001, 50_000),
        "the trashcan is scummy",
        "vile",
    ]
    unseen_df = spark.createDataFrame(
        [(None, text) for text in toxic + clean], DOCUMENTS_SCHEMA
    ).withColumn("score", lit("x"))
    rows = toxicity.score_toxicity(unseen_df, model).collect()
    assert [row.predicted for row in rows] == [1] * len(toxic) + [0] * len(clean)
    assert [row.score for row in rows] == pytest.approx(
        [reference_toxicity(model, text) for text in toxic + clean]
    )


def test_fits_toxicity_from_lexicons_without_labels(spark):
    texts = [
        f"{generate_prose(seed, 50)} {'you pathetic idiot, shut up' if seed % 8 == 0 else ''}"
        for seed in range(120)
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    rows = toxicity.score_toxicity(docs_df, toxicity.fit_toxicity(docs_df)).collect()
    assert all(row.predicted == (row.doc_id % 8 == 0) for row in rows)


def test_supports_thirty_labeling_functions_and_any_wildcard_length(spark):
    lexicons = toxicity.LEXICONS | {
        f"added{i}": "ZQ* grumzlgrumzlgrum*" for i in range(14)
    }
    last_words = {0: "zqo", 1: "Grumzlgrumzlgrumble", 2: "grumzlgrumzlgru", 3: "z"}
    texts = [
        f"{generate_prose(seed, 50)} {last_words.get(seed % 8, '')}"
        for seed in range(160)
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    model = toxicity.fit_toxicity(docs_df, lexicons=lexicons)
    assert len(model.label_model.accuracies) == 30
    assert all(
        row.predicted == (row.doc_id % 8 < 2)
        for row in toxicity.score_toxicity(docs_df, model).collect()
    )


def reference_shrinkage(docs):
    """Yield the leave-one-out host and path posterior means and the final score for each (host, path, text_score)."""
    hosts = defaultdict(lambda: defaultdict(list))
    for host, path, text_score in docs:
        hosts[host][path].append(text_score)
    path_stats = [
        np.array(
            [
                (len(scores), np.mean(scores), np.var(scores))
                for scores in paths.values()
            ]
        ).T
        for paths in hosts.values()
    ]
    n_paths = sum(map(len, hosts.values()))
    within_var = sum(n @ variance for n, _, variance in path_stats) / (
        len(docs) - n_paths
    )
    sum_squares = sum(
        n @ (mean - np.average(mean, weights=n)) ** 2 for n, mean, _ in path_stats
    )
    between_path_var = (sum_squares - (n_paths - len(hosts)) * within_var) / sum(
        n.sum() - n @ n / n.sum() for n, _, _ in path_stats
    )

    def pool_paths(paths):
        weights = [
            1 / (between_path_var + within_var / len(scores))
            for scores in paths
            if scores
        ]
        return sum(weights), (
            np.average([np.mean(scores) for scores in paths if scores], weights=weights)
            if weights
            else 0
        )

    weight, mean = np.array([pool_paths(paths.values()) for paths in hosts.values()]).T
    sum_squares = weight @ (mean - np.average(mean, weights=weight)) ** 2
    between_host_var = (sum_squares - len(hosts) + 1) / (
        weight.sum() - weight @ weight / weight.sum()
    )
    prior = np.average(mean, weights=1 / (between_host_var + 1 / weight))
    base_rate = np.mean([doc[2] for doc in docs])
    for host, path, text_score in docs:
        other_scores = [score for score in hosts[host][path] if score != text_score]
        weight, mean = pool_paths((hosts[host] | {path: other_scores}).values())
        host_score = np.average([prior, mean], weights=[1 / between_host_var, weight])
        path_score = (
            host_score / between_path_var + sum(other_scores) / within_var
        ) / (1 / between_path_var + len(other_scores) / within_var)
        odds = (
            text_score
            / (1 - text_score)
            * path_score
            / (1 - path_score)
            * (1 - base_rate)
            / base_rate
        )
        yield host_score, path_score, odds / (1 + odds)


def test_site_pooling_matches_reference_and_flips_borderline_predictions(spark):
    rng, docs = np.random.default_rng(3), [("lone host", "lone path", 0.4)]
    for host, path in np.ndindex(6, 3):
        mean_logit = (host - 2.5) + rng.normal()
        docs += [
            (f"h{host}", f"p{path}", 1 / (1 + math.exp(-rng.normal(mean_logit))))
            for _ in range(1 + 9 * path)
        ]
    schema = "doc_id bigint, host string, path string, text_score double"
    scored_df = spark.createDataFrame(
        [(doc_id, *doc) for doc_id, doc in enumerate(docs)], schema
    )
    rows = sorted(quality._pool_by_site(scored_df).collect())
    np.testing.assert_allclose(
        [row[-3:] for row in rows], list(reference_shrinkage(docs))
    )
    assert any(row.text_score < 0.5 < row.score for row in rows)
    assert any(row.score < 0.5 < row.text_score for row in rows)


def test_quality_detects_spam_by_vocabulary_and_rejects_scrambled_text(spark):
    def make_spam(seed):
        return generate_prose(seed, 60).replace("lo", "xx").replace("mi", "yz")

    def scramble(text, letters):
        return re.sub(r"\w", lambda _: rng.choice(letters), text)

    rng, texts = random.Random(4), [
        (generate_prose(seed, 60) if seed % 2 else make_spam(seed))
        for seed in range(200)
    ]
    texts += [
        scramble(text, letters)
        for text in texts[101::2]
        for letters in ("bcdfghjklmnp", text.replace(" ", ""))
    ]
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(100)], "doc_id bigint, quality int"
    )
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    rows = sorted(
        quality.score_quality(docs_df, labels_df, lit("host"), lit("path")).collect()
    )
    assert all(row.kept == row.doc_id % 2 for row in rows[:200]) and all(
        row.text_score < 0.01 for row in rows[200:]
    )


def test_site_adjustment_scales_with_site_quality_and_sample_size(spark):
    rng, docs, labels = random.Random(2), [], []
    sites = [
        ("good.example/news", 0.97, 150),
        ("bad.example/ads", 0.03, 150),
        ("tiny.example/ads", 0.0, 1),
    ]
    sites += [("mixed.example/blog", 0.95, 80), ("mixed.example/tags", 0.05, 80)]
    sites += [
        (f"host{i}.example/{path}", i / 9, 20) for i in range(10) for path in "ab"
    ]
    for site, good_rate, n_docs in sites:
        for _ in range(n_docs):
            good = rng.random() < good_rate
            docs.append(
                (
                    len(docs),
                    (
                        generate_prose(len(docs), 60)
                        if good
                        else make_low_quality_text(len(docs))
                    ),
                    f"https://WWW.{site}/page",
                )
            )
            labels.append((len(labels), int(good)))
    probe_sites = [site for site, _, _ in sites[:5]] + ["new.example/any"]
    docs += [
        (-1, generate_prose(7, 60), f"http://{site}/probe") for site in probe_sites
    ]
    labels_df = spark.createDataFrame(labels[::2], "doc_id bigint, quality int")
    rows = quality.score_quality(
        spark.createDataFrame(docs, SITES_SCHEMA),
        labels_df,
        *quality.extract_host_and_path(col("url")),
    ).collect()

    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id][1]
                for row in rows
                if row.doc_id > 0 and row.doc_id % 2
            ]
        )
        > 0.98
    )
    probes_by_site = {f"{row.host}/{row.path}": row for row in rows if row.doc_id == -1}
    good, bad, tiny, blog, tags, new = (probes_by_site[site] for site in probe_sites)
    assert len({row.text_score for row in probes_by_site.values()}) == 1
    assert (
        bad.score < tiny.score < new.score < good.score
        and tags.score < new.score < blog.score
    )
    assert (
        bad.path_score < 0.1 < tiny.path_score
        and 0.35 < new.path_score == new.host_score < 0.65
    )


@pytest.mark.parametrize("labels", [[], [(5, 1), (5, 0), (9, 0), (None, 1), (4, None)]])
def test_quality_handles_edge_case_rows(spark, labels):
    rows = [
        (doc_id, text, "not an address")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 50_000)])
    ]
    rows += [(None, "no id", None), rows[5]]
    docs_df = spark.createDataFrame(rows, SITES_SCHEMA).withColumns(
        {"score": lit("x"), "words": lit(1), "host": lit(2)}
    )
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    scored_rows = quality.score_quality(
        docs_df, labels_df, *quality.extract_host_and_path(col("url"))
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        row.score == pytest.approx(row.text_score) for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if not row.kept} >= {0, 1, 2, 3}
    assert all(row.kept for row in scored_rows if row.doc_id == 5)


def test_handles_empty_tables(spark):
    docs_df = spark.createDataFrame([], SITES_SCHEMA)
    labels_df = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert (
        quality.score_quality(
            docs_df, labels_df, *quality.extract_host_and_path(col("url"))
        ).collect()
        == []
    )
    model = toxicity.fit_toxicity(docs_df, labels_df)
    assert toxicity.score_toxicity(docs_df, model).collect() == []
    assert (
        toxicity.score_toxicity(
            spark.createDataFrame([(1, "idiot")], DOCUMENTS_SCHEMA), model
        )
        .first()
        .predicted
        == 0
    )


@pytest.mark.parametrize(
    ("query", "verdict", "label", "least"),
    [
        (toxicity.toxicity_scores, "predicted", "toxic", (0.95, 0.7)),
        (quality.quality_scores, "kept", "quality", (0.9, 0.95)),
    ],
)
def test_queries_predict_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, verdict, label, least
):
    larger_data_dir = data_dir.replace("sf0.001", "sf0.01")
    labels_df = spark.read.parquet(f"{larger_data_dir}/labels.parquet")
    labels_by_id = {row.doc_id: row[label] for row in labels_df.collect()}
    rows = sorted(query(spark, larger_data_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label_value in (0, 1):
        is_correct = [
            row[verdict] == label_value
            for row in rows
            if row.held_out and labels_by_id.get(row.doc_id) == label_value
        ]
        assert np.mean(is_correct) > least[label_value]

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_df = labels_df.withColumn(
        label, when(is_held_out, 1 - col(label)).otherwise(col(label))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{larger_data_dir}/documents.parquet")
    rerun_rows = sorted(query(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-4
    )
