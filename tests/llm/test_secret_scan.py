"""Tests for secret scanning. All credentials are fake, generated by hashing an integer seed."""

from __future__ import annotations

import base64
import tracemalloc
from collections import Counter
from hashlib import sha512

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from rollbook.llm.secret_candidates import (
    FeatureExtractor,
    extract_candidates,
    may_have_candidates,
)
from rollbook.llm.secret_examples import synthetic_findings
from rollbook.llm.secret_scan import (
    MASK,
    Forest,
    corpus_dictionary,
    find_candidates,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)
from tests.helpers import collect_dicts, collect_tuples, values
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def make_high_entropy_string(seed, length, encode=base64.b16encode):
    return encode(sha512(bytes([seed])).digest()).decode()[:length]


SECRETS = [
    ('token = "', make_high_entropy_string(1, 40).lower(), '"'),
    ('TOKEN = "', make_high_entropy_string(2, 40), '"!!'),
    ("password=", make_high_entropy_string(3, 18).lower(), ""),
    ("", "AKIA" + make_high_entropy_string(4, 16, base64.b32encode), ""),
    ("aws_secret_access_key: ", make_high_entropy_string(5, 40, base64.b64encode), ""),
    ("AWS_SECRET_ACCESS_KEY=", make_high_entropy_string(12, 40, base64.b64encode), ""),
    (
        'export GRAFANA_ADMIN_PASSWORD="',
        make_high_entropy_string(13, 16, base64.b64encode),
        '"',
    ),
    ("oauth2ClientAccessToken=", make_high_entropy_string(14, 32).lower(), ""),
    ("secret: ", make_high_entropy_string(15, 43, base64.b64encode) + "=", ""),
    (
        "Authorization: Bearer ",
        make_high_entropy_string(6, 48, base64.urlsafe_b64encode),
        "",
    ),
    (
        "postgres://admin:",
        make_high_entropy_string(7, 14, base64.urlsafe_b64encode),
        "@db.example",
    ),
    (
        "-----BEGIN PRIVATE KEY-----\n",
        "\n".join(make_high_entropy_string(n, 64, base64.b64encode) for n in (8, 9)),
        "\n-----END",
    ),
]
NON_SECRETS = [
    f"commit {make_high_entropy_string(10, 40).lower()}",
    f"sha256: {make_high_entropy_string(11, 64).lower()}",
    "request_id=3f2b8c1e-9d47-4a6b-8e21-5c7d9f0a1b34",
    "api_key = <your-api-key>",
    "password: xxxxxxxxxxxx",
    "token = ${INSERT_TOKEN}",
    "HTTP2_MAX_FRAME_SIZE_KB=16",
    "tarenlomisurvekandopetaren",
    "SurvekanDopeTarenLomiFactory",
    "-" * 40,
]


def within_prose(passage):
    return f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}"


@pytest.fixture(scope="module")
def dictionary(spark):
    return corpus_dictionary(documents(spark, [generate_text(0, 20_000)]))


@pytest.fixture(scope="module")
def secret_filter(spark, dictionary):
    return train_secret_filter(synthetic_findings(spark, dictionary), dictionary)


def test_redacts_credentials_and_preserves_non_secrets(spark, secret_filter):
    passages = [*map("".join, SECRETS), *NON_SECRETS]
    expected = [
        within_prose(text)
        for text in (
            *(prefix + MASK + suffix for prefix, _, suffix in SECRETS),
            *NON_SECRETS,
        )
    ]
    assert all(extract_candidates(passage) for passage in passages)
    redacted_df = redact_secrets(
        documents(spark, map(within_prose, passages)), secret_filter
    )
    assert collect_tuples(redacted_df.orderBy("doc_id"), "text", "n_chars") == [
        (text, len(text)) for text in expected
    ]


def test_spans_use_character_offsets_throughout_long_text(spark, secret_filter):
    text = f"𠮷 {''.join(SECRETS[0])} {generate_text(3, 200_000)} {''.join(SECRETS[2])}"
    (secrets,) = values(
        scan_secrets(documents(spark, [text]), secret_filter), "secrets"
    )
    assert [text[secret.start : secret.end] for secret in secrets] == [
        SECRETS[0][1],
        SECRETS[2][1],
    ]


def test_feature_extraction_has_low_peak_memory_for_long_candidate():
    extractor = FeatureExtractor(["taren", "renlo"])
    candidate = "tarenlo7" * 10_000
    tracemalloc.start()
    features = extractor.features("", candidate, "", "")
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert 7 / 8 in features and peak_bytes < 10 * len(candidate)


def test_classifies_held_out_findings(spark, dictionary, secret_filter):
    findings = collect_tuples(
        synthetic_findings(spark, dictionary, count=1500, seed=99)
    )
    features = np.array(
        [secret_filter.describer.features(*context) for *context, _ in findings]
    )
    assert (
        np.mean(
            (secret_filter.forest.probabilities(features) >= 0.5)
            == [row[-1] for row in findings]
        )
        >= 0.97
    )


def test_filter_learns_benign_paths_from_labelled_findings(spark):
    paths = ["deploy/config", "docs/examples"] * 30
    docs = documents(
        spark,
        [
            {"source": path, "text": f"key={make_high_entropy_string(n, 30)}"}
            for n, path in enumerate(paths)
        ],
    )
    labelled_df = find_candidates(docs).withColumn(
        "is_secret", expr("IF(doc_id < 40, path LIKE 'deploy%', NULL)")
    )
    scanned_df = scan_secrets(
        docs.where("doc_id >= 40"), train_secret_filter(labelled_df, [], depth=3)
    )
    assert {
        (row["source"], len(row["secrets"])) for row in collect_dicts(scanned_df)
    } == {(paths[0], 1), (paths[1], 0)}
    with pytest.raises(ValueError, match="both true and false"):
        train_secret_filter(labelled_df.where("is_secret"), [])


def test_exported_forest_matches_spark_model_predictions(spark):
    points = np.random.default_rng(0).random((300, 4))
    train_pdf = pd.DataFrame(
        {
            "point": points.tolist(),
            "label": (points[:, 0] * points[:, 1] > points[:, 2]).astype(int),
        }
    )
    train_df = spark.createDataFrame(train_pdf).withColumn(
        "features", array_to_vector("point")
    )
    model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=1).fit(train_df)
    expected = [
        probability[1]
        for probability in values(model.transform(train_df), "probability")
    ]
    assert Forest.of(spark, model).probabilities(points) == pytest.approx(expected)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                "key",
                "\u212aey",
                "ſecret",
                "=",
                "abc",
                "\x0b",
                "\u00a0",
                '"',
                "://a:",
                "@",
                " ",
            ]
        )
    )
)
def test_prefilter_has_no_false_negatives(parts):
    text = "".join(parts)
    assert may_have_candidates(pa.array([text]))[0] or not extract_candidates(text)


def test_prefilter_false_positive_leaves_text_unchanged(secret_filter):
    assert secret_filter.scan("\u212aey=abcdefgh", "", 0.5) == (
        0,
        [],
        "\u212aey=abcdefgh",
    )


def test_preserves_edge_case_rows_and_conflicting_columns(
    odd_docs, no_docs, secret_filter
):
    redacted_df = redact_secrets(odd_docs, secret_filter)
    assert redacted_df.columns == odd_docs.columns and Counter(
        collect_tuples(redacted_df)
    ) == Counter(collect_tuples(odd_docs))
    assert values(scan_secrets(odd_docs, secret_filter), "secrets") == [[]] * len(
        make_edge_case_rows()
    )
    assert redact_secrets(no_docs, secret_filter).isEmpty()
