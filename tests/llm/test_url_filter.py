"""The URL filter. All URLs are synthetic."""

import random

import pytest

from tests.llm.support import with_conflicting_columns
from tidemark.llm.linear import sample_training_rows
from tidemark.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        topic = rng.choice(["garden", "recipes", "library", "museum", "casino"])
        section = rng.choice(["articles", "guide", "about", "news", "cheap-pills"])
        host_prefix = "".join(rng.choices("abcdefghijklmnop", k=6))
        url = (
            f"https://{host_prefix}{topic}.example.org/{section}/{rng.randrange(10**6)}"
        )
        rows.append((url, topic == "casino" or section == "cheap-pills"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, True), ("https://garden.example.org/", None)]
    return train_url_model(
        spark.createDataFrame(
            generate_labelled_urls(1, 900) + invalid_rows, LABELLED_URL_SCHEMA
        ),
        300,
    )


def test_model_learns_from_hosts_and_paths_and_generalises_to_unseen_urls(spark, model):
    predictions = classify_urls(
        spark.createDataFrame(generate_labelled_urls(2, 500), LABELLED_URL_SCHEMA),
        model,
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 495
    assert {row.rule for row in predictions} == {None}


def test_duplicates_of_first_sampled_url_do_not_change_model_weights(spark, model):
    rows = generate_labelled_urls(1, 900)
    first_sampled = (
        sample_training_rows(spark.createDataFrame(rows, LABELLED_URL_SCHEMA), 900, 300)
        .orderBy("draw")
        .first()
    )
    model_with_duplicates = train_url_model(
        spark.createDataFrame(rows + [first_sampled[:2]] * 450, LABELLED_URL_SCHEMA),
        300,
    )
    assert (model_with_duplicates.weights == model.weights).all()


def test_urls_are_parsed_and_longest_matching_rule_overrides_model(spark, model):
    expected = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "ftp://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://casino.com/cheap-pills/": (
            "casino.com",
            "/cheap-pills/",
            "com/",
            ALLOW,
        ),
        "https://casino.org/cheap-pills/": ("casino.org", "/cheap-pills/", None, BLOCK),
        "https://garden.com?to=ftp://x/y": ("garden.com", "", None, ALLOW),
        "x://ÄGarden.org/guide#/a": ("Ägarden.org", "/guide", None, ALLOW),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    predictions = classify_urls(urls_df, model, RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in predictions
    } == expected


def test_edge_case_rows_are_all_classified(spark, model):
    long_url = "https://example.com/en/" + "x" * 100_000
    urls = [(1, None), (2, ""), (None, "no scheme"), (4, long_url), (4, long_url)]
    urls_df = spark.createDataFrame(urls, "id int, url string").selectExpr(
        "*", "0 host", "0 rule"
    )
    predictions = classify_urls(
        with_conflicting_columns(urls_df), model, RULES
    ).collect()
    assert [(row.host, row.path, row.rule) for row in predictions[:3]] == [
        ("", "", None)
    ] * 3
    assert [(len(row.path), row.verdict) for row in predictions[3:]] == [
        (100_004, BLOCK)
    ] * 2
    assert all(
        row.verdict in (ALLOW, BLOCK) and row.draw == "draw" for row in predictions
    )
    assert classify_urls(urls_df.limit(0), model, RULES).count() == 0


def test_untrained_model_allows_by_default_and_tied_rules_block(spark):
    untrained_model = train_url_model(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    urls_df = spark.createDataFrame(
        [("http://casino.org/",), ("http://a.net/",)], "url string"
    )
    predictions_df = classify_urls(
        urls_df, untrained_model, [Rule(ALLOW, "net"), Rule(BLOCK, "net")]
    )
    assert [row.verdict for row in predictions_df.collect()] == [ALLOW, BLOCK]
