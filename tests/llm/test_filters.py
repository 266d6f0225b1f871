"""Tests for the quality rules and URL filters, using handcrafted cases and labeled data."""

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsieve.llm import reports
from newsieve.llm.__main__ import main
from newsieve.llm.quality import QualityRule, assess_quality, filter_by_quality
from newsieve.llm.url_filter import ALLOW, BLOCK, RuleTrie, UrlRule, classify_urls
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import assert_rows

WORDS = generate_text(0, 100).split()
# Each text is built to fail only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:9]),
    "repeated_passages": " ".join(WORDS + WORDS[:15]),
    "word_length": " ".join(word * 9 for word in WORDS[:20]),
    "symbols": "# ".join(WORDS[:20]),
    "few_letters": " ".join(WORDS[:10] + [str(1000 + number) for number in range(11)]),
    "shouting": " ".join(WORDS[:20]).upper(),
    "stutter": " ".join(f"{word} {word}" for word in WORDS[:20]),
    "no_stop_words": " ".join(word for word in WORDS if len(word) > 3),
    "repeated_lines": "\n".join([f"{word}\nMore\nMenu" for word in WORDS[:8]]),
    "bullet_lines": "\n".join(f"- {a} {b}" for a, b in zip(WORDS[::2], WORDS[1::2])),
    "unfinished_lines": "\n".join(
        f"{a} {b}..." for a, b in zip(WORDS[::2], WORDS[1::2])
    ),
}


def test_each_quality_rule_flags_its_violation(documents):
    texts = [" ".join(WORDS), None, *LOW_QUALITY_TEXTS.values()]
    docs_df = documents(list(enumerate(texts)), "kept", "a.b")
    failed_rules = [[], ["too_short"], *([name] for name in LOW_QUALITY_TEXTS)]
    expected = [
        (i, names, i in (1, 2, 3), i == 0) for i, names in enumerate(failed_rules)
    ]
    assessed_df = assess_quality(docs_df.selectExpr("*", "'en' AS lang"))
    assert_rows(
        assessed_df.select("doc_id", "failed_rules", "base_failed", "kept"), expected
    )
    expected_without_lang = [
        (i, texts[i], "theirs", "theirs")
        for i in (0, texts.index(LOW_QUALITY_TEXTS["no_stop_words"]))
    ]
    assert_rows(filter_by_quality(docs_df), expected_without_lang)


def test_ratio_bounds_are_inclusive(documents):
    rule = QualityRule("symbols", "n_symbols", "n_words", low=0.07, high=0.29)
    rows = [(count, "# " * count + "w " * (100 - count)) for count in (6, 7, 29, 30)]
    assert_rows(
        filter_by_quality(documents(rows), [rule]).select("doc_id"), [(7,), (29,)]
    )


def test_quality_rules_run_in_one_pass_without_shuffle_or_python_udfs(spark):
    docs_df = spark.range(2**40).selectExpr("id AS doc_id", "string(id) AS text")
    for result_df in (assess_quality(docs_df), filter_by_quality(docs_df)):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert plan.count(r"\S+") == 1
        assert not any(node in plan for node in ("Exchange", "Python", "Generate"))


def test_quality_verdicts_match_labels(spark, data_dir):
    labeled_df = reports.quality_verdicts(spark, data_dir).join(
        reports.read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = labeled_df.filter("not base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows) > 0


HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/", max_size=4).map("/{}".format)
RULES = st.lists(
    st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=25
)


@given(RULES, st.lists(HOSTS, max_size=6), st.lists(PATHS, max_size=6))
@settings(database=None, deadline=None)
def test_trie_returns_longest_matching_rule(rules, hosts, paths):
    trie = RuleTrie(rules)
    for host, path in product(hosts, paths):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert trie.longest_match(host, path) == max(
            matches, key=UrlRule.precedence, default=None
        )


def test_classifies_urls_with_default_verdict_and_column_name_collisions(stored):
    urls = {
        "HTTP://WWW.Example.NET/en/x?q=/de/#top": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/": ("example.net", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    pages_df = stored(
        [(url, "theirs", "theirs") for url in urls],
        "url string, host string, verdict string",
    )
    classified_df = classify_urls(pages_df, reports.URL_RULES, default=BLOCK).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_rows(classified_df, [(url, *expected) for url, expected in urls.items()])


def test_report_runs_from_cli(spark, data_dir, tmp_path):
    main(["url_verdicts", "--data", data_dir, "--output", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == reports.read_table(spark, data_dir, "pages").count()
    )


def test_rejects_invalid_rules_and_oversized_rule_lists(monkeypatch):
    for fields in [
        ("deny", "net"),
        (BLOCK, "Example.net"),
        (BLOCK, "a/b"),
        (BLOCK, "net", "en/"),
    ]:
        with pytest.raises(ValueError, match="expected"):
            UrlRule(*fields)
    monkeypatch.setattr("newsieve.llm.url_filter.MAX_RULES", 3)
    with pytest.raises(ValueError, match="too large"):
        RuleTrie(reports.URL_RULES)


def test_base_metrics_match_python_reference(documents, sample_texts):
    def compute_metrics(doc_id, text):
        words = text.encode().split()
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        metrics = (
            len(b"".join(words).decode()),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        return (
            doc_id,
            len(words),
            *metrics,
            len(repeated),
            len(words) < 10 or 5 * len(repeated) > len(words),
        )

    rows = [*sample_texts, *edge_case_rows(), *enumerate(LOW_QUALITY_TEXTS.values())]
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assessed_df = assess_quality(documents(rows)).select("doc_id", *base_columns)
    assert_rows(
        assessed_df, [compute_metrics(doc_id, text or "") for doc_id, text in rows]
    )


def test_url_parsing_matches_python_reference(stored):
    def parse_url(url):
        host, slash, path = (
            url.partition("://")[2].split("?")[0].split("#")[0].partition("/")
        )
        return url, host.encode().lower().decode(), slash + path

    urls = [
        "".join(parts)
        for parts in product(["://", "/", "?", "#", "É.Net", "\n", ""], repeat=4)
    ]
    classified_df = classify_urls(
        stored([(url,) for url in urls], "url string"), reports.URL_RULES
    )
    assert_rows(classified_df.select("url", "host", "path"), map(parse_url, urls))
