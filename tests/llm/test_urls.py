import random

import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, values
from tillhouse.llm.digest_array import DigestArray, serialize
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.urls import ALLOW, BLOCK, Rule, index_rules, classify_urls

# All URLs are synthetic test data.
CASES = {
    "https://WWW.Example.ORG/es/x?y#z": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/ES/x": ("example.org", "/ES/x", "org/", ALLOW),
    "http://example.org/en/1": ("example.org", "/en/1", "example.org/en/1", BLOCK),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://example.org": ("example.org", "", None, ALLOW),
    "http://example.org?/es/": ("example.org", "", None, ALLOW),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
    "://com/de/\nx": ("com", "/de/\nx", "com/de/", BLOCK),
    "a?b://É.com/fr/://org/": ("É.com", "/fr/://org/", "com/fr/", ALLOW),
    f"http://{'a.' * 100_000}com/de/": (
        f"{'a.' * 100_000}com",
        "/de/",
        "com/de/",
        BLOCK,
    ),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def pages(spark, urls):
    return make_df(spark, "page_id bigint, url string", enumerate(urls))


def test_classifies_known_urls_with_duplicates_and_conflicting_columns(spark):
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, [*CASES] * 2), "host", "verdict"),
        index_rules(spark, URL_RULES),
    )
    assert [
        row[1:]
        for row in values(classified_df, "page_id", "host", "path", "rule", "verdict")
    ] == [*CASES.values()] * 2


def test_large_rule_index_matches_brute_force(spark):
    rng = random.Random(1)

    def random_host_and_path():
        labels = rng.choices("abc", k=rng.randint(2, 5))
        path = rng.choices("xé/", k=rng.randint(0, 5))
        return ".".join(labels), "/" + "".join(path)

    rules = {random_host_and_path(): rng.choice([ALLOW, BLOCK]) for _ in range(400)} | {
        ("a.b", ""): BLOCK
    }
    url_parts = [random_host_and_path() for _ in range(1_000)]
    expected = []
    for n, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                n,
                longest_match and "".join(longest_match),
                rules.get(longest_match, BLOCK),
            )
        )
    index = index_rules(
        spark, [Rule(verdict, *rule) for rule, verdict in rules.items()]
    )
    classified_df = classify_urls(
        pages(spark, [f"x://{host}{path}" for host, path in url_parts]), index, BLOCK
    )
    assert values(classified_df, "page_id", "rule", "verdict") == expected


def test_digest_collisions_are_resolved_by_full_key(tmp_path):
    path = tmp_path / "keys.arrow"
    path.write_bytes(
        serialize(pa.table({"key": ["bb", "a", "cc", "aa", "ddd"]}), digest=len)
    )
    table = DigestArray(str(path), digest=len)
    row_indices = table.find(["aa", "zz", "cc", "ddd", "eee", "", "ffff"])
    keys = [table.rows["key"][i].as_py() if i >= 0 else None for i in row_indices]
    assert keys == ["aa", None, "cc", "ddd", None, None, None]


def test_conflicting_empty_and_invalid_rules(spark):
    conflicting_index = index_rules(
        spark, [Rule(BLOCK, "Example.org"), Rule(ALLOW, "example.org")]
    )
    assert values(
        classify_urls(pages(spark, ["x://example.org"]), conflicting_index), "verdict"
    ) == [BLOCK]
    assert values(
        classify_urls(pages(spark, ["x://example.org"]), index_rules(spark, [])),
        "verdict",
    ) == [ALLOW]
    assert classify_urls(pages(spark, []), conflicting_index).collect() == []
    with pytest.raises(ValueError, match="needs a verdict"):
        index_rules(spark, [Rule(BLOCK, "example.org", "es")])
    with pytest.raises(ValueError, match="more than 2"):
        index_rules(spark, URL_RULES, max_rules=2)
