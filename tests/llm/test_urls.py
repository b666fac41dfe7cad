import random

from stationlake.llm import definitions, queries
from stationlake.llm.urls import RULE_SCHEMA, apply_url_rules
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import sorted_tuples

# All URLs here are synthetic.
CASES = [
    (
        "https://WWW.Example.ORG/es/x?y#z",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?to=a://b.com/de/", "example.org", "", None, "allow"),
    (
        "http://É.com/de/" + "x" * 100_000,
        "É.com",
        "/de/" + "x" * 100_000,
        "com/de/",
        "block",
    ),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("://com/de/", "com", "/de/", "com/de/", "block"),
    ("://com/de/", "com", "/de/", "com/de/", "block"),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_edge_cases_with_conflicting_columns(spark):
    pages = [(url, "mine", 7) for url, *_ in CASES]
    pages = spark.createDataFrame(pages, "url string, prefix string, verdict int")
    verdicts_df = apply_url_rules(
        pages, spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    )
    actual = verdicts_df.filter("prefix = 'mine'").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert sorted_tuples(actual.collect()) == sorted_tuples(CASES)


def test_many_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_url_parts():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/.é", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts()) for _ in range(200)
    ]
    url_parts = [generate_url_parts() for _ in range(1500)]

    def apply_longest_match(host, path):
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return host, path, *max(matching_rules, default=(None, "block"))[-2:]

    pages = spark.createDataFrame(
        [(f"x://{host}{path}",) for host, path in url_parts], ["url"]
    )
    rules_df = spark.createDataFrame(
        [*rules, (None, "a", "/"), ("block", None, "/")], RULE_SCHEMA
    )
    actual = apply_url_rules(pages, rules_df, default="block").drop("url").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        apply_longest_match(*parts) for parts in url_parts
    )


def test_query_matches_sql_definition(spark, small_tables):
    expected = run_sql(definitions.URL_VERDICTS, small_tables)
    assert_same_rows(queries.url_verdicts(spark, small_tables), expected)


def test_empty_pages_and_rules(spark):
    pages = spark.createDataFrame([], "url string")
    rules = spark.createDataFrame([], RULE_SCHEMA)
    assert apply_url_rules(pages, rules).collect() == []
