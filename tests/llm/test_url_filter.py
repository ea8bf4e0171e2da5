import random

import duckdb
import pytest
from pyspark.sql.functions import lit

from retail_marts.functions.frames import create_local_df
from retail_marts.llm import queries
from retail_marts.llm.url_filter import UrlIndex, evaluate_urls
from tests.support import assert_same_rows

RULES_SCHEMA = "verdict string, host string, path string"


def make_pages_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


@pytest.mark.parametrize(
    ("rules_per_segment", "digest_bits"), [(10**6, 64), (20, 64), (20, 3)]
)
def test_verdicts_match_brute_force_reference(
    spark, tmp_path, rules_per_segment, digest_bits
):
    # A 3-bit digest forces hash collisions on every lookup.
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ba", "c", "é", "dd"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xy/😀", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    url_parts = [generate_host_and_path() for _ in range(2000)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                best_rule and best_rule[1] + best_rule[2],
                best_rule[0] if best_rule else "allow",
            )
        )
    index = UrlIndex.build(
        create_local_df(spark, rules, RULES_SCHEMA),
        str(tmp_path),
        rules_per_segment,
        digest_bits,
    )
    assert_same_rows(
        evaluate_urls(
            make_pages_df(spark, (f"https://{h}{p}?q=/x" for h, p in url_parts)), index
        ).drop("url"),
        expected,
    )


def test_handles_edge_case_urls(spark, tmp_path):
    long_host = "a." * 100_000 + "net"
    long_path = "/es/" + "x" * 10**6
    expected = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("example.com/en/", "", "", None, "block"),
        ("http://example.com", "example.com", "", None, "block"),
        ("http://example.com?u=http://b.net/es/", "example.com", "", None, "block"),
        (
            "HTTP://M.Example.COM/en/#x",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "http://É.www.example.com/en/a\nb",
            "É.www.example.com",
            "/en/a\nb",
            "www.example.com/en/",
            "allow",
        ),
        ("http://any.org", "any.org", "", "org", "allow"),
        (f"://{long_host}{long_path}", long_host, long_path, "net/es/", "block"),
    ]
    rules = [*queries.URL_RULES, ("allow", "ORG", None), ("allow", "net", "/es/")]
    rules += [(None, "com", "/"), ("block", None, "")]
    UrlIndex.build(create_local_df(spark, rules, RULES_SCHEMA), str(tmp_path))
    index = UrlIndex.load(spark, str(tmp_path))
    conflicting_column_df = make_pages_df(
        spark, [row[0] for row in expected]
    ).withColumn("host", lit(1))
    assert_same_rows(
        evaluate_urls(conflicting_column_df, index, default="block"), expected
    )
    assert evaluate_urls(conflicting_column_df.filter("false"), index).isEmpty()


def test_remote_index_is_copied_to_executors(spark, tmp_path_factory):
    index_dir = tmp_path_factory.mktemp("remote")
    UrlIndex.build(
        create_local_df(spark, queries.URL_RULES, RULES_SCHEMA), str(index_dir)
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./rules", index_dir.as_uri()
    )
    index = UrlIndex.load(spark, "viewfs://remote/rules")
    assert evaluate_urls(make_pages_df(spark, ["http://a.net/es/1"]), index).first()[
        -2:
    ] == ("net/es/", "block")


def test_accepts_empty_rule_set_and_rejects_invalid_rules(spark, tmp_path):
    index = UrlIndex.build(
        create_local_df(spark, [], RULES_SCHEMA), str(tmp_path / "none")
    )
    assert evaluate_urls(make_pages_df(spark, ["http://a.com/"]), index).first()[
        -2:
    ] == (None, "allow")
    with pytest.raises(ValueError, match="not a valid rule"):
        UrlIndex.build(
            create_local_df(spark, [("deny", "com", "/")], RULES_SCHEMA),
            str(tmp_path / "wrong"),
        )


def test_url_verdicts_query_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{small_data}/pages.parquet'")
        expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.url_verdicts(spark, small_data), expected)
