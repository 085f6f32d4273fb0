"""Test the reports on the sample corpus against reference implementations."""

import html
import re

import duckdb
import pytest

from tallyboard.llm import queries
from tallyboard.llm.__main__ import REPORTS, main
from tallyboard.specs import spec_files, load_spec_sql
from tests.support.compare import assert_same_rows, collect_sorted_tuples

REPORTS_WITH_SPECS = [
    report.__name__ for report in REPORTS if report.__name__ in spec_files()
]


@pytest.mark.parametrize("name", REPORTS_WITH_SPECS)
def test_report_matches_sql_spec(spark, medium, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages", "conversations"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{medium}/{table}.parquet'")
    expected = connection.sql(load_spec_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, medium), expected)


def test_cli_writes_report(spark, small, tmp_path):
    output_path = str(tmp_path / "counts")
    main(["token_counts", "--source", small, "--output", output_path])
    assert collect_sorted_tuples(
        spark.read.parquet(output_path)
    ) == collect_sorted_tuples(queries.token_counts(spark, small))


def test_main_text_of_sample_pages_matches_article_element(spark, medium):
    expected = []
    for page_id, url, page_html in collect_sorted_tuples(
        queries.read_table(spark, medium, "pages")
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, medium)) == expected
