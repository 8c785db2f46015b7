"""Jobs against independent SQL statements run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from rillet.plans import access
from tests.helpers import assert_same_rows

CASES = [
    ("access_line_parse", access.PARSED_ACCESS_LINES_SQL),
    ("large_transfers", access.LARGE_TRANSFERS_SQL),
    ("domain_traffic_totals", access.DOMAIN_TOTALS_SQL),
    ("running_traffic_total", access.RUNNING_DOMAIN_TOTALS_SQL),
    ("route_access_by_domain", access.ROUTE_TAGS_SQL),
    ("tumble_all_traffic", access.TUMBLING_TRAFFIC_SQL),
    ("tumble_domain_traffic", access.TUMBLING_DOMAIN_TRAFFIC_SQL),
    ("window_distinct_domains", access.WINDOW_DISTINCT_DOMAINS_SQL),
    ("count_window_global", access.COUNT_WINDOW_GLOBAL_SQL),
]


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    d = os.path.join(data_root, "sf0.01")
    con.execute(f"CREATE VIEW access_lines AS SELECT * FROM read_parquet('{d}/access_lines.parquet')")
    return con, d


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_cross_check_sql(spark, duck, name, sql):
    con, d = duck
    expected = con.execute(sql).fetchall()
    got = getattr(access, name)(spark, d).collect()
    assert_same_rows(got, expected)
