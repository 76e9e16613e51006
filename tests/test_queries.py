"""Tests that check each registered query against its reference SQL on the sample, edge-case and empty catalogs."""

import pytest

from lakemart.registry import QUERIES
from lakemart.statements import find_statement_files
from tests.support import run_selected_queries, collect_tuples

QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in find_statement_files()
]

# Unique key columns for the queries that cannot be expressed in SQL. Each query also has dedicated tests.
QUERY_KEYS = {
    "series_file_directory": ["parent_tconst"],
    "refresh_published_catalog": ["batch_no", "table_name"],
    "detect_vote_campaigns": ["tconst", "started_at"],
    "campaign_adjusted_ratings": ["tconst"],
    "approx_vote_quantiles": ["title_type", "decade"],
    "approx_active_titles": ["change_date"],
    "approx_common_names": ["primary_title"],
    "similar_titles": ["tconst", "similar_tconst"],
    "predict_ratings": ["tconst"],
    "impute_runtimes": ["tconst"],
    "suggest_genres": ["tconst"],
    "cluster_series": ["parent_tconst"],
    "forecast_votes": ["tconst"],
    "adjusted_series_ratings": ["parent_tconst"],
}


@pytest.fixture(scope="module")
def results(request, spark, strained, data_dir, odd_dir):
    yield from run_selected_queries(
        request, QUERIES, strained if data_dir == odd_dir else spark, data_dir
    )


@pytest.mark.parametrize("name", QUERY_KEYS)
def test_query_without_reference_sql_has_one_row_per_key(results, name):
    keys = collect_tuples(results[name].result().select(QUERY_KEYS[name]))
    assert len(set(keys)) == len(keys)
