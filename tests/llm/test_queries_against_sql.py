import duckdb
import pytest

from tests.support import assert_rows_equal
from wardbook.llm import queries, queries_sql

QUERIES_WITH_SQL = [
    "exact_copies",
    "near_copies",
    "without_repeated_passages",
    "embedding_clusters",
    "infilling_examples",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    result_df = getattr(queries, name)(spark, str(data_dir))
    expected = connection.sql(getattr(queries_sql, name.upper()))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
