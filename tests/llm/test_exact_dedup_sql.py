"""Exact duplicates of the given documents against their SQL statement."""

import os

import duckdb

from metrolens.llm.exact_dedup import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups


def test_groups_match_sql(spark, sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf0001, 'documents.parquet')}'")
    assert sorted(map(tuple, exact_duplicate_groups(spark, sf0001).collect())) == sorted(
        con.execute(EXACT_DUPLICATE_GROUPS_SQL).fetchall())
