"""Tests that all snapshot tables are built from a single enrichment pass over the ratings."""

from matinee.plans import facts
from tests.support import write_tables


def test_snapshot_enriches_ratings_once_and_counts_users_across_full_id_range(
    spark, tmp_path, monkeypatch
):
    user_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    enriched_counts = []
    original_enrich = facts.enrich
    monkeypatch.setattr(
        facts,
        "enrich",
        lambda df, movies_df: enriched_counts.append(df.count())
        or original_enrich(df, movies_df),
    )
    ratings = [(key, user_ids[key % 7], key % 3, 3.0, None) for key in range(70)]
    summary_df = facts.snapshot_tables(spark, write_tables(tmp_path, ratings=ratings))
    table_stats = {row.table_name: row for row in summary_df.collect()}
    assert sorted(enriched_counts) == [10, 70] and (
        table_stats["facts"].n_rows,
        table_stats["facts"].n_users,
    ) == (70, 7)
