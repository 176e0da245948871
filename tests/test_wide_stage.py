"""Tests that the enriched stage writes Parquet dictionaries and column statistics only where they benefit reads."""

from pathlib import Path

import pyarrow.parquet as pq

from playlens.sources.stages import read_stage


def test_feature_columns_omit_statistics_and_remain_filterable(spark, odd_run):
    footers = [
        pq.read_metadata(path) for path in Path(odd_run, "enriched").glob("*.parquet")
    ]
    row_group = max(footers, key=lambda footer: footer.num_rows).row_group(0)
    chunks = {
        chunk.path_in_schema: chunk
        for chunk in map(row_group.column, range(row_group.num_columns))
    }
    assert chunks["user_id"].is_stats_set and not chunks["game_avg_hours"].is_stats_set
    assert (
        chunks["is_popular_game"].has_dictionary_page
        and not chunks["user_avg_hours"].has_dictionary_page
    )

    enriched_df = read_stage(spark, f"{odd_run}/enriched")
    hours = enriched_df.select("game_avg_hours").toArrow()[0].to_numpy()
    assert (
        enriched_df.filter(enriched_df.game_avg_hours > float(hours.min())).count()
        == (hours > hours.min()).sum()
        > 0
    )
