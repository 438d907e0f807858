"""The SCD Type 2 catalog history must be the same regardless of how responses are batched."""

import random

from playledger import TableStore, read_table
from playledger.plans.catalog_history import (
    HISTORY_TABLE,
    merge_into_history,
    read_history_with_game_ids,
)
from playledger.queries.plain_sql import render_statement
from tests.compare import assert_matches_sql, connect_duckdb
from tests.samples import (
    SMALL_DATASET,
    make_details_response,
    make_dataframe,
    write_tables,
)


def test_merging_late_and_duplicate_responses_matches_single_batch_history(
    spark, tmp_path
):
    rng = random.Random(1)
    # Skew the responses toward one app so that its versions span multiple time ranges.
    responses = [
        make_details_response(
            response_id,
            rng.choice([100] * 30 + list(range(190, 210))),
            seconds=rng.randrange(300),
            name=rng.choice(["Alpha", " Alpha"] * 6 + ["alpha"]),
            cents=rng.choice([None, 0] * 8 + [999]),
        )
        for response_id in range(600)
    ]
    input_dir = write_tables(
        tmp_path / "given", {**SMALL_DATASET, "app_details": responses}
    )
    store = TableStore(spark, tmp_path / "store")
    for batch in (responses[300:], responses[3:350], responses[:3], responses[:9]):
        merge_into_history(store, make_dataframe(spark, "app_details", batch))
    history_df = read_history_with_game_ids(
        TableStore(spark, store.root), read_table(spark, input_dir, "games")
    )
    assert_matches_sql(
        history_df, connect_duckdb(input_dir), render_statement("catalog_history")
    )

    # Merging the latest response writes only two rows: the closed version and the new current one.
    merge_into_history(
        store,
        make_dataframe(
            spark, "app_details", [make_details_response(600, 100, 999, name="Omega")]
        ),
    )
    assert store.read(HISTORY_TABLE, store.folders(HISTORY_TABLE)[-2:]).count() == 2
    assert (
        store.read(HISTORY_TABLE).where("appid = 100 AND valid_to IS NULL").count() == 1
    )
