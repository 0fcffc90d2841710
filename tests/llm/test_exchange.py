"""Tests for the block exchange with single-hop and multi-hop shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from fluebook.llm.exchange import FAN_OUT_CONFIG_KEY, Exchange, shuffle_records
from tests.comparing import get_physical_plan


@pytest.mark.parametrize(("n_shards", "n_shuffles"), [(4, 1), (5, 1), (16, 1), (17, 3)])
def test_each_shard_receives_all_its_records_in_one_call(
    spark, configure, n_shards, n_shuffles
):
    configure({FAN_OUT_CONFIG_KEY: "4"})

    def assign_shards(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "shard": batch["id"].to_numpy() % n_shards,
                    "text": batch["id"].cast("string"),
                }
            )

    def reduce_shard(batches):
        yield [
            [
                sorted(
                    int(text) for batch in batches for text in batch["text"].to_pylist()
                )
            ]
        ]

    shards_df = shuffle_records(
        spark.range(0, 500, 1, 3),
        assign_shards,
        n_shards,
        reduce_shard,
        "numbers array<long>",
    )
    assert get_physical_plan(shards_df).count("Exchange") == n_shuffles
    assert sorted(row.numbers for row in shards_df.collect()) == [
        list(range(n, 500, n_shards)) for n in range(n_shards)
    ]


@pytest.mark.parametrize("n_shards", [2049, 8000, 65_536])
def test_large_shard_counts_use_one_shuffle_and_few_shards_per_task(spark, n_shards):
    exchange = Exchange.to(spark, n_shards)
    shards_per_task = np.bincount(exchange.addresses(np.arange(n_shards), hop=0))
    assert (
        exchange.ends_in_place
        and 100 < len(shards_per_task) <= 2048
        and shards_per_task.max() <= 32
    )
