"""Tests comparing stateful streaming running prices with a sequential reference implementation."""

from datetime import timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from curbrate.operators.features import extract_reading_features
from curbrate.rules import LinearRule
from curbrate.session import session_settings
from curbrate.streaming.price_blocks import BoundedWalk
from curbrate.streaming.running_prices import (
    publish_price_feed,
    publish_running_prices,
    stream_running_prices,
)
from curbrate.streaming.runtime import append_to_table
from tests.builders import march, make_reading, collect_sorted_rows


def reference_running_prices(
    batches: list[list[dict]], rule: LinearRule
) -> list[tuple]:
    state_by_lot, prices = {}, []
    for batch in batches:
        for row in sorted(batch, key=lambda row: (row["received_at"], row["obs_id"])):
            sort_key = (row["received_at"], row["obs_id"])
            last_sort_key, price = state_by_lot.get(
                row["system_code_number"], (None, rule.start_price)
            )
            if last_sort_key is None or sort_key > last_sort_key:
                if row["occupancy"] is None:
                    price = rule.floor_price
                else:
                    price += rule.step_size * (
                        row["occupancy"] / 100 - rule.target_ratio
                    )
                price = max(rule.floor_price, min(price, rule.ceiling_price))
                state_by_lot[row["system_code_number"]] = (sort_key, price)
                prices.append((row["obs_id"], price))
    return sorted(prices)


@pytest.mark.parametrize(
    "rule, block",
    [
        (
            LinearRule(step_size=20, start_price=60, target_ratio=0.5),
            timedelta(minutes=1),
        ),
        (LinearRule(step_size=0.01), timedelta(days=1)),
    ],
)
def test_prices_match_reference_when_batches_overlap_within_blocks(site, rule, block):
    rng = Random(1)
    # IDs this large would lose precision if cast to double.
    obs_ids = iter(rng.sample(range(2**62, 2**62 + 9000), 9000))

    def make_random_reading(offset_seconds: int, lot: str) -> dict:
        ts = march(1) + timedelta(seconds=offset_seconds + rng.randrange(-70, 70, 10))
        occupancy = None if rng.random() < 0.002 else rng.randrange(101)
        return make_reading(lot, ts, occupancy, obs_id=next(obs_ids))

    def start_job(raw_df, folder):
        prices_df = stream_running_prices(extract_reading_features(raw_df), rule, block)
        return append_to_table(prices_df, folder, "prices")

    lots = ["hub"] * 1200 + [f"lot {i % 40}" for i in range(200)]
    batches = [
        [make_random_reading(offset, lot) for lot in lots]
        for offset in (0, 40, 40, 150)
    ]
    batches[1] += batches[0][:300] + batches[1][:1] * 300
    batches.append(
        batches[0][1200:] + [make_random_reading(150, "hub") for _ in range(1500)]
    )
    run = site.runner(start_job, "obs_id", "price")
    actual = [run(*batch) for batch in batches][-1]
    expected = reference_running_prices(batches, rule)
    assert [obs_id for obs_id, _ in actual] == [obs_id for obs_id, _ in expected]
    assert dict(actual) == pytest.approx(dict(expected), rel=1e-12)

    state_df = site.spark.read.format("statestore").load(
        f"{site.folder}/checkpoints/prices"
    )
    assert collect_sorted_rows(state_df, "key.lot_id") == [
        (lot,) for lot in sorted(set(lots))
    ]


def test_compose_reduces_hot_key_to_one_small_row_per_block():
    obs_ids = np.arange(300_000)
    steps = {
        "block": obs_ids // 100_000,
        "lane": 0 * obs_ids,
        "lot_id": ["hub"] * len(obs_ids),
    }
    steps |= {
        "second": obs_ids // 2000,
        "obs_id": obs_ids,
        "step": np.ones(len(obs_ids)),
    }
    block_summaries = BoundedWalk(start=10, floor=5, ceiling=50).compose(
        pa.table(steps)
    )
    assert len(block_summaries) == 3 and block_summaries.nbytes < 4000


@pytest.mark.parametrize("publish", [publish_running_prices, publish_price_feed])
def test_prices_match_reference_when_lots_share_state_rows(site, publish):
    rng = Random(2)
    rule = LinearRule(step_size=20, start_price=60, target_ratio=0.5)
    obs_ids = iter(rng.sample(range(2**62, 2**62 + 9000), 9000))

    def make_random_reading(offset_seconds: int, lot: str) -> dict:
        ts = march(1, "12:00") + timedelta(
            seconds=offset_seconds + rng.randrange(-70, 70, 10)
        )
        occupancy = None if rng.random() < 0.002 else rng.randrange(101)
        return make_reading(lot, ts, occupancy, obs_id=next(obs_ids))

    lots = ["hub"] * 900 + ["", "a", "a\0"] * 5 + [f"lot {i % 300}" for i in range(900)]
    batches = [
        [make_random_reading(0, lot) for lot in lots[:1100]],
        [make_random_reading(40, lot) for lot in lots],
    ]
    batches += [
        batches[0],
        batches[1][:300] + [make_random_reading(150, lot) for lot in lots],
    ]
    run = site.runner(
        lambda raw_df, folder: publish(raw_df, folder, rule), "obs_id", "price"
    )
    run(*batches[0])
    with session_settings(site.spark, {"spark.sql.shuffle.partitions": "3"}):
        actual = [run(*batch) for batch in batches[1:]][-1]
    expected = reference_running_prices(batches, rule)
    assert [obs_id for obs_id, _ in actual] == [obs_id for obs_id, _ in expected]
    assert dict(actual) == pytest.approx(dict(expected), rel=1e-12)
    assert max(site.state_rows) == 16


def test_resumes_from_checkpoint_with_per_lot_state(site):
    def start_per_lot_job(raw_df, folder):
        return append_to_table(
            stream_running_prices(extract_reading_features(raw_df)), folder, "prices"
        )

    assert site.runner(start_per_lot_job, "price")(make_reading("A", march(1))) == [
        (11,)
    ]
    assert site.runner(publish_running_prices, "price")(
        make_reading("A", march(2))
    ) == [(11,), (12,)]
