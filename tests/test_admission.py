from random import Random

import pytest

from kilnbook.operators.admission import find_rejected_batches
from tests.support.by_hand import group_by_key
from tests.support.frames import get_physical_plan


def reference_rejected_claims(claims):
    accepted_keys, rejected_batches = set(), []
    for batch, keys in sorted(group_by_key(claims).items()):
        if accepted_keys.isdisjoint(keys):
            accepted_keys.update(keys)
        else:
            rejected_batches.append(batch)
    return rejected_batches


@pytest.fixture
def losers(frame):
    def get_rejected_batch_ids(claims, **options):
        rejected_df = find_rejected_batches(
            frame(claims, "call long, user string"), "call", "user", **options
        )
        return sorted(row.call for row in rejected_df.collect())

    return get_rejected_batch_ids


def test_rejected_batch_does_not_block_later_batches(losers):
    assert losers([(1, "a"), (2, "a"), (2, "b"), (3, "b")]) == [2]


def test_accepts_all_batches_without_key_conflicts(losers):
    assert losers([(1, "a"), (1, "b"), (2, "A"), (3, "")]) == []


def test_resolves_long_conflict_chain_without_one_iteration_per_batch(losers):
    chain = [
        (batch, str(batch + offset)) for batch in range(3_000) for offset in (0, 1)
    ]
    assert losers(chain) == list(range(1, 3_000, 2))


def test_resolves_independent_conflict_chains_in_parallel_groups(frame):
    chains = [
        (100 * step + chain, f"{chain}:{step + offset}")
        for chain in range(100)
        for step in range(20)
        for offset in (0, 1)
    ]
    rejected_df = find_rejected_batches(
        frame(chains, "call long, user string"), "call", "user", chain_step=50
    )
    assert "hashpartitioning(group" in get_physical_plan(
        rejected_df
    ) and "SinglePartition" not in get_physical_plan(rejected_df)
    assert sorted(
        row.call for row in rejected_df.collect()
    ) == reference_rejected_claims(chains)


@pytest.mark.usefixtures("small_keys_are_hot")
def test_matches_reference_when_claims_exceed_per_task_limit(losers):
    rng = Random(1)
    claims = {
        (batch, f"k{rng.randrange(150)}") for batch in range(120) for _ in range(3)
    }
    claims |= {(batch, "hot") for batch in range(0, 120, 2)}
    claims |= {
        (200 + batch, f"chain{batch + offset}")
        for batch in range(60)
        for offset in (0, 1)
    }
    claims |= {(204, f"big{i}") for i in range(90)}
    assert losers(sorted(claims), chain_step=50) == reference_rejected_claims(claims)
