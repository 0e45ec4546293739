"""Min-cost flow for moving bytes from old shards to new ones. The problem size depends only on the shard counts."""

from __future__ import annotations

import numpy as np

# A block counts as small up to this fraction of the average shard size.
_SMALL_BLOCK_FRACTION = 1 / 128


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Compute the bytes to move from each old shard to each new one, using successive shortest paths.

    Args:
        supplies: Size of each old shard in bytes, all of which must be assigned.
        capacities: Capacity of each new shard in bytes.
        costs: Integer cost per byte, with a row per old shard and a column per new shard.
    """
    unassigned = np.array(supplies, np.int64)
    free_bytes = np.array(capacities, np.int64)
    if unassigned.sum() > free_bytes.sum():
        raise ValueError(f"{unassigned.sum()} bytes do not fit into {free_bytes.sum()}")
    flow = np.zeros(costs.shape, np.int64)
    while unassigned.any():
        old_shards, new_shards = _shortest_augmenting_path(
            flow, costs, unassigned > 0, free_bytes > 0
        )
        amount = min(
            free_bytes[new_shards[0]],
            unassigned[old_shards[-1]],
            *flow[old_shards[:-1], new_shards[1:]],
        )
        flow[old_shards, new_shards] += amount
        flow[old_shards[:-1], new_shards[1:]] -= amount
        free_bytes[new_shards[0]] -= amount
        unassigned[old_shards[-1]] -= amount
    return flow


def assign_blocks(
    sizes: np.ndarray, old_shards: np.ndarray, flow: np.ndarray
) -> np.ndarray:
    """Round a flow to whole blocks and return each block's new shard, given its size and old shard.

    Large blocks are assigned first and stay in place if their shard's quota allows it. Small blocks then fill
    the remaining quotas in input order, so moved blocks are contiguous and few files are affected.
    """
    quotas, free_bytes = flow.copy(), flow.sum(axis=0)
    targets = np.zeros(len(sizes), int)
    max_small_bytes = _SMALL_BLOCK_FRACTION * free_bytes.mean()

    def assign_block(block: int, is_eligible: np.ndarray) -> None:
        source = old_shards[block]
        can_stay = source < len(free_bytes) and is_eligible[source]
        targets[block] = (
            source
            if can_stay
            else is_eligible.argmax() if is_eligible.any() else free_bytes.argmax()
        )
        quotas[source, targets[block]] -= sizes[block]
        free_bytes[targets[block]] -= sizes[block]

    deferred_blocks = []
    for block in np.argsort(
        -np.where(sizes > max_small_bytes, sizes, 0), kind="stable"
    ):
        fits_quota = np.minimum(quotas[old_shards[block]], free_bytes) >= sizes[block]
        if fits_quota.any():
            assign_block(block, fits_quota)
        elif sizes[block] > max_small_bytes:
            assign_block(block, free_bytes >= free_bytes.max() - max_small_bytes)
        else:
            deferred_blocks.append(block)
    for block in sorted(deferred_blocks, key=lambda i: -sizes[i]):
        assign_block(block, 2 * free_bytes >= sizes[block])
    return _rebalance_shards(sizes, targets, free_bytes, max_small_bytes / 2)


def _rebalance_shards(
    sizes: np.ndarray, targets: np.ndarray, free_bytes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Move or swap blocks between the fullest and emptiest shards while their imbalance exceeds ``tolerance``."""
    while (imbalance := np.ptp(free_bytes)) > tolerance:
        fullest = free_bytes.argmin()
        emptiest = free_bytes.argmax()
        outgoing = np.flatnonzero(targets == fullest)
        incoming = np.flatnonzero(targets == emptiest)
        incoming = incoming[sizes[incoming].argsort(kind="stable")]
        swap_sizes = np.append(0, sizes[incoming])
        swap_indices = np.searchsorted(
            (swap_sizes[1:] + swap_sizes[:-1]) / 2, sizes[outgoing] - imbalance / 2
        )
        net_bytes = sizes[outgoing] - swap_sizes[swap_indices]
        if not (np.abs(2 * net_bytes - imbalance) < imbalance).any():
            break
        best = np.abs(2 * net_bytes - imbalance).argmin()
        targets[outgoing[best]] = emptiest
        if swap_indices[best]:
            targets[incoming[swap_indices[best] - 1]] = fullest
        free_bytes[[fullest, emptiest]] += net_bytes[best], -net_bytes[best]
    return targets


def _shortest_augmenting_path(
    flow: np.ndarray, costs: np.ndarray, is_source: np.ndarray, is_sink: np.ndarray
) -> tuple[list[int], list[int]]:
    """Run Bellman-Ford on the residual network. Return forward edges ``(old_shards[i], new_shards[i])``, sink first."""
    dist_old = np.where(is_source, 0.0, np.inf)
    pred_of_old = np.full(len(is_source), -1)
    dist_new = np.full(len(is_sink), np.inf)
    pred_of_new = np.full(len(is_sink), -1)
    while ((forward := dist_old[:, None] + costs).min(axis=0) < dist_new).any():
        pred_of_new = np.where(
            forward.min(axis=0) < dist_new, forward.argmin(axis=0), pred_of_new
        )
        dist_new = forward.min(axis=0)
        backward = np.where(flow > 0, dist_new - costs, np.inf)
        pred_of_old = np.where(
            backward.min(axis=1) < dist_old, backward.argmin(axis=1), pred_of_old
        )
        dist_old = np.minimum(dist_old, backward.min(axis=1))
    new_shards = [int(np.where(is_sink, dist_new, np.inf).argmin())]
    old_shards = [pred_of_new[new_shards[0]]]
    while pred_of_old[old_shards[-1]] >= 0:
        new_shards.append(pred_of_old[old_shards[-1]])
        old_shards.append(pred_of_new[new_shards[-1]])
    return old_shards, new_shards
