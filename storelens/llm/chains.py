"""Forward and backward recursions of linear chains over many sequences of any length at once.

Both the hidden Markov model and the conditional random field sum over all tag sequences of a
text. A text is cut into blocks; each block's tokens are multiplied into one small matrix, all
blocks side by side, and the blocks of a text are then chained. The result is that of the plain
recursion, with as many array steps as a block has tokens plus a text has blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BLOCK = 64
# Steps between rescalings; token weights up to 1e18 either way stay in range.
_RESCALE = 8
# The same where two such products meet.
_RESCALE_BOTH = 4


@dataclass
class ChainSums:
    """log_total: log of the summed weight per sequence. With posteriors: `tags` (tokens x states)
    marginals and `moves` (sequences x states x states summed to states x states) expected steps;
    `first`: expected state before the first token, summed over sequences."""

    log_total: np.ndarray
    tags: np.ndarray | None = None
    moves: np.ndarray | None = None
    first: np.ndarray | None = None


def sum_chains(
    weights: np.ndarray,
    lengths: np.ndarray,
    start: np.ndarray,
    step: np.ndarray,
    posteriors: bool = False,
    share: Callable[[np.ndarray], np.ndarray] = np.ones_like,
) -> ChainSums:
    """Sum over state paths z0 z1 .. zn of start[z0] * prod step[z(t-1), z(t)] * weights[t, z(t)].

    `weights` holds the tokens of all sequences in a row, `lengths` the tokens per sequence.
    An empty sequence sums to sum(start). `share` maps the log totals to the weight with which each
    sequence counts in the summed `moves` and `first`.
    """
    states, count = len(start), len(lengths)
    lengths = np.asarray(lengths, np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    blocks_of = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(count), blocks_of)
    first_block = np.concatenate([[0], np.cumsum(blocks_of)])
    nth = np.arange(len(owner)) - first_block[owner]
    begin = offsets[owner] + nth * BLOCK
    size = np.minimum(BLOCK, offsets[owner + 1] - begin)

    # Longest blocks first, so that those still running are always the leading ones.
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    running = [int(np.searchsorted(-size, -t, side="left")) for t in range(BLOCK + 1)]

    # One row per state, so that each array step runs along many blocks at once.
    by_state = np.ascontiguousarray(weights.T)
    emitted, product, scale = [], np.empty((states, states, len(order))), np.zeros(len(order))
    product[:] = np.eye(states)[:, :, None]
    for t in range(int(size.max(initial=0))):
        m = running[t]
        weight = np.take(by_state, begin[:m] + t, axis=1)
        if posteriors:
            emitted.append(weight)
        np.multiply(np.matmul(step.T, product[:, :, :m]), weight, out=product[:, :, :m])
        if t % _RESCALE == _RESCALE - 1 or t == BLOCK - 1:
            top = product[:, :, :m].max(axis=(0, 1))
            product[:, :, :m] /= top
            scale[:m] += np.log(top)
    product = np.ascontiguousarray(product.transpose(2, 0, 1))

    longest = np.argsort(-blocks_of, kind="stable")
    chained = [int(np.searchsorted(-blocks_of[longest], -j, side="left")) for j in range(int(blocks_of.max(initial=0)))]
    ahead = np.tile(start, (count, 1)).astype(float)
    log_total = np.zeros(count)
    entering = np.empty((len(order), states)) if posteriors else None
    for j, m in enumerate(chained):
        docs = longest[:m]
        at = place[first_block[docs] + j]
        if posteriors:
            entering[at] = ahead[docs]
        out = np.einsum("di,dij->dj", ahead[docs], product[at])
        norm = out.sum(axis=1)
        ahead[docs] = out / norm[:, None]
        log_total[docs] += np.log(norm) + scale[at]
    log_total += np.log(ahead.sum(axis=1))
    if not posteriors:
        return ChainSums(log_total)

    counted = share(log_total)
    behind = np.ones((count, states))
    leaving = np.empty((len(order), states))
    for j in range(len(chained) - 1, -1, -1):
        docs = longest[: chained[j]]
        at = place[first_block[docs] + j]
        leaving[at] = behind[docs]
        back = np.einsum("dij,dj->di", product[at], behind[docs])
        behind[docs] = back / back.max(axis=1)[:, None]
    first = start * behind
    first = (first * (counted / first.sum(axis=1))[:, None]).sum(axis=0)

    # Inside the blocks: forwards from what enters, then backwards from what leaves.
    forward, shrunk = [np.ascontiguousarray(entering.T)], []
    for t, weight in enumerate(emitted):
        now = np.matmul(step.T, forward[t][:, : running[t]])
        now *= weight
        shrunk.append(now.sum(axis=0) if t % _RESCALE_BOTH == 0 else None)
        if shrunk[t] is not None:
            now /= shrunk[t]
        forward.append(now)
    by_block = counted[owner[order]]
    leaving = np.ascontiguousarray(leaving.T)
    tags, moves = np.empty_like(by_state), np.zeros((states, states))
    for t in range(len(emitted) - 1, -1, -1):
        m = running[t]
        seen = leaving[:, :m]
        both = forward.pop()
        both *= seen
        norm = both.sum(axis=0)
        both /= norm
        tags[:, begin[:m] + t] = both
        if shrunk[t] is not None:
            norm *= shrunk[t]
        pulled = emitted.pop()
        pulled *= seen
        back = np.matmul(step, pulled)
        pulled *= by_block[:m] / norm
        moves += step * (forward[t][:, :m] @ pulled.T)
        if t % _RESCALE_BOTH == 0:
            back /= back.max(axis=0)
        leaving[:, :m] = back
    return ChainSums(log_total, tags.T, moves, first)
