"""K-way merge of sorted runs using a loser tree, with one comparison per level (Knuth, 5.4.1)."""

from collections.abc import Iterator, Sequence


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Yield the entries of all `runs` in order, advancing a run only after yielding its head.

    Each internal node stores the run that lost the comparison there. When the winning run advances,
    only the comparisons on its path to the root are repeated.
    """
    num_runs = len(runs)
    if not num_runs:
        return
    heads = [next(run, None) for run in runs]

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    # Node `n` has children `2n` and `2n + 1`, and run `r` is leaf `num_runs + r`.
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
