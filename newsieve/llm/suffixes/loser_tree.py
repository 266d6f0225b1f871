"""K-way merge of sorted string runs using an LCP-aware loser tree (Bingmann, Eberle and Sanders 2017).

Each string carries the length of its longest common prefix (LCP) with its predecessor. Strings compared on the path to
the root all store their LCP with the last emitted string, so the longer LCP wins without a string comparison. Bytes are
compared only when the LCPs are equal, and then only after the common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

Run = Iterator[tuple[int, bytes]]

_EXHAUSTED = (-1, b"")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP of two equal-length strings, assuming their first ``known`` bytes match."""
    return len(a) - (
        (int.from_bytes(a[known:]) ^ int.from_bytes(b[known:])).bit_length() + 7 >> 3
    )


def merge_runs(runs: Sequence[Run], width: int) -> Run:
    """Merge sorted runs of ``(lcp, string)``. All strings must be ``width`` bytes, and each run's first LCP is 0."""
    n_leaves = len(runs)
    # Node n has children 2n and 2n + 1, and stores the losing run's index and its LCP with the winner.
    losers = [-1] * n_leaves
    lcps = [0] * n_leaves
    heads = [b""] * n_leaves
    pending_runs = iter(range(n_leaves))
    winner = next(pending_runs, None)
    while winner is not None:
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        node = n_leaves + winner
        while node := node >> 1:
            node_lcp = lcps[node]
            if (node_run := losers[node]) < 0:
                losers[node], lcps[node], winner = winner, lcp, next(pending_runs)
                break
            if node_lcp > lcp:
                losers[node], lcps[node], winner, lcp = winner, lcp, node_run, node_lcp
            elif node_lcp == lcp and 0 <= lcp < width:
                winner_head = heads[winner]
                node_head = heads[node_run]
                if winner_head[node_lcp] == node_head[node_lcp]:
                    lcps[node] = node_lcp = common_prefix(
                        winner_head, node_head, node_lcp + 1
                    )
                if node_lcp < width and node_head[node_lcp] < winner_head[node_lcp]:
                    losers[node], winner = winner, node_run
        else:
            if lcp < 0:
                return
            yield lcp, heads[winner]
