"""Dictionary-based reference implementation of the conversation prefix trie."""

from collections import defaultdict
from hashlib import sha256


def group_conversations(rows):
    """Group ``(conv_id, turn, role, text)`` rows into ordered (role, text) turns per conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def expected_trie_rows(conversations):
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, child_stats = conv_ids_by_node[node], children[node]
        leaf_count = sum(count for count, _ in child_stats) or 1
        saved_bytes = sum(size for _, size in child_stats) + (len(conv_ids) - 1) * len(
            node[-1][1].encode() if node else ""
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = conv_ids_by_node[node[:-1]][0] if node else None
        yield conv_ids[0], len(node), parent_id, len(conv_ids), len(
            child_stats
        ), leaf_count, saved_bytes, sha256(terminal_ids.encode()).hexdigest()
        children[node[:-1]].append((leaf_count, saved_bytes))
