"""Prefix trie over conversations, used to measure the savings from prefix caching or tree-structured training.

Each node is identified by a 128-bit fingerprint of its turns, so the trie is built by aggregation without shuffling
text. It is partitioned into shards: connected subgraphs with a bounded range of depths and conversation counts. This
bounds the shard size even under skew, such as a first turn shared by a third of all conversations or one very long
conversation. Totals are aggregated bottom-up within each shard, then across shard roots, and finally propagated from
child shards into their parent shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    first,
    floor,
    lead,
    lit,
    log,
    lpad,
    octet_length,
    sha2,
    shiftleft,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from newsieve.llm.columns import text_or_empty
from newsieve.llm.conversations.time_forward import DEFAULT_QUEUE_CAPACITY, sweep
from newsieve.scale.joins import skew_aware_join, salted_join
from newsieve.scale.ordering import add_row_numbers
from newsieve.scale.scratch import materialize, materialize_counting

_HASH_HALVES = ("high", "low")
_TOTAL_COLUMNS = ["n_leaves", "saved_tokens"]
_IDS_PER_TEXT = 2**16


def number_turns(turns: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``(conv_id, depth, digest, tokens)``, with 1-based ``depth``.

    Turns are ordered by ``turn`` (nulls first), then by role and text (nulls treated as empty). Duplicate rows count as
    separate turns, and rows with a null ``conv_id`` are dropped. ``tokens`` is the size of a turn and defaults to the
    UTF-8 byte length of its text. Text is shuffled only to break ties between different turns with the same number.
    """
    role = text_or_empty("role")
    text = text_or_empty("text")
    hashed_turns = turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long").alias("conv_id"),
        "turn",
        substring(
            unhex(sha2(concat_ws(":", octet_length(role), role, text), 256)), 1, 16
        ).alias("digest"),
        coalesce(octet_length(text) if tokens is None else tokens, lit(0))
        .cast("long")
        .alias("tokens"),
        struct(role.alias("role"), text.alias("text")).alias("words"),
    )
    digests = materialize(hashed_turns.drop("words"))
    order_by = [col("turn")]
    turn_key = xxhash64("conv_id", "turn")
    tie_flags = digests.groupBy(turn_key.alias("slot")).agg(
        (F.min(xxhash64("digest")) < F.max(xxhash64("digest"))).alias("tied")
    )
    tied_keys, (num_ties,) = materialize_counting(tie_flags.filter("tied"), col("tied"))
    if num_ties:
        flagged = skew_aware_join(
            hashed_turns.withColumn("slot", turn_key),
            tied_keys,
            "slot",
            "left",
            salt_by="digest",
        )
        digests = materialize(
            flagged.withColumn("words", when(col("tied"), col("words")))
        )
        order_by.append(col("words"))
    return add_row_numbers(digests, ["conv_id"], order_by, "depth").select(
        "conv_id", "depth", "digest", "tokens"
    )


def _fingerprint(*halves: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def _build_paths(steps: DataFrame, conv_ids: DataFrame, band_turns: int) -> DataFrame:
    """Return one row per conversation and ``node`` on its path, with the ``parent`` and whether the path ``ends`` there.

    A fingerprint is the cumulative XOR of the hashes of the numbered turns. It is computed as a two-level prefix scan:
    each depth band is scanned independently, seeded by a scan over one aggregate row per band.
    """
    turn_hash = sha2(concat(col("depth").cast("string").cast("binary"), "digest"), 256)

    def hash_half(start: int) -> Column:
        upper, lower = (
            conv(substring("hash", start + offset, 8), 16, 10).cast("long")
            for offset in (0, 8)
        )
        return coalesce(shiftleft(upper, 32).bitwiseOR(lower), lit(0))

    roots = conv_ids.select(
        "conv_id",
        lit(0).alias("depth"),
        lit(0).alias("tokens"),
        lit(None).alias("hash"),
    )
    rows = steps.select(
        "conv_id", "depth", "tokens", turn_hash.alias("hash")
    ).unionByName(roots)
    rows = rows.withColumns(
        {
            "band": floor(col("depth") / band_turns),
            "high": hash_half(1),
            "low": hash_half(17),
        }
    )
    rows = materialize(rows.drop("hash"))
    conv_window = Window.partitionBy("conv_id")

    bands = rows.groupBy("conv_id", "band").agg(
        *(bit_xor(h).alias(h) for h in _HASH_HALVES), F.max("depth").alias("last")
    )
    preceding_bands = conv_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_cols = [
        coalesce(bit_xor(h).over(preceding_bands), lit(0)).alias(f"carried_{h}")
        for h in _HASH_HALVES
    ]
    band_seeds = bands.select(
        "conv_id", "band", *carry_cols, F.max("last").over(conv_window).alias("last")
    )

    running_window = (
        Window.partitionBy("conv_id", "band")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    scanned = rows.join(band_seeds.hint("merge"), ["conv_id", "band"]).withColumns(
        {
            f"own_{h}": bit_xor(h).over(running_window).bitwiseXOR(col(f"carried_{h}"))
            for h in _HASH_HALVES
        }
    )
    node = _fingerprint(*(col(f"own_{h}") for h in _HASH_HALVES))
    parent = when(
        col("depth") > 0,
        _fingerprint(*(col(f"own_{h}").bitwiseXOR(col(h)) for h in _HASH_HALVES)),
    )
    is_terminal = col("depth") == col("last")
    node_cols = [node.alias("node"), parent.alias("parent"), is_terminal.alias("ends")]
    return materialize(scanned.select("conv_id", "band", "depth", "tokens", *node_cols))


def _shard_nodes(paths: DataFrame, branching: int) -> DataFrame:
    """Return each node with its per-node metrics, the root of its ``shard``, and whether it has a child shard."""
    hot_nodes = paths.groupBy("node").count().filter(col("count") >= branching)
    tiers = materialize(
        hot_nodes.select("node", floor(log(float(branching), "count")).alias("tier"))
    )
    shard_window = Window.partitionBy("conv_id", "band", "tier").orderBy("depth")
    sharded_paths = skew_aware_join(
        paths, tiers, "node", "left", salt_by="conv_id"
    ).withColumns(
        {
            "shard": first("node").over(shard_window),
            "shard_depth": first("depth").over(shard_window),
            "leaves_shard": lead("depth").over(shard_window).isNull() & ~col("ends"),
        }
    )
    nodes = sharded_paths.groupBy(
        "node", "depth", "parent", "shard", "shard_depth"
    ).agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        bool_and("ends").cast("long").alias("n_leaves"),
        ((count("*") - 1) * F.min("tokens")).alias("saved_tokens"),
        bool_or("leaves_shard").cast("long").alias("joints"),
    )
    nodes = materialize(nodes)
    # Any other parent belongs to a single conversation, so it has the same minimum conv_id and shard as its child.
    parents = nodes.filter("n_leaves = 0 AND (n_convs > 1 OR joints > 0)").selectExpr(
        "node AS parent",
        "conv_id AS parent_conv_id",
        "shard AS above",
        "shard_depth AS above_depth",
    )
    with_parents = salted_join(nodes, parents, ["parent"], "left", salt_by="node").drop(
        "shard_depth"
    )
    return with_parents.withColumn(
        "parent_conv_id", when(col("depth") > 0, coalesce("parent_conv_id", "conv_id"))
    )


def _sum_totals_by_node(rows: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    return rows.groupBy(col(key).alias("node")).agg(
        *(F.sum(name).alias(f"more_{name}") for name in _TOTAL_COLUMNS), *extra_aggs
    )


def _add_partial_totals(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: col(name) + coalesce(f"more_{name}", lit(0)) for name in _TOTAL_COLUMNS}
    )


def _compute_root_totals(
    complete: DataFrame, pending: DataFrame, num_pending: int, queue_entries: int
) -> DataFrame:
    """Return every shard root with the totals of its full subtree. ``num_pending`` is the row count of ``pending``.

    Nearly all shards are ``complete`` subtrees, which a Spark aggregation adds to the root of their parent shard. This
    repeats while many roots are pending and each round completes most of them. A single sweep handles the remainder.
    """
    resolved = [complete]
    while True:
        child_totals = _sum_totals_by_node(resolved[-1], "above").hint("merge")
        pending = _add_partial_totals(
            pending.join(child_totals, "node", "left")
        ).select(complete.columns)
        if num_pending <= queue_entries:
            break
        parent_roots = pending.select(
            col("above").alias("node"), lit(True).alias("bears")
        ).distinct()
        flagged, (num_parents,) = materialize_counting(
            pending.join(parent_roots, "node", "left"), col("bears")
        )
        resolved.append(flagged.filter("bears IS NULL").select(complete.columns))
        pending = flagged.filter("bears")
        num_pending = num_parents if 2 * num_parents <= num_pending else 0
    sweep_input = pending.withColumns(
        {"to_node": col("above"), "to_depth": col("above_depth")}
    )
    resolved.append(
        sweep(sweep_input.repartition(1), _TOTAL_COLUMNS, queue_entries).select(
            complete.columns
        )
    )
    return reduce(DataFrame.union, resolved)


def _compute_subtree_totals(nodes: DataFrame, queue_entries: int) -> DataFrame:
    """Aggregate totals within each shard, then across shard roots, then into the ancestors of each child shard."""
    is_root = col("node") == col("shard")
    is_pending = col("joints") > 0
    sweep_input = nodes.withColumns(
        {"to_node": when(~is_root, col("parent")), "to_depth": col("depth") - 1}
    )
    local = sweep(
        sweep_input.repartition("shard"), [*_TOTAL_COLUMNS, "joints"], queue_entries
    )
    local, (num_pending,) = materialize_counting(
        local.withColumnRenamed("senders", "n_children"), is_root & is_pending
    )
    roots = _compute_root_totals(
        local.filter(is_root & ~is_pending),
        local.filter(is_root & is_pending),
        num_pending,
        queue_entries,
    )

    child_totals = _sum_totals_by_node(
        roots, "parent", count("*").alias("more_children")
    )
    pending = (
        local.filter(is_pending)
        .join(child_totals.hint("merge"), "node", "left")
        .fillna(0, child_totals.columns[1:])
    )
    updated = _add_partial_totals(
        sweep(
            pending.repartition("shard"),
            [f"more_{name}" for name in _TOTAL_COLUMNS],
            queue_entries,
        )
    )
    updated = updated.withColumn("n_children", col("n_children") + col("more_children"))
    return local.filter(~is_pending).unionByName(updated.select(local.columns))


@dataclass(frozen=True)
class PrefixTrie:
    """Conversation trie: ``nodes`` has one row per distinct prefix; ``ends`` maps each ``conv_id`` to its last ``node``.

    Each node has its ``depth``, its ``parent``, the minimum ``conv_id`` passing through it and through its parent, and
    its conversation and child counts. ``n_leaves`` and ``saved_tokens`` are subtree totals, where saved tokens are those
    that need no reprocessing for later conversations sharing a prefix. A node's last turn is turn ``depth`` of
    conversation ``conv_id``.
    """

    nodes: DataFrame
    ends: DataFrame

    @staticmethod
    def build(
        steps: DataFrame,
        conv_ids: DataFrame | None = None,
        branching: int = 64,
        band_turns: int = 1024,
        queue_entries: int = DEFAULT_QUEUE_CAPACITY,
    ) -> PrefixTrie:
        """Build the trie from :func:`number_turns` output. Pass all distinct ``conv_ids`` if some have no turns.

        A shard has at most ``branching`` branches of ``band_turns`` nodes. Neither parameter affects the result.
        """
        paths = _build_paths(
            steps,
            steps.filter("depth = 1") if conv_ids is None else conv_ids,
            band_turns,
        )
        node_totals = _compute_subtree_totals(
            _shard_nodes(paths, branching), queue_entries
        )
        output_cols = [
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *_TOTAL_COLUMNS,
        ]
        return PrefixTrie(
            node_totals.select(output_cols),
            paths.filter("ends").select("conv_id", "node"),
        )

    def end_digests(self) -> DataFrame:
        """Return ``(node, ends_sha256)``: the SHA-256 of the sorted, comma-separated ids ending at each terminal node.

        Ids are sorted and concatenated in parallel, in bounded ranges. Hashing is sequential, so all chunks of a node
        are then streamed through a single task, which holds one batch in memory at a time.
        """

        def iter_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[dict[str, bytes | str]]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
            )
            for node, chunks in groupby(rows, key=lambda row: row[0]):
                hasher = hashlib.sha256(next(chunks)[1])
                for _, ids in chunks:
                    hasher.update(b"," + ids)
                yield {"node": node, "ends_sha256": hasher.hexdigest()}

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            digests = iter_digests(batches)
            while rows := list(islice(digests, 10_000)):
                yield pa.RecordBatch.from_pylist(rows)

        ids_csv = concat_ws(
            ",", sort_array(collect_list("conv_id")).cast("array<string>")
        ).cast("binary")
        id_range = call_function("div", col("conv_id"), lit(_IDS_PER_TEXT)).alias(
            "range"
        )
        id_chunks = self.ends.groupBy("node", id_range).agg(ids_csv.alias("ids"))
        sorted_chunks = id_chunks.repartition("node").sortWithinPartitions(
            "node", "range"
        )
        return sorted_chunks.mapInArrow(
            hash_partition, "node binary, ends_sha256 string"
        )

    def summary(self) -> DataFrame:
        """Return the nodes without their fingerprints, each with the digest of the conversation ids that end there."""
        with_digests = self.nodes.join(
            self.end_digests().hint("merge"), "node", "left"
        ).drop("node", "parent")
        return with_digests.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def build_prefix_trie(turns: DataFrame, tokens: Column | None = None) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows, with an empty root at depth 0.

    See :func:`number_turns` for the handling of nulls, ties and duplicate rows. Texts are compared without truncation,
    and an empty text is a regular turn. Empty input produces no nodes, not even a root. Other columns are ignored.
    """
    return PrefixTrie.build(number_turns(turns, tokens))
