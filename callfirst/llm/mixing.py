"""Sample a corpus to match target weights per domain, language and source.

The token budget is allocated top-down over the domain/language/source tree, in proportion to the weights.
If a node has too few tokens, the shortfall is redistributed to its siblings first, and only then to its
parent's siblings. Each leaf samples its documents epoch by epoch, with a separate seeded shuffle per
epoch, until it reaches its token quota.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from callfirst.llm.batches import Batches, map_batches, split_text_batches
from callfirst.llm.documents import select_matching_rows, select_texts
from callfirst.llm.tokens import encoder_for, resolve_vocabulary_path
from callfirst.plans.frames import create_local_dataframe
from callfirst.plans.running import with_running_totals
from callfirst.plans.scratch import stage

MAX_LEAVES = 200_000
"""Quotas are computed on the driver and broadcast, so larger trees are rejected. Group their sources first."""

_HIERARCHY_COLUMNS = ("domain", "lang", "source")
_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        **dict.fromkeys(_HIERARCHY_COLUMNS, pa.string()),
        "n_tokens": pa.int64(),
    }
)

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of a data mixture.

    ``domains`` maps each source to its domain; unmapped sources use ``default_domain``. ``weights``
    sets each node's weight relative to its siblings, keyed by paths such as ``web``, ``web/en`` and
    ``web/en/blogs``. Use ``*`` in place of every ancestor, as in ``*/en`` or ``*/*/blogs``, to match any parent.
    Weights default to 1, and a weight of 0 excludes the node. A null language or source is written as ``null``.

    ``tokens`` is the token budget and defaults to the corpus size. Each document is sampled at most
    ``max_epochs`` times, so the mixture falls short of the budget if the whole tree is exhausted.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            self.max_epochs < 1
            or (self.tokens or 0) < 0
            or not all(0 <= w < math.inf for w in self.weights.values())
        ):
            raise ValueError(
                "A recipe needs at least one epoch, and finite weights and a budget of 0 or more."
            )

    def weight_of(self, node: Path) -> Fraction:
        """Return a node's weight relative to its siblings."""
        names = ["null" if name is None else name for name in node]
        wildcard_path = "*/" * (len(names) - 1) + names[-1]
        return Fraction(
            str(self.weights.get("/".join(names), self.weights.get(wildcard_path, 1)))
        )


def select_mixture(
    docs: DataFrame, config: MixtureConfig, vocabulary: str | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, given ``doc_id``, ``text``, ``lang`` and ``source``.

    Output columns are ``doc_id``, ``text_hash``, ``domain``, ``lang``, ``source``, ``n_tokens`` (including
    the end-of-document token), zero-based ``epoch``, and ``tokens_taken``. ``tokens_taken`` is less than
    ``n_tokens`` only for the last document sampled from a leaf, so it sums exactly to the budget.

    A null or empty text counts as one token, and a text that exceeds its leaf's quota is partially used.
    A null language or source forms its own node. Duplicate rows and rows with a null id are treated as
    regular documents. Empty input returns an empty result. Other columns, including ``domain``, are ignored.
    """
    domain_map = create_map(
        *(lit(name) for pair in config.domains.items() for name in pair)
    ).cast("map<string,string>")
    lang, source = (col(name).cast("string").alias(name) for name in ("lang", "source"))
    domain = coalesce(
        try_element_at(domain_map, source), lit(config.default_domain)
    ).alias("domain")
    count_tokens = partial(_count_tokens, resolve_vocabulary_path(vocabulary))
    token_counts = stage(
        map_batches(
            select_texts(docs, domain, lang, source), count_tokens, _TOKEN_COUNT_SCHEMA
        ),
        "token-counts",
    )

    leaves = (
        token_counts.groupBy(*_HIERARCHY_COLUMNS)
        .agg(F.sum("n_tokens"))
        .limit(MAX_LEAVES + 1)
        .collect()
    )
    if len(leaves) > MAX_LEAVES:
        raise ValueError(
            f"There are more than {MAX_LEAVES} combinations of domain, language and source."
        )
    leaf_tokens = {tuple(leaf): tokens for *leaf, tokens in leaves}
    quotas = create_local_dataframe(
        docs.sparkSession,
        [
            (leaf, i, *divmod(quota, leaf_tokens[leaf]))
            for i, (leaf, quota) in enumerate(
                compute_token_quotas(leaf_tokens, config).items()
            )
        ],
        "path struct<domain: string, lang: string, source: string>, leaf int, whole_epochs int, rest long",
    )
    docs_with_quotas = (
        token_counts.withColumn("path", struct(*_HIERARCHY_COLUMNS))
        .join(broadcast(quotas), "path")
        .drop("path")
    )

    # Full epochs include every document, so only each leaf's final partial epoch needs sorting.
    full_epochs = docs_with_quotas.filter("whole_epochs > 0").selectExpr(
        *token_counts.columns,
        "explode(sequence(0, whole_epochs - 1)) AS epoch",
        "n_tokens AS tokens_taken",
    )
    sample_key = xxhash64(lit(config.seed), "whole_epochs", "doc_id", "text_hash")
    # Break ties by input partition id so duplicate rows can be spread across different sort ranges.
    candidates = docs_with_quotas.filter("rest > 0").withColumns(
        {"draw": sample_key, "origin": spark_partition_id()}
    )
    sort_columns = ["draw", "doc_id", "text_hash", "origin"]
    partial_epoch = with_running_totals(
        stage(candidates, "last-epoch"), ["leaf"], sort_columns, ["n_tokens"]
    ).selectExpr(
        *token_counts.columns,
        "whole_epochs AS epoch",
        "least(n_tokens, rest - n_tokens_through + n_tokens) AS tokens_taken",
    )
    return full_epochs.union(partial_epoch.filter("tokens_taken > 0"))


def mix_documents(
    docs: DataFrame, config: MixtureConfig, vocabulary: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``select_mixture`` samples it. A leaf's last text is not truncated."""
    return select_matching_rows(
        docs, select_mixture(docs, config, vocabulary), also_by=["lang", "source"]
    )


def compute_token_quotas(
    leaf_tokens: Mapping[Path, int], config: MixtureConfig
) -> dict[Path, int]:
    """Compute each leaf's token quota from the tokens it has available per epoch."""
    children: dict[Path, list[Path]] = defaultdict(list)
    capacity: dict[Path, int] = {}
    for leaf in sorted(leaf_tokens, key=repr):
        nodes = [leaf[: depth + 1] for depth in range(len(leaf))]
        usable_tokens = (
            leaf_tokens[leaf] * config.max_epochs
            if all(map(config.weight_of, nodes))
            else 0
        )
        for node in nodes:
            if node not in capacity:
                children[node[:-1]].append(node)
            capacity[node] = capacity.get(node, 0) + usable_tokens

    budgets = {
        (): sum(leaf_tokens.values()) if config.tokens is None else config.tokens
    }
    for parent, nodes in children.items():
        shares = allocate_budget(
            budgets[parent],
            [config.weight_of(n) for n in nodes],
            [capacity[n] for n in nodes],
        )
        budgets.update(zip(nodes, shares, strict=True))
    return {leaf: budgets[leaf] for leaf in leaf_tokens}


def allocate_budget(
    budget: int, weights: Sequence[Fraction], capacities: Sequence[int]
) -> list[int]:
    """Split ``budget`` by weight, capping each share at its capacity and redistributing the excess.

    Shares are rounded with the largest remainder method, with ties going to the lowest index.
    """
    exact_shares = [Fraction(0)] * len(weights)
    remaining = Fraction(budget)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: capacities[i] / weights[i],
    ):
        exact_shares[i] = min(
            Fraction(capacities[i]), remaining * weights[i] / remaining_weight
        )
        remaining = remaining - exact_shares[i]
        remaining_weight = remaining_weight - weights[i]
    shares = [math.floor(share) for share in exact_shares]
    for i in sorted(range(len(shares)), key=lambda i: shares[i] - exact_shares[i])[
        : int(budget - remaining) - sum(shares)
    ]:
        shares[i] += 1
    return shares


def _count_tokens(vocabulary: str, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        _, offsets = encoder_for(vocabulary).encode(batch["text"])
        yield pa.record_batch(
            [*batch.drop_columns("text").columns, np.diff(offsets) + 1],
            _TOKEN_COUNT_SCHEMA,
        )
