"""Divergence criterion and settings for pruning suffix tree contexts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUM_COLUMNS = ("tokens", "words", "singles", "in_parent", "log_ratios")


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree settings. A context must precede ``min_count`` tokens and gain ``min_divergence`` nats per token.

    Contexts that precede ``min_share`` of all tokens are sent to every task and the rest are sharded. This split does
    not affect scores.
    """

    max_depth: int = 4
    min_share: float = 1e-5
    min_count: int = 10
    min_divergence: float = 0.02
    discount: float = 0.8
    pseudocount: float = 0.1
    tokens_per_shard: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.discount < 1
            or self.min_count < 2
            or min(self.min_share, self.pseudocount) <= 0
        ):
            raise ValueError(
                "need 0 < discount < 1, min_count >= 2, and a positive min_share and pseudocount"
            )

    def discounts(self, depths: np.ndarray) -> np.ndarray:
        """Return the absolute discount for each context depth. It is negative at the root (additive smoothing)."""
        return np.where(depths > 0, self.discount, -self.pseudocount)


def compute_context_sums(
    contexts: np.ndarray,
    counts: np.ndarray,
    parent_counts: np.ndarray,
    parent_discounts: np.ndarray,
    settings: TreeSettings,
) -> dict[str, np.ndarray]:
    """Aggregate ``SUM_COLUMNS`` per context from each word's counts after that context and after its parent."""
    leave_one_out_ratios = np.where(
        counts > 1,
        (counts - 1 - settings.discount)
        / (parent_counts - 1 - parent_discounts[contexts]),
        1.0,
    )
    column_weights = (
        counts,
        None,
        counts == 1,
        parent_counts,
        counts * np.log(leave_one_out_ratios),
    )
    return {
        name: np.bincount(contexts, weights, len(parent_discounts))
        for name, weights in zip(SUM_COLUMNS, column_weights)
    }


def compute_backoffs_and_keep_mask(
    sums: dict[str, np.ndarray],
    parent_totals: np.ndarray,
    parent_discounts: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's backoff weight and whether its divergence from its parent meets the threshold."""
    n_tokens = sums["tokens"]
    n_types = sums["words"]
    n_singletons = sums["singles"]
    parent_unseen_mass = (
        parent_totals - sums["in_parent"] + parent_discounts * n_types
    ) / parent_totals
    backoffs = settings.discount * n_types / n_tokens / parent_unseen_mass
    # Under leave-one-out, a singleton becomes unseen and is scored through the backoff.
    gain = (
        sums["log_ratios"]
        + (n_tokens - n_singletons) * np.log((parent_totals - 1) / (n_tokens - 1))
        + n_singletons * np.log(backoffs)
    )
    return backoffs, gain / n_tokens >= settings.min_divergence
