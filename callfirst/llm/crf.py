"""Exact inference in a linear-chain conditional random field (Lafferty et al., 2001), in numpy.

Sequences are concatenated into one chain. The first token of each sequence ignores the previous tag,
so the sequences stay independent. Messages are matrix prefix products, computed with a parallel scan
whose number of vectorized passes is logarithmic in the chain length.
"""

from typing import NamedTuple

import numpy as np


class ChainMessages(NamedTuple):
    """A chain's potentials, with axes (previous tag, tag, token), and scaled messages, with axes (tag, token)."""

    potentials: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each tag at each token."""
        joint = self.forward * self.backward
        return joint / joint.sum(0)

    def pair_marginals(self) -> np.ndarray:
        """Return the marginal probability of each (previous tag, tag) pair at every token after the first."""
        joint = (
            self.forward[:, None, :-1]
            * self.potentials[..., 1:]
            * self.backward[None, :, 1:]
        )
        return joint / joint.sum((0, 1))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, sequence_starts: np.ndarray
) -> ChainMessages:
    """Run forward-backward on ``emissions`` scores (tag, token), with sequences beginning at ``sequence_starts``.

    ``transitions`` has one row of scores per previous tag, plus a final row of start-of-sequence scores.
    """
    exp_emissions = np.exp(emissions - emissions.max(0))
    exp_transitions = np.exp(transitions - transitions.max())
    potentials = exp_transitions[:-1, :, None] * exp_emissions
    potentials[:, :, sequence_starts] = (
        exp_transitions[-1, :, None] * exp_emissions[:, sequence_starts]
    )
    backward = np.ones_like(exp_emissions)
    backward[:, :-1] = _normalized_prefix_products(
        potentials[..., :0:-1].swapaxes(0, 1)
    )[:, ::-1]
    return ChainMessages(potentials, _normalized_prefix_products(potentials), backward)


def _normalized_prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the column sums of the matrix prefix product at each token, normalized to sum to 1."""
    n_tokens = matrices.shape[-1]
    products = np.empty(matrices.shape[1:])
    products[:, :1] = matrices[..., :1].sum(0)
    if n_tokens > 1:
        even = matrices[..., 0::2]
        odd = matrices[..., 1::2]
        pair_products = np.einsum(
            "ijn,jkn->ikn", even[..., : n_tokens // 2], odd, order="C"
        )
        pair_products /= pair_products.sum((0, 1))
        products[:, 1::2] = _normalized_prefix_products(pair_products)
        products[:, 2::2] = np.einsum("in,ijn->jn", products[:, 1:-1:2], even[..., 1:])
    return products / products.sum(0)
