"""Mixture-of-logits similarity: a gated mixture of component dot products.

A query vector and an item vector are each projected to several L2-normalised
components; every (query component, item component) dot product over a
temperature is one logit.  A gate turns query-only, item-only and logit-based
inputs into mixture probabilities, and the score is the probability-weighted
sum of the logits.

Projections are applied once per row (``query_codes`` / ``item_codes``), so the
user x item scoring kernel only does the cross part: component dot products,
the gate and the mixture.  The parameters are small dense matrices held by a
``MixtureParams``; ``MixtureParams.initial`` draws them from a seed the way a
fresh linear layer is initialised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GATE_COMBINATIONS = ("glu_silu", "glu_silu_ln", "none")
#: Pairs of a query and an item that are scored at once, so that their logits stay in the processor's cache.
PAIRS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class MixtureParams:
    query_proj: np.ndarray  # [D, Kq * C]
    item_proj: np.ndarray  # [D, Kx * C]
    query_gate: np.ndarray  # [D, K]
    item_gate: np.ndarray  # [D, K]
    logit_gate: np.ndarray  # [K, K]
    query_components: int
    item_components: int
    component_dim: int
    temperature: float = 0.05
    combination: str = "glu_silu"
    eps: float = 1e-6

    @property
    def num_logits(self) -> int:
        return self.query_components * self.item_components

    @classmethod
    def initial(
        cls,
        dim: int = 50,
        query_components: int = 4,
        item_components: int = 4,
        component_dim: int = 16,
        temperature: float = 0.05,
        combination: str = "glu_silu",
        seed: int = 0,
    ) -> "MixtureParams":
        """Uniform(±1/sqrt(fan_in)) weights from ``seed``."""
        if combination not in GATE_COMBINATIONS:
            raise ValueError(f"unknown gate combination {combination!r}")
        rng = np.random.default_rng(seed)
        k = query_components * item_components

        def layer(fan_in: int, fan_out: int) -> np.ndarray:
            bound = 1.0 / np.sqrt(fan_in)
            return rng.uniform(-bound, bound, size=(fan_in, fan_out))

        return cls(
            query_proj=layer(dim, query_components * component_dim),
            item_proj=layer(dim, item_components * component_dim),
            query_gate=layer(dim, k),
            item_gate=layer(dim, k),
            logit_gate=layer(k, k),
            query_components=query_components,
            item_components=item_components,
            component_dim=component_dim,
            temperature=temperature,
            combination=combination,
        )

    def _components(self, x: np.ndarray, proj: np.ndarray, n: int) -> np.ndarray:
        c = (x @ proj).reshape(x.shape[0], n, self.component_dim)
        norm = np.maximum(np.linalg.norm(c, axis=-1, keepdims=True), self.eps)
        return (c / norm).reshape(x.shape[0], n * self.component_dim)

    def query_codes(self, q: np.ndarray) -> np.ndarray:
        """[B, D] -> [B, Kq*C + K]: normalised components, then the query-only gate input."""
        return np.hstack([self._components(q, self.query_proj, self.query_components), q @ self.query_gate])

    def item_codes(self, x: np.ndarray) -> np.ndarray:
        """[X, D] -> [X, Kx*C + K]: normalised components, then the item-only gate input."""
        return np.hstack([self._components(x, self.item_proj, self.item_components), x @ self.item_gate])

    def _split(self, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        width = n * self.component_dim
        return codes[:, :width].reshape(codes.shape[0], n, self.component_dim), codes[:, width:]

    def _mix(self, logits: np.ndarray, gate_in: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """logits, gate inputs [..., K] -> (probabilities [..., K], scores [...])."""
        if self.combination == "none":
            g = gate_in
        else:
            if self.combination == "glu_silu_ln":
                mu = gate_in.mean(axis=-1, keepdims=True)
                var = gate_in.var(axis=-1, keepdims=True)
                act = (gate_in - mu) / np.sqrt(var + 1e-5)
            else:
                act = gate_in
            g = gate_in / (1.0 + np.exp(-act))
        g = g - g.max(axis=-1, keepdims=True)
        p = np.exp(g)
        p /= p.sum(axis=-1, keepdims=True)
        return p, (p * logits).sum(axis=-1)

    def _parts(self, ucodes: np.ndarray, icodes: np.ndarray, pairwise: bool):
        qc, qg = self._split(ucodes, self.query_components)
        xc, xg = self._split(icodes, self.item_components)
        if pairwise:
            products = qc.reshape(-1, self.component_dim) @ xc.reshape(-1, self.component_dim).T
            products = products.reshape(qc.shape[0], self.query_components, xc.shape[0], self.item_components).swapaxes(1, 2)
            logits = products.reshape(qc.shape[0], xc.shape[0], -1) / self.temperature
            base = qg[:, None, :] * xg[None, :, :] if self.combination != "none" else qg[:, None, :] + xg[None, :, :]
        else:
            logits = np.einsum("bic,bjc->bij", qc, xc).reshape(qc.shape[0], -1) / self.temperature
            base = qg * xg if self.combination != "none" else qg + xg
        return logits, base + logits @ self.logit_gate

    def scores(self, ucodes: np.ndarray, icodes: np.ndarray) -> np.ndarray:
        """Mixture scores of every query against every item: [B, X]."""
        out = np.empty((len(ucodes), len(icodes)))
        # Some items at a time, as every pair has an array of logits.
        size = max(1, PAIRS_AT_ONCE // max(1, len(ucodes)))
        for at in range(0, len(icodes), size):
            out[:, at : at + size] = self._mix(*self._parts(ucodes, icodes[at : at + size], pairwise=True))[1]
        return out

    def row_gates(self, ucodes: np.ndarray, icodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gate probabilities [B, K] and scores [B] of each query row with its own item row."""
        logits, gate_in = self._parts(ucodes, icodes, pairwise=False)
        return self._mix(logits, gate_in)
