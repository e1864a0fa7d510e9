"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from threadmood.functions.lexicon import CLAUSE_MARKS, CONTRACTIONS, WEB_LINK

LINK = re.compile(WEB_LINK)
ADDRESS = re.compile(r"https?://\w.*\.\w|^www.\w+.\w", re.DOTALL)


def unwrap(body: str) -> tuple[str, int]:
    text = re.sub("[\t\n]", " ", body.lower())
    n_links = -1
    n_replaced = 1
    while n_replaced:
        text, n_replaced = LINK.subn(r"\1\2", text, count=1)
        n_links += 1
    return text, n_links


def _tokenize_piece(piece: str) -> list[str]:
    alnum_indices = [
        i for i, char in enumerate(piece) if char.isascii() and char.isalnum()
    ]
    if not alnum_indices:
        return [
            char for char in piece if char.isalnum() or char in (*CLAUSE_MARKS, "_")
        ]
    start = alnum_indices[0]
    end = alnum_indices[-1] + 1
    return [
        *_tokenize_piece(piece[:start]),
        piece[start:end],
        *_tokenize_piece(piece[end:]),
    ]


def tokens(body: str) -> list[str]:
    raw_tokens = (
        token
        for piece in unwrap(body)[0].split(" ")
        for token in _tokenize_piece(piece)
    )
    return [
        CONTRACTIONS.get(token, token)
        for token in raw_tokens
        if not ADDRESS.search(token)
    ]


def ngrams(body: str | None, orders: Sequence[int]) -> list[str]:
    words = tokens(body or "")
    windows = (words[i : i + n] for n in orders for i in range(len(words) - n + 1))
    return [
        "_".join(window) for window in windows if not set(window) & set(CLAUSE_MARKS)
    ]


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def newton_fit(features: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize the standardized, L2-penalized log loss. Return the weights, then the intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.append(penalty * features.var(axis=0, ddof=1), 0.0)
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge * weights
        hessian = design.T * (probs * (1 - probs)) @ design / len(labels) + np.diag(
            ridge
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights
