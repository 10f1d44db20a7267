"""A small causal self-attention model over classes of subword ids, trained and run in numpy.

Frequent ids are classes of their own; rarer ones share a class with others
spelled alike, and keep their share of it. The model reads classes in blocks.
Each block attends to itself and to the block before it, so windows overlap
by half: every class is scored once and sees at least one whole block of
earlier ones, unless its text begins there. It predicts the next class in two
steps, first a group of classes and then the class within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WIDTH = 32
HIDDEN = 64
GROUPS = 64
MEMBERS = 64
CLASSES = GROUPS * MEMBERS
# Stands in windows where a text has no class.
FILLER = CLASSES
# Classes scored together; a window holds this many more before them.
BLOCK = 16
# Windows in one training step at least, windows read at once in scoring, and those whose next classes are scored at once.
STEP_WINDOWS = 96
_READ_WINDOWS = 32
_SCORED_WINDOWS = 2048
# Exponents are kept within this size, where 32-bit sums neither overflow nor vanish.
_SAFE_EXPONENT = np.float32(40)
_GAP = np.maximum(np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK), 0)
_EARLIER = np.tri(BLOCK, 2 * BLOCK, BLOCK, np.float32)

Weights = dict[str, np.ndarray]


def id_classes(counts: np.ndarray, spelling_rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every id, and the log of its smoothed share of the class.

    Each group holds frequent ids that are neighbours in order of spelling,
    and one class for all rarer ids between them.
    """
    own = np.argsort(-counts, kind="stable")[: GROUPS * (MEMBERS - 1)]
    own = own[np.argsort(spelling_rank[own])]
    place = np.searchsorted(spelling_rank[own], spelling_rank)
    classes = np.minimum(place // (MEMBERS - 1), GROUPS - 1) * MEMBERS + MEMBERS - 1
    classes[own] = np.arange(len(own)) // (MEMBERS - 1) * MEMBERS + np.arange(len(own)) % (MEMBERS - 1)
    weight = counts + 0.05
    return classes, np.log(weight / np.bincount(classes, weight, CLASSES)[classes]).astype(np.float32)


def windows(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Cut sequences of classes into windows of two blocks, and the classes that follow those of the second.

    Windows never reach into another text.
    """
    lengths = np.array([len(text) - 1 for text in texts], np.int64)
    blocks = -(-lengths // BLOCK) + 1
    classes = np.concatenate([np.zeros(0, np.int64), *texts])
    text = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(text)) + (BLOCK * (np.cumsum(blocks) - blocks + 1) - np.cumsum(lengths) + lengths)[text]
    given, following = np.full((2, blocks.sum() * BLOCK), FILLER, np.int16)
    given[place], following[place] = classes[np.arange(len(text)) + text], classes[np.arange(len(text)) + text + 1]
    given, following = given.reshape(-1, BLOCK), following.reshape(-1, BLOCK)
    second = np.flatnonzero(following[:, 0] != FILLER)
    return np.hstack([given[second - 1], given[second]]), following[second]


def initial_weights(seed: int = 3) -> Weights:
    """Random weights, the same for every run."""
    draw = np.random.default_rng(seed)
    shapes = {"embed": (CLASSES + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
              "up": (WIDTH, HIDDEN), "down": (HIDDEN, WIDTH), "group": (WIDTH, GROUPS), "member": (GROUPS, WIDTH, MEMBERS)}
    w = {name: (draw.standard_normal(shape) * (0.3 if name == "embed" else shape[-2] ** -0.5 * 0.5)).astype(np.float32)
         for name, shape in shapes.items()}
    biases = {"gap": 2 * BLOCK, "up_bias": HIDDEN, "group_bias": GROUPS, "member_bias": (GROUPS, MEMBERS)}
    return w | {name: np.zeros(shape, np.float32) for name, shape in biases.items()}


def read_windows(w: Weights, tokens: np.ndarray) -> tuple[np.ndarray, tuple]:
    """What the model knows at each place of the second blocks, and what training needs again."""
    x = w["embed"][tokens]
    own = x[:, BLOCK:]
    q, k, v = own @ w["query"], x @ w["key"], x @ w["value"]
    shares = q @ k.transpose(0, 2, 1)
    shares += w["gap"][_GAP]
    np.clip(shares, -_SAFE_EXPONENT, _SAFE_EXPONENT, out=shares)
    np.exp(shares, out=shares)
    shares *= _EARLIER
    shares *= (tokens != FILLER)[:, None]
    shares /= (shares @ np.ones(2 * BLOCK, shares.dtype) + np.float32(1e-30))[..., None]
    y = own + shares @ v
    hidden = y @ w["up"]
    hidden += w["up_bias"]
    np.maximum(hidden, 0, out=hidden)
    return y + hidden @ w["down"], (x, q, k, v, shares, y, hidden)


def windows_gradient(w: Weights, tokens: np.ndarray, saved: tuple, dz: np.ndarray) -> Weights:
    """Gradients of the weights that ``read_windows`` uses from that of its result."""
    x, q, k, v, shares, y, hidden = saved
    flat = lambda a: a.reshape(-1, a.shape[-1])
    dh = (dz @ w["down"].T) * (hidden > 0)
    g = {"down": flat(hidden).T @ flat(dz), "up": flat(y).T @ flat(dh), "up_bias": flat(dh).sum(axis=0)}
    dy = dz + dh @ w["up"].T
    dshares = dy @ v.transpose(0, 2, 1)
    dv = shares.transpose(0, 2, 1) @ dy
    dscores = shares * (dshares - (dshares * shares).sum(axis=-1, keepdims=True))
    g["gap"] = np.bincount(_GAP.ravel(), dscores.sum(axis=0).ravel(), 2 * BLOCK).astype(dscores.dtype)
    dq, dk = dscores @ k, dscores.transpose(0, 2, 1) @ q
    dx = dk @ w["key"].T + dv @ w["value"].T
    dx[:, BLOCK:] += dy + dq @ w["query"].T
    g["query"], g["key"], g["value"] = flat(x[:, BLOCK:]).T @ flat(dq), flat(x).T @ flat(dk), flat(x).T @ flat(dv)
    order = np.argsort(tokens.ravel(), kind="stable")
    used, first = np.unique(tokens.ravel()[order], return_index=True)
    g["embed"] = np.zeros_like(w["embed"])
    g["embed"][used] = np.add.reduceat(flat(dx)[order], first)
    return g


def class_scores(w: Weights, z: np.ndarray, classes: np.ndarray, gradients: Weights | None = None) -> np.ndarray:
    """Natural log probability of a class after each row of ``z``.

    With ``gradients``, those of the summed negative scores are added there,
    that of ``z`` under its name.
    """
    order = np.argsort(classes, kind="stable")
    z = z[order]
    group, member = np.divmod(classes[order].astype(np.int64), MEMBERS)
    edges = np.searchsorted(group, np.arange(GROUPS + 1))
    sorted_scores, dz = np.zeros(len(z), z.dtype), np.zeros_like(z)
    choices = [("group", slice(None), slice(None), group)]
    choices += [("member", g, slice(a, b), member[a:b]) for g, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    for name, part, rows, at in choices:
        out = w[name][part]
        chances = z[rows] @ out
        chances += w[name + "_bias"][part]
        np.clip(chances, -_SAFE_EXPONENT, _SAFE_EXPONENT, out=chances)
        chosen = np.arange(len(at)), at
        picked = chances[chosen]
        np.exp(chances, out=chances)
        total = chances @ np.ones(chances.shape[1], z.dtype)
        sorted_scores[rows] += picked - np.log(total)
        if gradients is not None:
            chances /= total[:, None]
            chances[chosen] -= 1
            gradients[name][part] += z[rows].T @ chances
            gradients[name + "_bias"][part] += chances.sum(axis=0)
            dz[rows] += chances @ out.T
    if gradients is not None:
        gradients["z"][order] += dz
    scores = np.empty_like(sorted_scores)
    scores[order] = sorted_scores
    return scores


def loss_gradient(w: Weights, tokens: np.ndarray, following: np.ndarray) -> Weights:
    """Gradients of the mean negative score of the classes that follow."""
    z, saved = read_windows(w, tokens)
    filled = following != FILLER
    gradients = {name: np.zeros_like(w[name]) for name in ("group", "group_bias", "member", "member_bias")}
    gradients["z"] = np.zeros_like(z[filled])
    class_scores(w, z[filled], following[filled], gradients)
    dz = np.zeros_like(z)
    dz[filled] = gradients.pop("z")
    gradients |= windows_gradient(w, tokens, saved, dz)
    return {name: gradient / filled.sum().astype(z.dtype) for name, gradient in gradients.items()}


def fit(
    w: Weights, tokens: np.ndarray, following: np.ndarray, rates: np.ndarray, seed: int, step: int = STEP_WINDOWS
) -> Weights:
    """Improve a copy of ``w`` with Adam, one step of ``step`` windows per learning rate."""
    w = {name: value.copy() for name, value in w.items()}
    mean = {name: np.zeros_like(value) for name, value in w.items()}
    square = {name: np.zeros_like(value) for name, value in w.items()}
    draw = np.random.default_rng(seed)
    order = np.empty(0, np.int64)
    for rate in rates.astype(np.float32) if len(tokens) else ():
        while len(order) < step:
            order = np.concatenate([order, draw.permutation(len(tokens))])
        chosen, order = order[:step], order[step:]
        for name, gradient in loss_gradient(w, tokens[chosen], following[chosen]).items():
            mean[name] += np.float32(0.1) * (gradient - mean[name])
            square[name] += np.float32(0.02) * (gradient * gradient - square[name])
            w[name] -= rate * mean[name] / (np.sqrt(square[name]) + np.float32(1e-6))
    return w


@dataclass
class AttentionModel:
    """Weights, the class of every id, and its log share of the class."""

    weights: Weights
    classes: np.ndarray
    shares: np.ndarray

    def log_probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Natural log probability of each id but the first of every text, given those before it, in one row."""
        tokens, following = windows([self.classes[text] for text in texts])
        scores = [np.zeros(0, np.float32)]
        for first in range(0, len(tokens), _SCORED_WINDOWS):
            part = tokens[first : first + _SCORED_WINDOWS]
            known = [read_windows(self.weights, part[n : n + _READ_WINDOWS])[0] for n in range(0, len(part), _READ_WINDOWS)]
            after = following[first : first + _SCORED_WINDOWS]
            filled = after != FILLER
            scores.append(class_scores(self.weights, np.concatenate(known)[filled], after[filled]))
        return np.concatenate(scores) + np.concatenate([np.zeros(0, np.float32), *[self.shares[text[1:]] for text in texts]])
