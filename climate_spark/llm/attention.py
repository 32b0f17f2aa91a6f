"""A small causal self-attention model in numpy.

One head looks back from every token over at most 31 earlier ones. What it
finds corrects the chances that the token before gives to each class of next
tokens; within a class, tokens keep the shares that follow the token before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Tokens that a window scores, after as many that only give context.
STRIDE = 16
WIDTH = 16
CLASSES = 48
#: Windows of a learning step, and steps that a stretch of text is used for at least.
BATCH = 256
#: Windows that are in memory at once.
AT_ONCE = 64
LEAST_STEPS = 125


class AttentionModel(NamedTuple):
    query: np.ndarray  # a row per token
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray  # added by how far back a token stands
    output: np.ndarray
    follows: np.ndarray  # log chance of each class after each token
    within: np.ndarray  # log chance of a token after another, given its class
    classes: np.ndarray  # class of each token
    starts: np.ndarray  # classes of tokens that begin a word


#: How far back each key of a window stands from each query, a row for each key.
LAG = np.arange(STRIDE, 2 * STRIDE) - np.arange(2 * STRIDE)[:, None]


def _pad(tokens: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and their texts' numbers as overlapping windows, with room for whole ones at both ends."""
    after = -len(tokens) % STRIDE
    pad = lambda x, fill: np.concatenate([np.full(STRIDE, fill, x.dtype), x, np.full(after, fill, x.dtype)])
    return tuple(np.lib.stride_tricks.sliding_window_view(x, 2 * STRIDE)[::STRIDE] for x in (pad(tokens, 0), pad(text, -1)))


def _attend(m: AttentionModel, keys: np.ndarray, owner: np.ndarray):
    """What the queries find, and the weight of each class for the next token,
    a row for each query, with the rows' sums.

    A query sees itself and what stands before it in its own text. Attention has
    a row for each key, and isn't divided by its sums, which come beside it:
    dividing what is found takes fewer steps."""
    queries = keys[:, STRIDE:]
    q, k, v = m.query.take(queries, 0), m.key.take(keys, 0), m.value.take(keys, 0)
    a = k @ q.transpose(0, 2, 1).copy()
    a += np.where(LAG >= 0, m.distance[np.maximum(LAG, 0)], -1e9).astype(np.float32)
    np.exp(np.minimum(a, 30, out=a), out=a)
    several = np.flatnonzero(owner[:, 0] != owner[:, -1])  # windows of more than one text
    if len(several):
        a[several] *= owner[several, :, None] == owner[several, None, STRIDE:]
    sums = (np.ones((1, 2 * STRIDE), np.float32) @ a).transpose(0, 2, 1) + np.float32(1e-9)
    found = a.transpose(0, 2, 1) @ v
    found /= sums
    weights = found.reshape(-1, WIDTH) @ m.output
    weights += m.follows.take(queries.ravel(), 0)
    np.exp(weights, out=weights)
    return q, k, v, a, sums, found, weights, weights @ np.ones(weights.shape[1], np.float32)


def score_tokens(m: AttentionModel, tokens: np.ndarray, following: np.ndarray, text: np.ndarray, batch: int = AT_ONCE):
    """Log chance of each following token, and of a word's beginning in its place."""
    score, start = np.empty(len(tokens), np.float32), np.empty(len(tokens), np.float32)
    padded, owner = _pad(tokens, text)
    for first in range(0, -(-len(tokens) // STRIDE), batch):
        some = slice(first * STRIDE, min((first + batch) * STRIDE, len(tokens)))
        after = following[some]
        *_, weights, total = _attend(m, padded[first : first + batch], owner[first : first + batch])
        weights, total = weights[: len(after)], np.log(total[: len(after)])
        score[some] = np.log(weights[np.arange(len(after)), m.classes.take(after)]) - total + m.within.take(tokens[some] * len(m.within) + after)
        start[some] = np.log(weights @ m.starts) - total
    return score, start


def _classes(pairs: np.ndarray, begins: np.ndarray, seed: int = 0) -> np.ndarray:
    """Group tokens by what they stand beside; those that begin a word apart from the rest."""
    share = np.sqrt(pairs + 0.01) / np.sqrt((pairs + 0.01).sum(1, keepdims=True)), np.sqrt(pairs.T + 0.01) / np.sqrt((pairs.T + 0.01).sum(1, keepdims=True))
    u, s, _ = np.linalg.svd(np.concatenate(share, axis=1), full_matrices=False)
    places, out, rng = u[:, :12] * s[:12], np.zeros(len(pairs), np.int64), np.random.default_rng(seed)
    for side, first in ((begins, 0), (~begins, CLASSES // 2)):
        own = places[side]
        centres = own[rng.choice(len(own), CLASSES // 2, replace=len(own) < CLASSES // 2)]
        for _ in range(25):
            near = ((own[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.stack([own[near == c].mean(0) if (near == c).any() else centres[c] for c in range(len(centres))])
        out[side] = near + first
    return out


def start_attention(pairs: np.ndarray, begins: np.ndarray, seed: int = 0) -> AttentionModel:
    """A model that knows which token follows which, and whose attention part
    hasn't learnt yet. ``pairs`` counts how often each token follows each other
    one, over the whole corpus; ``begins`` marks tokens that begin a word."""
    size, rng = len(pairs), np.random.default_rng(seed)
    single = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * size)
    kinds = np.maximum((pairs > 0).sum(1, keepdims=True), 1)
    chance = (pairs + kinds * single) / (pairs.sum(1, keepdims=True) + kinds)
    classes = _classes(pairs, begins, seed)
    member = np.eye(CLASSES)[classes]
    by_class = np.maximum(chance @ member, 1e-12)
    table = lambda n, scale: rng.normal(0, scale, (n, WIDTH)).astype(np.float32)
    starts = (member[begins].sum(0) > 0).astype(np.float32)
    return AttentionModel(
        table(size, 0.3), table(size, 0.3), table(size, 0.3), np.zeros(2 * STRIDE, np.float32), np.zeros((WIDTH, CLASSES), np.float32),
        np.log(by_class).astype(np.float32), (np.log(chance) - np.log(by_class)[:, classes]).astype(np.float32), classes, starts,
    )


def pack_learned(m: AttentionModel, squares: list[np.ndarray] | None = None) -> np.ndarray:
    """What the attention part learns, in one row, with the squared gradients so far."""
    learned = m[:5]
    return np.concatenate([x.ravel() for x in (*learned, *(squares or [np.full_like(p, 1e-8) for p in learned]))])


def unpack_learned(m: AttentionModel, packed: np.ndarray) -> tuple[AttentionModel, list[np.ndarray]]:
    """The model with the learnt part replaced, and the squared gradients."""
    shapes = [p.shape for p in m[:5]] * 2
    parts = np.split(packed.astype(np.float32), np.cumsum([np.prod(s, dtype=int) for s in shapes])[:-1])
    parts = [x.reshape(s) for x, s in zip(parts, shapes)]
    return AttentionModel(*parts[:5], *m[5:]), parts[5:]


def _add_rows(total: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add numbers to ``total`` in pairs, as complex ones, which takes half the
    steps. ``places`` numbers the pairs."""
    np.add.at(total.reshape(-1).view(np.complex64), places.ravel(), rows.reshape(-1).view(np.complex64))


def _add_gradients(grads: list[np.ndarray], m: AttentionModel, keys: np.ndarray, owner: np.ndarray, target: np.ndarray, share: np.ndarray) -> None:
    """Of the mean surprise at the classes ``target``, by what is learnt. Each
    query counts by its ``share``."""
    q, k, v, a, sums, found, z, total = _attend(m, keys, owner)
    z.reshape(-1)[np.arange(0, z.size, z.shape[1]) + target] -= total
    share = (share / total)[:, None]
    to_found = (z @ m.output.T * share).reshape(found.shape)
    to_found /= sums
    to_s = v @ to_found.transpose(0, 2, 1).copy()
    to_s -= np.einsum("bqw,bqw->bq", to_found, found)[:, None]
    to_s *= a
    places = np.arange(m.key.size // 2).reshape(len(m.key), -1).take(keys, 0)
    _add_rows(grads[0], places[:, STRIDE:], to_s.transpose(0, 2, 1) @ k)
    _add_rows(grads[1], places, to_s @ q)
    _add_rows(grads[2], places, a @ to_found)
    grads[3] += np.bincount(np.maximum(LAG, 0).ravel(), np.where(LAG >= 0, to_s.sum(0), 0).ravel(), 2 * STRIDE)
    grads[4] += (found.reshape(-1, WIDTH) * share).T @ z


def learn_attention(m: AttentionModel, packed: np.ndarray, tokens: np.ndarray, following: np.ndarray, text: np.ndarray, seed: int = 0) -> np.ndarray:
    """Go on learning from ``packed`` with a stretch of tokens, each of them as
    often as the others. Gives the new ``packed``."""
    m, squares = unpack_learned(m, packed)
    rng, n = np.random.default_rng(seed), -(-len(tokens) // STRIDE)
    padded, owner = _pad(tokens, text)
    following = np.append(following, np.zeros(n * STRIDE - len(following), following.dtype)).reshape(n, STRIDE)
    steps = -(-n // BATCH)
    for pick in (p for _ in range(-(-LEAST_STEPS // steps)) for p in np.array_split(rng.permutation(n), steps)):
        share = 1 / np.minimum(len(tokens) - pick * STRIDE, STRIDE).sum()
        grads = [np.zeros(p.shape, np.float32) for p in m[:5]]
        # Windows are cut out a few at a time: they stay in the processor's cache, and memory doesn't grow with the stretch.
        for some in (pick[i : i + AT_ONCE] for i in range(0, len(pick), AT_ONCE)):
            real = np.float32(share) * (some[:, None] * STRIDE + np.arange(STRIDE) < len(tokens)).ravel()
            _add_gradients(grads, m, padded[some], owner[some], m.classes.take(following[some].ravel()), real)
        for p, g, s in zip(m[:5], grads, squares):  # steps shrink where gradients have been large
            s += g * g
            p -= 0.1 * g / np.sqrt(s)
    return pack_learned(m, squares)
