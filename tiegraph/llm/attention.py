"""A small causal self-attention model of subword sequences in numpy.

One attention layer over the last subwords, with a learned bias for each distance, and one
hidden layer. The next subword is predicted in two steps, its class and its place within the
class, so that a prediction costs far less than one over the whole vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np

CHUNK = 16                # subwords scored by one window; as many before them are its context
WIDTH = 32                # size of a subword's vector
HIDDEN = 32
CLASSES = 32              # at least; their square is the number of modelled subwords
OFTEN = 20_000            # occurrences from which a subword always has a vector of its own
BLOCK = 256               # windows computed at once
EMPTY = -1                # marks places before and after a text; they share the last vector
Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class Subwords:
    """The modelled subwords: a number for every token id, and the log10 share of each token id
    among those without a number of their own, which share the last one."""
    number: np.ndarray
    other: np.ndarray
    end: int
    share: np.ndarray       # of each number among all subwords

    @classmethod
    def from_counts(cls, counts: np.ndarray, end_id: int) -> Subwords:
        """The most frequent ids and ``end_id`` get numbers. There are more of them in a larger
        corpus: all that occur ``OFTEN``, and enough others to fill the classes."""
        classes = max(CLASSES, ceil((np.count_nonzero(counts >= OFTEN) + 2) ** 0.5))
        size = classes * classes
        weight = counts.astype(float)
        weight[end_id] = np.inf
        known = np.argsort(-weight, kind="stable")[:size - 1]
        number = np.full(len(counts), size - 1, np.int32)
        number[known] = np.arange(len(known))
        rest = number == size - 1
        share = np.where(rest, counts + 1.0, 0)
        other = np.where(rest, np.log10(np.maximum(share, 1) / max(share.sum(), 1)), 0.0)
        sums = np.bincount(number, counts, size) + 1
        return cls(number, other.astype(np.float32), int(number[end_id]), sums / sums.sum())


def new_parameters(share: np.ndarray, seed: int = 0) -> Parameters:
    """Random parameters that predict each subword by its ``share`` of all, whatever comes before."""
    rng = np.random.default_rng(seed)

    def some(*shape: int, scale: float = WIDTH ** -0.5) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    size = isqrt(len(share))
    share = share.reshape(size, size)
    classes, members = some(size, WIDTH + 1, scale=0.01), some(size, size, WIDTH + 1, scale=0.01)
    classes[:, -1], members[:, :, -1] = np.log(share.sum(axis=0)), np.log(share / share.sum(axis=0)).T
    return {"vectors": some(size * size + 1, WIDTH, scale=0.5), "query": some(WIDTH, WIDTH),
            "value": some(WIDTH, WIDTH), "distance": np.zeros(2 * CHUNK, np.float32),
            "hidden": some(WIDTH, HIDDEN), "offset": np.zeros(HIDDEN, np.float32), "output": some(HIDDEN, WIDTH) / 4,
            "classes": classes, "members": members}


def windows(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over numbered texts, each of which ends in ``end``.

    Returns the input of every window (CHUNK subwords of context, then CHUNK to predict from),
    the subwords to predict, EMPTY where a window reaches beyond its text, and the text of each
    window. Every subword is predicted once, and no window sees another text."""
    sizes = np.array([len(t) for t in texts])
    counts = -(-sizes // CHUNK)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    wanted = np.full(int(counts.sum()) * CHUNK, EMPTY, np.int32)
    for at, text in zip((first * CHUNK).tolist(), texts):
        wanted[at:at + len(text)] = text
    given = np.concatenate([[end], wanted[:-1]]).astype(np.int32).reshape(-1, CHUNK)
    given[first[counts > 0], 0] = end
    before = np.concatenate([np.full((1, CHUNK), EMPTY, np.int32), given[:-1]])
    before[first[counts > 0]] = EMPTY
    return np.concatenate([before, given], axis=1), wanted.reshape(-1, CHUNK), owner


APART = np.arange(CHUNK)[:, None] + CHUNK - np.arange(2 * CHUNK)     # places from each one back to each other


def _exp(scores: np.ndarray) -> np.ndarray:
    """Exponentials, in place, that neither overflow nor vanish in a sum."""
    return np.exp(np.clip(scores, -60, 60, out=scores), out=scores)


def _flat(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _attend(p: Parameters, given: np.ndarray) -> tuple:
    """The state before each prediction, with what the gradient needs."""
    # The query's matrix serves keys too, and the value's is applied to what was read, so that
    # the subwords of the context need no products of their own.
    x = np.take(p["vectors"], given, axis=0)
    q = np.take(p["vectors"] @ (p["query"] * np.float32(WIDTH ** -0.5)), given[:, CHUNK:], axis=0)
    weights = _exp(q @ x.transpose(0, 2, 1))
    weights *= np.where(APART >= 0, np.exp(p["distance"])[np.maximum(APART, 0)], 0)      # none for later places
    total = np.einsum("bij->bi", weights)[..., None]
    read = weights @ x
    read /= total
    h = _flat(read) @ p["value"]
    h += _flat(x[:, CHUNK:])
    u = h @ p["hidden"]
    u += p["offset"]
    np.maximum(u, 0, out=u)
    return h + u @ p["output"], (x, q, weights, total, read, h, u)


def _predict(p: Parameters, state: np.ndarray, wanted: np.ndarray) -> tuple:
    """Log probabilities of the wanted subwords, ordered by class, with what the gradient needs.

    Sorted by class, each class is one slice; small numbers sort in linear time."""
    size = len(p["classes"])
    places = np.flatnonzero(wanted >= 0)
    group = wanted.ravel()[places] % size
    order = np.argsort(group.astype(np.min_scalar_type(size)), kind="stable")
    places, group = places[order], group[order]
    member = wanted.ravel()[places] // size
    edges = np.searchsorted(group, np.arange(size + 1)).tolist()
    y = np.ones((len(places), WIDTH + 1), state.dtype)
    y[:, :-1] = np.take(state, places, axis=0)
    rows, logs = np.arange(len(places)), 0
    by_class, by_member = y @ p["classes"].T, np.empty((len(places), size), state.dtype)
    for c, (a, b) in enumerate(zip(edges, edges[1:])):
        np.matmul(y[a:b], p["members"][c].T, out=by_member[a:b])
    for scores, chosen in ((by_class, group), (by_member, member)):
        own = _exp(scores)[rows, chosen]
        total = np.einsum("ij->i", scores)
        logs = logs + np.log(own / total)
        scores /= total[:, None]
    return logs, (places, edges, y, (by_class, group), (by_member, member))


def log_probabilities(p: Parameters, given: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Natural log probability of every wanted subword; 0 at empty places."""
    out = np.zeros(wanted.shape, p["classes"].dtype)
    for at in range(0, len(given), BLOCK):
        logs, (places, *_) = _predict(p, _attend(p, given[at:at + BLOCK])[0], wanted[at:at + BLOCK])
        out[at:at + BLOCK].reshape(-1)[places] = logs
    return out


def gradient(p: Parameters, given: np.ndarray, wanted: np.ndarray) -> Parameters:
    """Gradient of the mean negative log probability of the wanted subwords."""
    state, (x, q, weights, total, read, h, u) = _attend(p, given)
    _, (places, edges, y, *shares) = _predict(p, state, wanted)
    for share, chosen in shares:
        share[np.arange(len(places)), chosen] -= 1
        share /= np.float32(len(places))
    by_class, by_member = shares[0][0], shares[1][0]
    g = {"classes": by_class.T @ y, "members": np.empty_like(p["members"])}
    dy = by_class @ p["classes"][:, :WIDTH]
    for c, (a, b) in enumerate(zip(edges, edges[1:])):
        np.matmul(by_member[a:b].T, y[a:b], out=g["members"][c])
        dy[a:b] += by_member[a:b] @ p["members"][c, :, :WIDTH]
    ds = np.zeros_like(state)
    ds[places] = dy
    g["output"] = u.T @ ds
    du = ds @ p["output"].T
    du *= u > 0
    g["hidden"], g["offset"] = h.T @ du, du.sum(axis=0)
    dh = ds + du @ p["hidden"].T
    g["value"] = _flat(read).T @ dh
    dr = (dh @ p["value"].T).reshape(read.shape)
    dr /= total
    da = dr @ x.transpose(0, 2, 1)
    da -= np.einsum("bij,bij->bi", dr, read)[..., None]
    da *= weights
    g["distance"] = np.bincount(np.maximum(APART, 0).ravel(), da.sum(axis=0).ravel(), 2 * CHUNK).astype(np.float32)
    dq = da @ x
    dq *= np.float32(WIDTH ** -0.5)
    g["query"] = _flat(x[:, CHUNK:]).T @ _flat(dq)
    dx = da.transpose(0, 2, 1) @ q
    dx += weights.transpose(0, 2, 1) @ dr
    dx[:, CHUNK:] += (dh + _flat(dq) @ p["query"].T).reshape(dq.shape)
    order = np.argsort(given.astype(np.min_scalar_type(len(p["vectors"]))), axis=None, kind="stable")
    ids = given.ravel()[order]
    first = np.flatnonzero(np.diff(ids, prepend=EMPTY - 1))
    g["vectors"] = np.zeros_like(p["vectors"])
    g["vectors"][ids[first]] = np.add.reduceat(np.take(_flat(dx), order, axis=0), first, axis=0)
    return g


def train(p: Parameters, given: np.ndarray, wanted: np.ndarray, rate: float, batch: int | None = None,
          seed: int = 0) -> Parameters:
    """One pass over the windows in random order with Adam.

    A step takes ``batch`` windows; by default a hundredth of all, but 24 at least and BLOCK at most."""
    batch = batch or min(BLOCK, max(24, len(given) // 100))
    p = {name: value.copy() for name, value in p.items()}
    mean = {name: np.zeros_like(value) for name, value in p.items()}
    square = {name: np.zeros_like(value) for name, value in p.items()}
    order = np.random.default_rng(seed).permutation(len(given))
    steps = range(0, len(order), batch)
    for step, at in enumerate(steps, 1):
        rows = order[at:at + batch]
        now = rate * min(1, step / 20) * (1 - 0.8 * step / len(steps)) / (1 - 0.9 ** step)
        for name, slope in gradient(p, given[rows], wanted[rows]).items():
            mean[name] += 0.1 * (slope - mean[name])
            slope *= slope
            square[name] += 0.01 * (slope - square[name])
            p[name] -= now * mean[name] / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return p
