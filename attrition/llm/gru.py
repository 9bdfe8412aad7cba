"""A gated recurrent language model in numpy.

The output is factored: first the class of the next symbol, then the symbol
within its class, so a step costs two short softmaxes instead of one long one.
Texts run in parallel lanes; the state is carried from window to window and
starts anew only where a document begins, so a document is scored as a whole
however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

F32 = np.float32
_WEIGHTS = ("inputs", "carry", "fresh", "classes", "members")


@dataclass
class GruModel:
    """``inputs`` holds what each symbol adds to the three gates; the last row is the start of a document."""

    inputs: np.ndarray  # (symbols + 1, 3 * hidden)
    carry: np.ndarray  # (hidden, 2 * hidden): state to reset and update gates
    fresh: np.ndarray  # (hidden, hidden): reset state to the new content
    classes: np.ndarray  # (hidden + 1, classes), the last row a bias
    members: np.ndarray  # (classes, hidden + 1, symbols per class)

    @property
    def width(self) -> int:
        return self.members.shape[2]

    @property
    def start(self) -> int:
        return len(self.inputs) - 1


def new_model(counts: np.ndarray, hidden: int = 24, seed: int = 11) -> GruModel:
    """An untrained model whose output starts as the frequencies ``counts`` of the symbols."""
    random = np.random.default_rng(seed)
    width = max(1, int(np.ceil(np.sqrt(len(counts)))))
    classes = -(-len(counts) // width)
    odds = np.full(classes * width, -30.0)
    odds[: len(counts)] = np.log(counts + 1.0)
    odds = odds.reshape(classes, width)
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(F32)
    model = GruModel(draw(len(counts) + 1, 3 * hidden), draw(hidden, 2 * hidden), draw(hidden, hidden), draw(hidden + 1, classes), draw(classes, hidden + 1, width))
    model.classes[-1] = np.log(np.exp(odds).sum(axis=1))
    model.members[:, -1] = odds
    return model


def _steps(model: GruModel, seen: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """States before and after each step (steps, lanes, hidden), gates (steps, reset or update, lanes, hidden) and new contents over a window of symbols (steps, lanes)."""
    steps, lanes = seen.shape
    h = state.shape[1]
    priors, states, contents = (np.empty((steps, lanes, h), F32) for _ in range(3))
    gates = np.empty((steps, 2, lanes, h), F32)
    given = np.ascontiguousarray(model.inputs.reshape(-1, 3, h).transpose(1, 0, 2)).take(seen, axis=1)
    carry = np.ascontiguousarray(model.carry.reshape(h, 2, h).transpose(1, 0, 2))
    carry *= 0.5  # a gate is (1 + tanh(x / 2)) / 2
    given[:2] *= 0.5
    begins = seen == model.start
    for t in range(steps):
        prior = priors[t]
        prior[...] = state
        prior[begins[t]] = 0
        gate = np.matmul(prior, carry, out=gates[t])
        gate += given[:2, t]
        np.tanh(gate, out=gate)
        gate *= 0.5
        gate += 0.5
        new = (gate[0] * prior) @ model.fresh
        new += given[2, t]
        np.tanh(new, out=contents[t])
        np.subtract(contents[t], prior, out=new)
        new *= gate[1]
        state = np.add(prior, new, out=states[t])
    return priors, states, gates, contents


def _with_bias(states: np.ndarray) -> np.ndarray:
    """States (steps, lanes, hidden) or (rows, hidden) as rows with a one at the end, for weights whose last row is a bias."""
    rows = np.ones((states.size // states.shape[-1], states.shape[-1] + 1), F32)
    rows[:, :-1] = states.reshape(-1, states.shape[-1])
    return rows


def _sorted_runs(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``values`` (0 to ``most``), the distinct ones, and where each begins in that order."""
    values = values.astype(np.min_scalar_type(most))  # short integers are sorted without comparisons
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else order
    return order, ranked[first].astype(np.int64), first


def _member_odds(model: GruModel, rows: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log-odds of the symbols of its class for each row; rows are in order of class."""
    odds = np.empty((len(rows), model.width), F32)
    for kind, a, b in zip(kinds, first, [*first[1:], len(rows)]):
        np.matmul(rows[a:b], model.members[kind], out=odds[a:b])
    return odds


def _log_choice(odds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of the ``chosen`` column of each row; ``odds`` is overwritten."""
    odds -= odds.max(axis=1, keepdims=True)
    picked = odds[np.arange(len(odds)), chosen]
    return picked - np.log(np.exp(odds, out=odds).sum(axis=1))


def _choice_slopes(odds: np.ndarray, chosen: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Gradients of the scaled negative log-probability of the ``chosen`` columns; ``odds`` is overwritten."""
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds *= scale / odds.sum(axis=1, keepdims=True)
    odds[np.arange(len(odds)), chosen] -= scale[:, 0]
    return odds


def _log_chances(model: GruModel, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Natural log-probability of each symbol after each state."""
    kinds, places = np.divmod(symbols, model.width)
    rows = _with_bias(states)
    result = _log_choice(rows @ model.classes, kinds)
    order, found, first = _sorted_runs(kinds, len(model.members))
    result[order] += _log_choice(_member_odds(model, rows[order], found, first), places[order])
    return result


def _lanes(documents: list[np.ndarray], lanes: int) -> list[list[int]]:
    """Documents dealt to lanes of nearly equal length."""
    held, size = [[] for _ in range(lanes)], np.zeros(lanes, np.int64)
    for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
        lane = int(size.argmin())
        held[lane].append(i)
        size[lane] += len(documents[i])
    return [x for x in held if x]


def log_likelihoods(model: GruModel, documents: list[np.ndarray], lanes: int = 256, window: int = 16) -> np.ndarray:
    """Natural log-probability of every whole document, a sequence of symbols."""
    total = np.zeros(len(documents))
    held = _lanes([d for d in documents if len(d)], lanes)
    if not held:
        return total
    filled = np.flatnonzero([len(d) > 0 for d in documents])
    held = sorted((filled[lane] for lane in held), key=lambda lane: -sum(len(documents[i]) for i in lane))
    order = np.concatenate(held)
    text = np.concatenate([documents[i] for i in order])
    begins = np.cumsum([0, *(len(documents[i]) for i in order[:-1])])
    before = np.roll(text, 1)
    before[begins] = model.start
    ends = np.cumsum([sum(len(documents[i]) for i in lane) for lane in held])
    starts = np.concatenate([[0], ends[:-1]])
    logs = np.empty(len(text))
    state = np.zeros((len(held), len(model.carry)), F32)
    for at in range(0, int((ends - starts).max()), window):
        live = int((starts + at < ends).sum())  # lanes are in order of length
        places = starts[:live] + np.arange(at, at + window)[:, None]
        inside = places < ends[:live]
        _, states, _, _ = _steps(model, before[np.minimum(places, len(text) - 1)], state[:live])
        state = states[-1]
        places = places[inside]
        logs[places] = _log_chances(model, states[inside], text[places])
    total[order] = np.add.reduceat(logs, begins)
    return total


def train(
    model: GruModel, documents: Iterable[np.ndarray], lanes: int = 64, window: int = 24, updates: int = 500, rate: float = 0.01
) -> GruModel:
    """Fit by back-propagation truncated to windows, with Adam; the lanes go round until all updates are done."""
    documents = [d for d in documents if len(d)]
    if not documents:
        return model
    held = _lanes(documents, min(lanes, len(documents)))
    targets = [np.concatenate([documents[i] for i in lane]) for lane in held]
    inputs = [np.concatenate([np.concatenate([[model.start], documents[i][:-1]]) for i in lane]) for lane in held]
    first, second = _moments(model), _moments(model)
    state = np.zeros((len(held), len(model.carry)), F32)
    for update in range(updates):
        take = np.arange(update * window, (update + 1) * window)
        seen = np.stack([row.take(take, mode="wrap") for row in inputs], axis=1).astype(np.int64)
        symbols = np.stack([row.take(take, mode="wrap") for row in targets], axis=1).astype(np.int64)
        slopes, state = _slopes(model, seen, symbols, state)
        _descend(model, slopes, first, second, update, rate * min(1.0, 2 * (1 - update / updates)))
    return model


def learn(model: GruModel, documents: Iterable[np.ndarray], rate: float, lanes: int = 256, window: int = 24, ahead: int = 16) -> int:
    """Fit in one pass over all ``documents``, each read whole and once; returns the number of symbols.

    A lane takes the next document where its last one ends, so only one document a
    lane is held.  Lanes are filled ``ahead`` windows at a time.  Few lanes are used at
    first, so that many small steps come early, and twice as many after each filling.
    """
    source = iter(documents)
    held, at = [np.zeros(0, np.int64)] * lanes, [0] * lanes
    first, second = _moments(model), _moments(model)
    state = np.zeros((lanes, len(model.carry)), F32)
    total = update = 0
    used = min(lanes, 32)
    while True:
        seen, symbols = np.zeros((used, ahead * window), np.int64), np.full((used, ahead * window), -1)
        for lane in range(used):
            filled = 0
            while filled < ahead * window:
                if at[lane] == len(held[lane]):
                    document = next(source, None)
                    if document is None:
                        break
                    held[lane], at[lane] = document, 0
                    continue
                begin = at[lane]
                part = held[lane][begin : begin + ahead * window - filled]
                symbols[lane, filled : filled + len(part)] = part
                seen[lane, filled] = held[lane][begin - 1] if begin else model.start
                seen[lane, filled + 1 : filled + len(part)] = part[:-1]
                filled += len(part)
                at[lane] += len(part)
        for begin in range(0, ahead * window, window):
            live = np.flatnonzero(symbols[:, begin] >= 0)  # a lane without text left stays empty
            if not len(live):
                return total
            given, wanted = (np.ascontiguousarray(x[live, begin : begin + window].T) for x in (seen, symbols))
            slopes, state[live] = _slopes(model, given, wanted, state[live])
            count = int((wanted >= 0).sum())
            _descend(model, slopes, first, second, update, rate * count / (used * window))
            total += count
            update += 1
        used = min(lanes, 2 * used)


def weights(model: GruModel) -> np.ndarray:
    """All weights in one row."""
    return np.concatenate([getattr(model, n).ravel() for n in _WEIGHTS])


def with_weights(model: GruModel, row: np.ndarray) -> GruModel:
    """A model of the same shape with the weights ``row``."""
    shapes = [getattr(model, n).shape for n in _WEIGHTS]
    parts = np.split(row.astype(F32), np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
    return GruModel(*(part.reshape(shape).copy() for part, shape in zip(parts, shapes)))


def _moments(model: GruModel) -> dict[str, np.ndarray]:
    return {n: np.zeros_like(getattr(model, n)) for n in _WEIGHTS}


def _descend(model: GruModel, slopes: dict[str, np.ndarray], first: dict[str, np.ndarray], second: dict[str, np.ndarray], update: int, rate: float) -> None:
    """One step of Adam; of the weights of input symbols only those of the symbols ``seen`` move."""
    step = rate * np.sqrt(1 - 0.99 ** (update + 1)) / (1 - 0.9 ** (update + 1))
    for n in _WEIGHTS:
        used = slopes["seen"] if n == "inputs" else slice(None)
        slope = np.clip(slopes[n][used], -1, 1)
        mean, square = first[n][used], second[n][used]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        first[n][used], second[n][used] = mean, square
        getattr(model, n)[used] -= step * mean / (np.sqrt(square) + 1e-6)


def _slopes(model: GruModel, seen: np.ndarray, symbols: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean negative log-likelihood of one window, and the state after it; symbols below 0 are gaps.

    Only the distinct symbols ``seen`` have gradients of ``inputs`` other than zero.
    """
    steps, lanes = seen.shape
    h = state.shape[1]
    priors, states, gates, contents = _steps(model, seen, state)
    rows, target = _with_bias(states), symbols.ravel()
    inside = target >= 0
    kinds, places = np.divmod(np.maximum(target, 0), model.width)
    scale = (inside / inside.sum()).astype(F32)[:, None]
    error = _choice_slopes(rows @ model.classes, kinds, scale)
    slopes = {"classes": rows.T @ error, "members": np.zeros_like(model.members)}
    back = error @ model.classes[:-1].T
    order, found, first = _sorted_runs(kinds, len(model.members))
    rows = rows[order]
    error = _choice_slopes(_member_odds(model, rows, found, first), places[order], scale[order])
    from_members = np.empty((len(rows), h), F32)
    for kind, a, b in zip(found, first, [*first[1:], len(rows)]):
        np.matmul(rows[a:b].T, error[a:b], out=slopes["members"][kind])
        np.matmul(error[a:b], model.members[kind, :-1].T, out=from_members[a:b])
    back[order] += from_members
    back = back.reshape(steps, lanes, h)

    reset, update = gates[:, 0], gates[:, 1]
    kept = 1 - update
    to_content = update * (1 - contents * contents)
    to_reset = priors * reset * (1 - reset)
    to_update = (contents - priors) * update * kept
    goes_on = (seen != model.start).astype(F32)[..., None]
    given = np.empty((steps, lanes, 3 * h), F32)
    later = np.zeros((lanes, h), F32)
    for t in range(steps - 1, -1, -1):
        later += back[t]
        content = np.multiply(later, to_content[t], out=given[t, :, 2 * h :])
        through = content @ model.fresh.T
        np.multiply(through, to_reset[t], out=given[t, :, :h])
        np.multiply(later, to_update[t], out=given[t, :, h : 2 * h])
        later *= kept[t]
        through *= reset[t]
        later += through
        later += given[t, :, : 2 * h] @ model.carry.T
        later *= goes_on[t]
    given = given.reshape(-1, 3 * h)
    slopes["fresh"] = (reset * priors).reshape(-1, h).T @ given[:, 2 * h :]
    slopes["carry"] = priors.reshape(-1, h).T @ given[:, : 2 * h]
    order, slopes["seen"], first = _sorted_runs(seen.ravel(), model.start)
    slopes["inputs"] = np.zeros_like(model.inputs)
    slopes["inputs"][slopes["seen"]] = np.add.reduceat(given[order], first, axis=0)
    return slopes, states[-1].copy()
