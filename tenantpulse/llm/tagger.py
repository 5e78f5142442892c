"""A character tagger in numpy: bidirectional LSTM with a CRF layer.

Works on many windows of equal length at once, so each time step is a few
matrix products for all of them.
"""

from __future__ import annotations

import numpy as np

CLIP = 5.0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def new_model(symbols: int, tags: int, width: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Random weights: for each direction an input table and a recurrent matrix,
    then the output layer and the tag transitions."""
    random = np.random.default_rng(seed)
    model = {}
    for side in ("left", "right"):
        model[f"{side}_in"] = random.normal(0, 0.3, (symbols, 4 * width)).astype(np.float32)
        model[f"{side}_in"][:, width:2 * width] += 1
        model[f"{side}_loop"] = random.normal(0, width**-0.5, (width, 4 * width)).astype(np.float32)
    model["out"] = random.normal(0, 0.3, (2 * width, tags)).astype(np.float32)
    model["out_bias"] = np.zeros(tags, np.float32)
    model["moves"] = np.zeros((tags, tags), np.float32)
    return model


def _run(symbols: np.ndarray, table: np.ndarray, loop: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, window, width) and what the backward pass needs."""
    width = loop.shape[0]
    hidden = cell = np.zeros((symbols.shape[1], width), np.float32)
    states, steps = [], []
    for row in symbols:
        gates = table[row] + hidden @ loop
        take, keep, give = (_sigmoid(gates[:, n * width:(n + 1) * width]) for n in range(3))
        new = np.tanh(gates[:, 3 * width:])
        before, last = cell, hidden
        cell = keep * cell + take * new
        shown = np.tanh(cell)
        hidden = give * shown
        states.append(hidden)
        steps.append((row, take, keep, give, new, before, shown, last))
    return np.array(states), steps


def _run_back(slope: np.ndarray, steps: list, table: np.ndarray, loop: np.ndarray) -> tuple:
    table_slope, loop_slope = np.zeros_like(table), np.zeros_like(loop)
    hidden = cell = np.zeros_like(slope[0])
    for at in range(len(steps) - 1, -1, -1):
        row, take, keep, give, new, before, shown, last = steps[at]
        hidden = hidden + slope[at]
        cell = cell + hidden * give * (1 - shown**2)
        gates = np.hstack([cell * new * take * (1 - take), cell * before * keep * (1 - keep),
                           hidden * shown * give * (1 - give), cell * take * (1 - new**2)])
        np.add.at(table_slope, row, gates)
        loop_slope += last.T @ gates
        hidden, cell = gates @ loop.T, cell * keep
    return table_slope, loop_slope


def emissions(model: dict, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Tag scores (time, window, tag) of ``symbols`` (time, window)."""
    left, left_steps = _run(symbols, model["left_in"], model["left_loop"])
    right, right_steps = _run(symbols[::-1], model["right_in"], model["right_loop"])
    states = np.concatenate([left, right[::-1]], axis=2)
    return states @ model["out"] + model["out_bias"], states, [left_steps, right_steps]


def slopes(model: dict, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
    """Mean negative log-likelihood of the tags and its gradient."""
    scores, states, (left_steps, right_steps) = emissions(model, symbols)
    length, count, kinds = scores.shape
    moves = model["moves"]
    ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
    for at in range(1, length):
        ahead.append(scores[at] + _log_sum(ahead[-1][:, :, None] + moves, 1))
        later = behind[-1] + scores[length - at]
        behind.append(_log_sum(moves + later[:, None, :], 2))
    ahead, behind = np.array(ahead), np.array(behind[::-1])
    total = _log_sum(ahead[-1], 1)
    each = np.arange(count)
    gold = sum(scores[at][each, tags[at]] for at in range(length)) + moves[tags[:-1], tags[1:]].sum(axis=0)
    chance = np.exp(ahead + behind - total[None, :, None])
    chance -= np.eye(kinds, dtype=np.float32)[tags]
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :]
                   - total[None, :, None, None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    chance /= count
    flat = chance.reshape(-1, kinds)
    state_slope = chance @ model["out"].T
    width = model["left_loop"].shape[0]
    left = _run_back(state_slope[:, :, :width], left_steps, model["left_in"], model["left_loop"])
    right = _run_back(state_slope[::-1, :, width:], right_steps, model["right_in"], model["right_loop"])
    return float((total - gold).mean()), {
        "left_in": left[0], "left_loop": left[1], "right_in": right[0], "right_loop": right[1],
        "out": states.reshape(-1, 2 * width).T @ flat, "out_bias": flat.sum(axis=0),
        "moves": pairs / count}


def fit(model: dict, symbols: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 96,
        rate: float = 0.02, seed: int = 0) -> dict:
    """Train on windows (window, time) with Adam."""
    random = np.random.default_rng(seed)
    mean = {name: np.zeros_like(value) for name, value in model.items()}
    square = {name: np.zeros_like(value) for name, value in model.items()}
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(symbols), min(batch, len(symbols)))
        _, slope = slopes(model, symbols[chosen].T, tags[chosen].T)
        pace = rate * (1 - step / (steps + 1))
        for name, value in model.items():
            one = np.clip(slope[name], -CLIP, CLIP)
            mean[name] = 0.9 * mean[name] + 0.1 * one
            square[name] = 0.99 * square[name] + 0.01 * one**2
            value -= (pace * mean[name] / (1 - 0.9**step)
                      / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def decode(model: dict, symbols: np.ndarray) -> np.ndarray:
    """The most likely tags (window, time) of each window."""
    scores, _, _ = emissions(model, symbols.T)
    best, came = scores[0], []
    for row in scores[1:]:
        options = best[:, :, None] + model["moves"]
        came.append(options.argmax(axis=1))
        best = options.max(axis=1) + row
    each = np.arange(len(symbols))
    tags = [best.argmax(axis=1)]
    for step in reversed(came):
        tags.append(step[each, tags[-1]])
    return np.array(tags[::-1]).T
