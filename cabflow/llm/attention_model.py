"""A small causal self-attention model over subword ids, trained and run with numpy.

The model predicts the class of the next subword from the ones before it. It starts from how
often the corpus has each class after the last subword, and attention learns what the words
further back change about that. The subword within its class follows from how often the corpus has
it after the last subword. Together these are a probability for every subword. Texts are read in windows that overlap: the first places of
a window are context only, so each subword is scored once and always sees some text before it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

#: Places of a window, and how many of them are context from the window before.
WINDOW, CONTEXT = 32, 8
SCORED = WINDOW - CONTEXT
WIDTH, HIDDEN, CLASSES = 16, 32, 64
#: Subwords with a row of their own among the embeddings. All others form class 0.
FREQUENT = 4000
#: The first rows have frequencies of what follows them; all later ones share those of row 0.
GROUPS = 256
#: Windows computed at a time: few enough for a processor's cache.
BATCH = 128
#: Windows that a task shuffles before it learns from them.
SHUFFLED = 32 * BATCH

_FUTURE = np.where(np.arange(WINDOW)[None, :] > np.arange(CONTEXT, WINDOW)[:, None],
                   np.float32(-1e9), np.float32(0))


@dataclass
class AttentionModel:
    """Trained arrays, and how subword ids map to them.

    ``places`` gives each id's row among the embeddings, by frequency: 0 for rare ids, 1 for the
    start of a text. ``classes`` has the class of each id. ``class_logs`` has the log share of each
    class after each group, which attention adds to. ``log_shares`` has a row's share within
    its class after each group, and ``rare_log_shares`` each id's share among the rare ones.
    """

    arrays: dict[str, np.ndarray]
    places: np.ndarray
    classes: np.ndarray
    class_logs: np.ndarray
    log_shares: np.ndarray
    rare_log_shares: np.ndarray

    def log10_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each sequence of ids, its first id included."""
        if not texts:
            return np.zeros(0)
        inputs, targets, owners = layout(texts, self.places)
        totals = np.zeros(len(texts))
        for start in range(0, len(inputs), BATCH):
            aim, seen = targets[start: start + BATCH], inputs[start: start + BATCH]
            there = aim >= 0
            logits = forward(self.arrays, seen)["logits"]
            logits += np.take(self.class_logs, group(seen[:, CONTEXT:]), axis=0)
            own = np.take_along_axis(logits, self.classes[aim][..., None], axis=2)[..., 0]
            scale = np.log(exp_sums(logits))
            scores = np.where(there, own - scale + self._within(seen[:, CONTEXT:], aim), 0).sum(axis=1)
            totals += np.bincount(owners[start: start + BATCH], scores, minlength=len(texts))
        return totals / np.log(10)

    def _within(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The log share of each id within its class, after the rows ``before``."""
        rows = self.places[ids]
        return np.where(rows > 0, self.log_shares[group(before), rows], self.rare_log_shares[ids])


def group(rows: np.ndarray) -> np.ndarray:
    return np.where(rows < GROUPS, rows, 0)


def layout(texts: list[np.ndarray], places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of input rows, the ids to predict (-1: none) and the text of each window.

    The input at a place is the id before it, so no place sees what it predicts. Row 1
    stands for places before the start of a text.
    """
    inputs, targets, owners = [], [], []
    for at, ids in enumerate(texts):
        n = -(-len(ids) // SCORED)
        shifted = np.ones(CONTEXT + n * SCORED, dtype=np.int32)
        shifted[CONTEXT + 1: CONTEXT + len(ids)] = places[ids[:-1]]
        inputs.append(np.lib.stride_tricks.sliding_window_view(shifted, WINDOW)[::SCORED])
        aim = np.full(n * SCORED, -1, dtype=np.int64)
        aim[: len(ids)] = ids
        targets.append(aim.reshape(n, SCORED))
        owners.append(np.full(n, at))
    return np.concatenate(inputs), np.concatenate(targets), np.concatenate(owners)


def exp_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis of the exponentials of ``values``, which take their place.

    Values are cut at 80, where 32-bit exponentials end. Trained values stay far below, and the
    product with ones is much faster than numpy's own maximum and sum over a short axis.
    """
    if values.max(initial=0) > 80:
        np.minimum(values, 80, out=values)
    np.exp(values, out=values)
    return values @ np.ones(values.shape[-1], dtype=values.dtype)


def _joined(p: dict[str, np.ndarray]) -> np.ndarray:
    """All weights that a place's own values are multiplied with, side by side: one product is
    much faster than four. Queries are scaled here."""
    return np.concatenate([p["query"] * np.float32(WIDTH ** -0.5), p["key"], p["value"], p["inner"][:WIDTH]], axis=1)


def _parts(joined: np.ndarray) -> tuple[np.ndarray, ...]:
    """Queries, keys, values and what goes to the hidden layer, as views of each window's ``joined``
    products. Only scored places have queries and a hidden layer."""
    late = joined[:, CONTEXT:]
    return late[..., :WIDTH], joined[..., WIDTH: 2 * WIDTH], joined[..., 2 * WIDTH: 3 * WIDTH], late[..., 3 * WIDTH:]


def forward(p: dict[str, np.ndarray], inputs: np.ndarray) -> dict[str, np.ndarray]:
    """Class logits for the scored places, and what the training needs of the way there.

    ``attention`` is left as exponentials, to be divided by ``sums``.
    """
    x = np.take(p["embedding"], inputs, axis=0)
    x += p["position"]
    weights = _joined(p)
    joined = (x.reshape(-1, WIDTH) @ weights).reshape(*inputs.shape, -1)
    query, key, value, own = _parts(joined)
    attention = query @ key.transpose(0, 2, 1)
    attention += _FUTURE
    sums = exp_sums(attention)[..., None]
    mixed = attention @ value
    mixed /= sums
    hidden = (mixed.reshape(-1, WIDTH) @ p["inner"][WIDTH:]).reshape(own.shape)
    hidden += own
    hidden += p["inner_bias"]
    np.tanh(hidden, out=hidden)
    logits = hidden.reshape(-1, HIDDEN) @ p["outer"]
    logits += p["outer_bias"]
    return {"x": x, "weights": weights, "joined": joined, "attention": attention, "sums": sums, "mixed": mixed,
            "hidden": hidden, "logits": logits.reshape(*own.shape[:2], -1)}


def gradients(p: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray,
              class_logs: np.ndarray | float = 0.0) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over the places with a class (-1: none), and its gradients.

    ``class_logs`` are added to what attention says of the classes at each place.
    """
    f = forward(p, inputs)
    f["logits"] += class_logs
    there = classes.ravel() >= 0
    n = max(1, there.sum())
    d_logits = f["logits"].reshape(classes.size, -1)
    sums = exp_sums(d_logits)
    at = np.flatnonzero(there), classes.ravel()[there]
    loss = -float(np.log(np.maximum(d_logits[at] / sums[there], 1e-12)).sum()) / n
    d_logits *= (there / (sums * np.float32(n))).astype(sums.dtype)[:, None]
    d_logits[at] -= np.float32(1 / n)

    hidden, mixed = f["hidden"].reshape(-1, HIDDEN), f["mixed"].reshape(-1, WIDTH)
    d_hidden = d_logits @ p["outer"].T
    slope = hidden * hidden
    np.subtract(1, slope, out=slope)
    d_hidden *= slope
    d_mixed = (d_hidden @ p["inner"][WIDTH:].T).reshape(f["mixed"].shape)
    d_mixed /= f["sums"]
    query, key, value, _ = _parts(f["joined"])
    d_joined = np.zeros_like(f["joined"])
    d_query, d_key, d_value, d_own = _parts(d_joined)
    d_own[...] = d_hidden.reshape(d_own.shape)
    d_value[...] = f["attention"].transpose(0, 2, 1) @ d_mixed
    d_attention = d_mixed @ value.transpose(0, 2, 1)
    d_attention -= np.einsum("bij,bij->bi", d_mixed, f["mixed"])[..., None]
    d_attention *= f["attention"]
    d_query[...] = d_attention @ key
    d_key[...] = d_attention.transpose(0, 2, 1) @ query
    d_joined = d_joined.reshape(-1, d_joined.shape[-1])
    d_x = d_joined @ f["weights"].T
    d_weights = f["x"].reshape(-1, WIDTH).T @ d_joined
    ones = np.ones(len(d_logits), dtype=d_logits.dtype)
    return loss, {
        "embedding": row_sums(d_x, inputs.ravel(), len(p["embedding"])),
        "position": d_x.reshape(len(inputs), -1).sum(axis=0).reshape(WINDOW, WIDTH),
        "query": d_weights[:, :WIDTH] * np.float32(WIDTH ** -0.5), "key": d_weights[:, WIDTH: 2 * WIDTH],
        "value": d_weights[:, 2 * WIDTH: 3 * WIDTH],
        "inner": np.concatenate([d_weights[:, 3 * WIDTH:], mixed.T @ d_hidden]), "inner_bias": ones @ d_hidden,
        "outer": hidden.T @ d_logits, "outer_bias": ones @ d_logits}


def row_sums(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The sum of the ``values`` of each row."""
    if n_rows <= 1 << 16:
        rows = rows.astype(np.uint16)  # numpy sorts these much faster
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    sums = np.zeros((n_rows, values.shape[1]), dtype=values.dtype)
    sums[rows[starts]] = np.add.reduceat(values[order], starts)
    return sums


def places_of(id_counts: np.ndarray) -> np.ndarray:
    """The row of each id, by the ids' counts in the corpus."""
    frequent = np.argsort(-id_counts, kind="stable")[:FREQUENT]
    frequent = frequent[id_counts[frequent] > 1]
    places = np.zeros(len(id_counts), dtype=np.int32)
    places[frequent] = np.arange(2, len(frequent) + 2)
    return places


def count_pairs(texts: Iterable[np.ndarray], places: np.ndarray) -> np.ndarray:
    """How often each row follows each group in ``texts``."""
    n_rows = places.max(initial=0) + 2
    rows = [places[ids] for ids in texts]
    before = np.concatenate([np.zeros(0, np.int32), *(np.append(np.int32(1), own[:-1]) for own in rows)])
    following = np.concatenate([np.zeros(0, np.int32), *rows])
    return np.bincount(group(before).astype(np.int64) * n_rows + following, minlength=GROUPS * n_rows)


def row_classes(pairs: np.ndarray) -> np.ndarray:
    """A class for each row, by k-means over the groups that it follows. Row 0 is class 0."""
    classes = np.zeros(pairs.shape[1], dtype=np.int64)
    table = np.sqrt(pairs[:, 2:].T)
    if len(table) < CLASSES:
        classes[2:] = np.arange(len(table)) % (CLASSES - 1) + 1
        return classes
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    _, vectors = np.linalg.eigh(table.T @ table)
    table = table @ vectors[:, -24:]
    centres = table[: CLASSES - 1].copy()  # the most frequent rows
    for _ in range(15):
        nearest = ((centres ** 2).sum(axis=1) - 2 * table @ centres.T).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = table[nearest == c].mean(axis=0)
    classes[2:] = nearest + 1
    return classes


def new_model(id_counts: np.ndarray, pair_counts: np.ndarray, seed: int = 5) -> AttentionModel:
    """An untrained model with the shares that the corpus' counts give.

    A share after a group leans on the share in general, the more so the rarer the group.
    """
    places = places_of(id_counts)
    pairs = pair_counts.reshape(GROUPS, -1).astype(np.float64)
    own_class = row_classes(pairs)
    classes = own_class[places]

    def over_class(values: np.ndarray) -> np.ndarray:
        sums = np.stack([np.bincount(own_class, own, minlength=CLASSES) for own in values])
        return sums[:, own_class]

    after = np.stack([np.bincount(own_class, own, minlength=CLASSES) for own in pairs])
    in_general = after.sum(axis=0) + 0.5
    after += 20 * in_general / in_general.sum()
    # A class that no id is in gets no share worth mentioning.
    class_logs = np.where(np.bincount(classes, minlength=CLASSES) > 0,
                          np.log(after / after.sum(axis=1, keepdims=True)), -30)
    general = pairs.sum(axis=0, keepdims=True) + 0.5
    general[:, :2] = 0.0  # neither a rare id nor the start is a subword of its own
    general /= np.maximum(over_class(general), 1e-9)
    pairs[:, :2] = 0.0
    shares = (pairs + 20 * general) / (over_class(pairs) + 20)
    rare = np.where(places == 0, id_counts + 0.5, 0.0)

    generator = np.random.default_rng(seed)
    shapes = {"embedding": (pairs.shape[1], WIDTH), "position": (WINDOW, WIDTH), "query": (WIDTH, WIDTH),
              "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "inner": (2 * WIDTH, HIDDEN),
              "inner_bias": (HIDDEN,), "outer": (HIDDEN, CLASSES), "outer_bias": (CLASSES,)}
    arrays = {name: (generator.normal(size=shape) * (0.0 if "bias" in name else shape[0] ** -0.5 if
                     name not in ("embedding", "position") else 0.3)).astype(np.float32)
              for name, shape in shapes.items()}
    arrays["outer"] *= np.float32(0.1)
    return AttentionModel(arrays, places, classes, class_logs.astype(np.float32), np.log(np.maximum(shares, 1e-30)).astype(np.float32),
                          np.log(np.maximum(rare / max(rare.sum(), 1e-9), 1e-30)).astype(np.float32))


def packed(arrays: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([array.ravel() for array in arrays.values()])


def with_packed(model: AttentionModel, values: np.ndarray) -> AttentionModel:
    """``model`` with the arrays that :func:`packed` has put into ``values``."""
    ends = np.cumsum([array.size for array in model.arrays.values()])
    parts = np.split(values.astype(np.float32), ends[:-1])
    return replace(model, arrays={name: part.reshape(array.shape)
                                  for (name, array), part in zip(model.arrays.items(), parts, strict=True)})


def adam_step(values: np.ndarray, gradient: np.ndarray, mean: np.ndarray, square: np.ndarray,
              rate: float, step: int) -> None:
    """One step of Adam, which changes the first, third and fourth array in place."""
    change = gradient - mean
    change *= 0.1
    mean += change
    np.multiply(gradient, gradient, out=change)
    change -= square
    change *= 0.01
    square += change
    np.sqrt(square, out=change)
    change *= (1 - 0.99 ** step) ** -0.5
    change += 1e-8
    np.divide(mean, change, out=change)
    change *= rate / (1 - 0.9 ** step)
    values -= change


def learn(model: AttentionModel, texts: Iterable[list[np.ndarray]], drawn: float, rate: float,
          seed: int, after: float = 0.0) -> tuple[dict[str, np.ndarray], int]:
    """Arrays fitted by Adam to the share ``drawn`` of the windows of all ``texts``, and the
    number of these windows.

    Calls with the same texts and ``seed`` draw different windows if each starts ``after`` the
    shares of the others, and all windows if the shares add up to one.
    """
    p = {name: array.copy() for name, array in model.arrays.items()}
    mean = {name: np.zeros_like(a) for name, a in p.items()}
    square = {name: np.zeros_like(a) for name, a in p.items()}
    drawing, generator = np.random.default_rng(seed).spawn(2)
    seen, step = 0, 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def learn_waiting() -> None:
        nonlocal step
        inputs, aims = (np.concatenate(part) for part in zip(*waiting, strict=True))
        order = generator.permutation(len(inputs))
        for start in range(0, len(order), BATCH):
            chosen, step = order[start: start + BATCH], step + 1
            seen_rows = group(inputs[chosen][:, CONTEXT:])
            _, found = gradients(p, inputs[chosen], aims[chosen], np.take(model.class_logs, seen_rows, axis=0))
            for name, g in found.items():
                adam_step(p[name], g, mean[name], square[name], rate, step)
        waiting.clear()

    for some in texts:
        inputs, targets, _ = layout(some, model.places)
        place = drawing.random(len(inputs))
        chosen = (place >= after) & (place < after + drawn)
        if chosen.any():
            aims = np.where(targets[chosen] >= 0, model.classes[targets[chosen]], -1)
            waiting.append((inputs[chosen], aims))
            seen += len(aims)
        if sum(len(aims) for _, aims in waiting) >= SHUFFLED:
            learn_waiting()
    if waiting:
        learn_waiting()
    return p, seen
