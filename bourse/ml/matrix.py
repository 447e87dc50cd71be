"""Fits of many tasks beside each other, from texts that they share.

Each symbol's rows name the same daily texts.  So the words of a text are sent
once to a group of symbols and not with every row; its terms, and the scaled
numbers and weights of a task's rows, are worked out where its model is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bourse.ml.logistic import balanced_weights, fit_dual, fit_logistic


class GroupTexts:
    """Unigrams and adjacent bigrams of a group's texts, numbered in the order of their UTF-8 bytes."""

    def __init__(self, texts: pa.Table):
        lists = pc.split_pattern(texts.column("words").combine_chunks(), " ")
        coded = lists.flatten().dictionary_encode()
        order = pc.sort_indices(coded.dictionary)
        place = np.empty(len(order), dtype=np.int64)
        place[order.to_numpy()] = np.arange(len(order))
        self.keys, self.words = texts.column("text_key").combine_chunks(), coded.dictionary.take(order)
        word = place[coded.indices.to_numpy(zero_copy_only=False)]
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        # The space sorts before all characters of words, so codes are in the order of the terms.
        base, pair = len(order) + 1, text[1:] == text[:-1]
        codes = np.concatenate([word * base, (word[:-1] * base + word[1:] + 1)[pair]])
        self.codes, term = np.unique(codes, return_inverse=True)
        size = max(len(self.codes), 1)
        found, self.tf = np.unique(np.concatenate([text, text[1:][pair]]) * size + term, return_counts=True)
        self.text, self.term = np.divmod(found, size)

    def names(self, terms: np.ndarray) -> pa.Array:
        """The terms with these numbers."""
        first, second = np.divmod(self.codes[terms], len(self.words) + 1)
        second = self.words.take(pa.array(second - 1, mask=second == 0))
        return pc.binary_join_element_wise(self.words.take(pa.array(first)), second, " ", null_handling="skip")

    def places(self, keys: pa.ChunkedArray) -> np.ndarray:
        """Where each row's text stands; -1 for rows without any term."""
        return pc.fill_null(pc.index_in(keys, self.keys), -1).to_numpy()

    def vocabulary(self, at: np.ndarray, min_df: int, max_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms in at least ``min_df`` of the train rows at ``at``, the most frequent
        first (ties by term), with the number of those rows and the idf."""
        rows = np.bincount(at[at >= 0], minlength=len(self.keys))[self.text]
        df = np.bincount(self.term, rows, len(self.codes))
        total = np.bincount(self.term, rows * self.tf, len(self.codes))
        found = np.flatnonzero(df >= max(min_df, 1))
        found = found[np.lexsort((found, -total[found]))][:max_features]
        return found, df[found].astype(np.int64), np.log((1 + len(at)) / (1 + df[found])) + 1

    def weights(self, at: np.ndarray, found: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """Sublinear tf times idf: a row for each of ``at``, a column for each term."""
        column = np.full(len(self.codes), -1)
        column[found] = np.arange(len(found))
        to = column[self.term]
        used = to >= 0
        table = np.zeros((len(self.keys) + 1, len(found)))  # the last row stands for no text
        table[self.text[used], to[used]] = (1 + np.log(self.tf[used])) * idf[to[used]]
        return table[at]


def unit_rows(x: np.ndarray) -> np.ndarray:
    length = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return np.divide(x, length, out=np.zeros_like(x), where=length > 0)


def standardised(values: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Columns less their mean over train rows, over the deviation there (0 taken as 1)."""
    if not train.any():
        return values
    values = values - values[train][0]  # a constant column is then exactly 0
    deviation = values[train].std(axis=0)
    return (values - values[train].mean(axis=0)) / np.where(deviation == 0, 1.0, deviation)


class Tasks:
    """The rows of a group of symbols, task by task, with ``numeric`` columns scaled by a task's train rows."""

    def __init__(self, rows: pa.Table, texts: pa.Table, keys: list[str], numeric: list[str]):
        self.rows = rows = rows.sort_by([(name, "ascending") for name in [*keys, "row_key"]]).combine_chunks()
        new = np.ones(len(rows), dtype=bool)
        codes = [rows.column(name).combine_chunks().dictionary_encode("encode").indices.to_numpy() for name in keys]
        new[1:] = np.any([code[1:] != code[:-1] for code in codes], axis=0)
        self.bounds = np.append(np.flatnonzero(new), len(rows)).astype(np.int32)
        self.texts = GroupTexts(texts)
        self.at = self.texts.places(rows.column("text_key"))
        self.train = pc.equal(rows.column("role"), "train").to_numpy()
        self.label = rows.column("label").to_numpy().astype(float)
        self.z = np.array([pc.fill_null(rows.column(name).cast(pa.float64()), 0.0).to_numpy() for name in numeric]).T
        for task in self if numeric else ():
            self.z[task] = standardised(self.z[task], self.train[task])

    def __iter__(self) -> Iterator[slice]:
        return (slice(*ends) for ends in zip(self.bounds, self.bounds[1:]))

    def setting(self, name: str, default: float) -> np.ndarray:
        """A task's own value where the rows have one."""
        has = name in self.rows.column_names
        return self.rows.column(name).to_numpy()[self.bounds[:-1]] if has else np.full(len(self.bounds) - 1, default)

    def firsts(self, names: list[str]) -> dict[str, pa.ChunkedArray]:
        return {name: self.rows.column(name).take(pa.array(self.bounds[:-1])) for name in names}

    def lists(self, names: list[str]) -> dict[str, pa.Array]:
        """Columns as one list for each task."""
        return {name: pa.ListArray.from_arrays(pa.array(self.bounds), self.rows.column(name).combine_chunks()) for name in names}


def one_class(y: np.ndarray) -> bool:
    return len(y) == 0 or y.min() == y.max()


def fitted(tasks: Tasks, keys: list[str], carried: list[str], settings: dict[str, float], min_rows: int) -> pa.Table:
    """A row per task: its vocabulary, coefficients (intercept, numerics, terms) and the
    probabilities of all its rows.  Without ``min_rows`` train rows of two classes the last two are null."""
    own = {name: tasks.setting(name, default) for name, default in settings.items()}
    names, dfs, idfs, coefficients, chances = [], [], [], [], []
    for i, task in enumerate(tasks):
        train, at, y = tasks.train[task], tasks.at[task], tasks.label[task]
        found, df, idf = tasks.texts.vocabulary(at[train], int(own["min_df"][i]), int(own["max_features"][i]))
        names.append(tasks.texts.names(found).to_pylist())
        dfs.append(df)
        idfs.append(idf)
        if train.sum() < min_rows or one_class(y[train]):
            coefficients.append(None)
            chances.append(None)
            continue
        x = np.hstack([tasks.z[task], unit_rows(tasks.texts.weights(at, found, idf))])
        beta, intercept = fit_logistic(x[train], y[train], balanced_weights(y[train]), float(own["c"][i]))
        coefficients.append(np.append(intercept, beta))
        chances.append(1 / (1 + np.exp(-(x @ beta + intercept))))
    doubles = pa.list_(pa.float64())
    return pa.table(tasks.firsts(keys) | {
        "c": pa.array(own["c"], pa.float64()), "terms": pa.array(names, pa.list_(pa.string())),
        "df": pa.array(dfs, pa.list_(pa.int64())), "idf": pa.array(idfs, doubles),
        "coefficients": pa.array(coefficients, doubles), "probability_up": pa.array(chances, doubles)} | tasks.lists(carried))


def weighted(tasks: Tasks, keys: list[str], min_df: int, max_features: int) -> pa.Table:
    """A row for each row that has terms of its task's vocabulary: these and their weights, of unit length."""
    parts = []
    for task in tasks:
        at = tasks.at[task]
        found, _, idf = tasks.texts.vocabulary(at[tasks.train[task]], min_df, max_features)
        x = unit_rows(tasks.texts.weights(at, found, idf))
        row, column = np.nonzero(x)
        ends = pa.array(np.searchsorted(row, np.arange(len(at) + 1)).astype(np.int32))
        lists = {"term": tasks.texts.names(found).take(pa.array(column)), "weight": pa.array(x[row, column])}
        parts.append(pa.table({name: tasks.rows.column(name)[task] for name in keys} | {
            name: pa.ListArray.from_arrays(ends, values) for name, values in lists.items()}))
    return pa.concat_tables(parts)


def up_f1(truth: np.ndarray, predicted: np.ndarray) -> float:
    """F1 of class 1, 0 where it is undefined."""
    hits, marked = np.sum(truth & predicted), np.sum(truth) + np.sum(predicted)
    return round(float(2 * hits / marked), 4) if hits else 0.0


def validated(tasks: Tasks, keys: list[str], min_dfs: list[int], sizes: list[int], cs: list[float],
              threshold: float) -> pa.Table:
    """F1 of class 1 over the rows that aren't train rows, for every setting of each task; none
    where the train rows have one class or no vocabulary.

    A smaller vocabulary is the top of a larger one, so the products of rows are summed
    up from one size to the next.  Settings that choose the same vocabulary share its fits."""
    out = {name: [] for name in ("task", "max_features", "min_df", "c", "f1")}
    sizes, cs = sorted(sizes), sorted(cs)
    for i, task in enumerate(tasks):
        train, at, z, up = tasks.train[task], tasks.at[task], tasks.z[task], tasks.label[task] == 1
        if one_class(tasks.label[task][train]):
            continue
        y, numeric = tasks.label[task][train], z @ z[train].T
        w, scores = balanced_weights(y), {b"": []}
        for min_df in min_dfs:
            found, _, idf = tasks.texts.vocabulary(at[train], min_df, max(sizes))
            raw, products, squares, done = None, 0.0, 0.0, 0
            for size in sizes:
                chosen = found[:size].tobytes()
                if chosen not in scores:
                    raw = tasks.texts.weights(at, found, idf) if raw is None else raw
                    part = raw[:, done:size]
                    done += part.shape[1]
                    products, squares = products + part @ part[train].T, squares + (part * part).sum(axis=1)
                    scale = np.divide(1.0, np.sqrt(squares), out=np.zeros(len(at)), where=squares > 0)
                    if len(y) > 2 * done:
                        x, start, score = np.hstack([z, scale[:, None] * raw[:, :done]]), None, []
                        for c in cs:
                            beta, intercept = fit_logistic(x[train], y, w, c, start=start)
                            start = np.append(beta, intercept)
                            score.append(x[~train] @ beta + intercept)
                    else:
                        gram = numeric + scale[:, None] * products * scale[train]
                        dual, intercepts = fit_dual(gram[train], y, w, cs)
                        score = (gram[~train] @ dual + intercepts).T
                    scores[chosen] = [up_f1(up[~train], 1 / (1 + np.exp(-one)) >= threshold) for one in score]
                for c, f1 in zip(cs, scores[chosen]):
                    for name, value in zip(out, (i, size, min_df, c, f1)):
                        out[name].append(value)
    firsts = pa.table(tasks.firsts(keys)).take(pa.array(out.pop("task"), pa.int64()))
    types = {"max_features": pa.int32(), "min_df": pa.int32(), "c": pa.float64(), "f1": pa.float64()}
    return pa.table({name: firsts.column(name) for name in keys} | {name: pa.array(out[name], kind) for name, kind in types.items()})
