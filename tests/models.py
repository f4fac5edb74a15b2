"""Synthetic tree ensemble classifiers and a row-by-row reference scorer."""

import json
import math
import random
from collections.abc import Mapping, Sequence
from functools import lru_cache

_parse = lru_cache(json.loads)


def margin(model_json: str, row: Mapping) -> float:
    model = _parse(model_json)
    scaled = []
    for scaler in model["features"]:
        value = row[scaler["name"]]
        value_range = scaler["max"] - scaler["min"]
        if value is None or not math.isfinite(value):
            scaled.append(None)
        else:
            scaled.append(
                (value + scaler["shift"] - scaler["min"]) / value_range
                if value_range
                else 0
            )
    total = model["base"]
    for tree in model["trees"]:
        node = tree[0]
        while "leaf" not in node:
            value = scaled[node["feature"]]
            branch = (
                "missing"
                if value is None
                else "yes" if value < node["threshold"] else "no"
            )
            node = tree[node[branch]]
        total += node["leaf"]
    return total


def depth(tree: Sequence[Mapping], at: int = 0) -> int:
    node = tree[at]
    return (
        0
        if "leaf" in node
        else 1 + max(depth(tree, node[branch]) for branch in ("yes", "no"))
    )


def random_model(rng: random.Random, features: Sequence[str]) -> dict:
    """Generate a random tree ensemble with shuffled feature order.

    Features may have min == max, and multiple branches may point to the same child node.
    """

    def make_node(index: int, size: int) -> dict:
        if index == size - 1 or rng.random() < 0.3:
            return {"leaf": rng.uniform(-1, 1)}
        branches = {
            name: rng.randrange(index + 1, size) for name in ("yes", "no", "missing")
        }
        threshold = rng.choice([0, 0.25, 0.5, 1])
        return {
            "feature": rng.randrange(len(features)),
            "threshold": threshold,
            **branches,
        }

    def make_scaler(name: str) -> dict:
        shift = rng.choice([0, 1])
        max_value = rng.choice([1, 5, 5])
        return {"name": name, "shift": shift, "min": 1, "max": max_value}

    tree_sizes = [rng.randint(1, 12) for _ in range(rng.randint(0, 6))]
    return {
        "format": 1,
        "features": [make_scaler(name) for name in rng.sample(features, len(features))],
        "base": rng.uniform(-1, 1),
        "trees": [
            [make_node(index, size) for index in range(size)] for size in tree_sizes
        ],
    }
