"""Brute-force reference implementations used to verify the iterative algorithms."""

import itertools
import re
import statistics
from collections.abc import Iterable

import numpy as np


def clip(values: dict, sigmas: float = 3.0) -> dict:
    """Sigma-clip ``values`` and map each removed key to (iteration, whether it was too high)."""
    removed = {}
    for iteration in itertools.count(1):
        inliers = {key: value for key, value in values.items() if key not in removed}
        mean, threshold = statistics.fmean(
            inliers.values()
        ), sigmas * statistics.pstdev(inliers.values())
        outliers = {
            key: (iteration, y > mean)
            for key, y in inliers.items()
            if abs(y - mean) > threshold + 1e-9
        }
        if not outliers:
            return removed
        removed.update(outliers)


def components(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components that have at least two nodes."""
    groups: list[set] = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return [group for group in groups if len(group) > 1]


def are_spelling_variants(left: str, right: str) -> bool:
    """Return whether two names have an edit distance of one and the same digits."""
    shorter, longer = sorted((left, right), key=len)
    if re.findall("[0-9]", shorter) != re.findall("[0-9]", longer):
        return False
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def fit_monthly_price_index(sales: list[tuple]) -> dict:
    """Fit a monthly index to (group, month, log price) rows with group and month fixed effects."""
    base_month = min(month for _, month, _ in sales)
    (connected,) = [
        nodes
        for nodes in components({sale[:2] for sale in sales})
        if base_month in nodes
    ]
    columns = {node: position for position, node in enumerate(connected)}
    connected_sales = [sale for sale in sales if sale[1] in connected]
    design_matrix = np.zeros((len(connected_sales), len(columns)))
    for row, (group, month, _) in enumerate(connected_sales):
        design_matrix[row, [columns[group], columns[month]]] = 1
    effects = np.linalg.lstsq(
        design_matrix, [y for *_, y in connected_sales], rcond=1e-10
    )[0]
    base_effect = effects[columns[base_month]]
    index = {
        node: 100 * np.exp(effects[i] - base_effect) for node, i in columns.items()
    }
    return {month: index.get(month) for _, month, _ in sales}
