"""Brute-force reference implementations, without Spark, for results that cannot be expressed in SQL."""

import csv
import io
from decimal import Decimal, InvalidOperation
from typing import NamedTuple

import numpy as np

from tillsight.functions.csv_text import MISSING_MARKERS
from tillsight.schema import ESSENTIAL_COLUMNS, LINE_HEADERS, LINE_LAYOUT


class ParsedExport(NamedTuple):
    encoding: str
    header: list[str]
    records: list[list[str]]

    @property
    def absent(self) -> list[str]:
        return [
            LINE_HEADERS[name]
            for name in ESSENTIAL_COLUMNS
            if LINE_HEADERS[name] not in self.header
        ]

    def padded(self) -> list[dict[str, str]]:
        """Return records as dicts keyed by header name, padding short records and dropping those with extra fields."""
        valid_records = (
            record for record in self.records if len(record) <= len(self.header)
        )
        return [
            dict(zip(self.header, record + [""] * len(self.header)))
            for record in valid_records
        ]

    def lines(self) -> list[tuple]:
        records = [] if self.absent else self.padded()
        return [
            tuple(
                _cast_field(record.get(header, ""), dtype)
                for _, dtype, header in LINE_LAYOUT
            )
            for record in records
        ]


def read_export(content: bytes) -> ParsedExport:
    try:
        encoding, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return ParsedExport(encoding, [name.strip() for name in header], records)


def infer_column_type(fields: list[str]) -> str:
    if all(
        field.strip(" ").lstrip("+-").isdigit() and -(2**63) <= int(field) < 2**63
        for field in fields
    ):
        return "long"
    return (
        "double"
        if all(
            field in MISSING_MARKERS or _parse_number(field) is not None
            for field in fields
        )
        else "string"
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - others[None, :, :]) ** 2).sum(axis=2)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the silhouette score of each point."""
    distances = np.sqrt(squared_distances(points, points))
    scores = np.zeros(len(points))
    masks = {label: labels == label for label in set(labels)}
    for index, label in enumerate(labels):
        if masks[label].sum() > 1:
            a = distances[index, masks[label]].sum() / (masks[label].sum() - 1)
            b = min(
                distances[index, masks[other]].mean()
                for other in masks
                if other != label
            )
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0.0
    return scores


def mean_silhouette_scores(
    points: np.ndarray, clusterings: list[np.ndarray]
) -> list[float]:
    """Return the mean silhouette score of each array of numeric labels, batching distances to limit memory use."""
    masks = [labels[:, None] == np.unique(labels) for labels in clusterings]
    squared_norms = (points**2).sum(axis=1)
    membership = np.hstack(masks).astype(float)
    batches = np.array_split(np.arange(len(points)), 50)
    distances = (
        np.sqrt(
            np.abs(
                squared_norms[batch, None]
                - 2 * points[batch] @ points.T
                + squared_norms
            )
        )
        for batch in batches
    )
    distance_sums = np.vstack([batch @ membership for batch in distances])
    means = []
    for mask in masks:
        sizes, totals, distance_sums = mask.sum(axis=0), *np.hsplit(
            distance_sums, [mask.shape[1]]
        )
        a = totals[mask] / np.maximum(mask @ sizes - 1, 1)
        b = np.where(mask, np.inf, totals / sizes).min(axis=1)
        means.append(np.mean((b - a) / np.maximum(a, b) * (mask @ sizes > 1)))
    return means


def settle(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means to convergence and return the cluster labels and centroids."""
    centroids, labels = centroids.copy(), None
    while not np.array_equal(
        labels, labels := squared_distances(points, centroids).argmin(axis=1)
    ):
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels, centroids


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over ``n_init`` k-means++ initializations."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        inertias.append(
            squared_distances(points, settle(points, centroids)[1]).min(axis=1).sum()
        )
    return min(inertias)


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def _parse_number(field: str) -> Decimal | None:
    try:
        number = Decimal(field)
    except InvalidOperation:
        return None
    return number if number.is_finite() else None


def _cast_field(field: str, dtype: str) -> str | int | float | None:
    if dtype == "string":
        return None if field in MISSING_MARKERS else field
    number = _parse_number(field)
    if number is None or (dtype == "bigint" and number % 1):
        return None
    return int(number) if dtype == "bigint" else float(number)
