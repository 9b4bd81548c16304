"""Sparse matrices in compressed rows, with the row-by-row product of Gustavson."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Csr:
    """Row ``i`` has the entries ``start[i]`` to ``start[i + 1]`` of ``column`` and ``value``.

    Rows and columns are numbered with 32 bits.
    """

    start: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int

    @classmethod
    def incidence(cls, sizes: np.ndarray) -> Csr:
        """Ones where row ``i`` covers the next ``sizes[i]`` columns."""
        start = np.concatenate(([0], np.cumsum(sizes)))
        total = int(start[-1])
        return cls(start, np.arange(total, dtype=np.int32), np.ones(total, np.int32), total)

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.start) - 1, dtype=np.int32), np.diff(self.start))

    def transpose(self) -> Csr:
        ascending = (self.column[1:] >= self.column[:-1]).all()
        order = slice(None) if ascending else np.argsort(self.column, kind="stable")
        start = np.concatenate(([0], np.cumsum(np.bincount(self.column, minlength=self.width))))
        return Csr(start, self.rows()[order], self.value[order], len(self.start) - 1)

    def __matmul__(self, other: Csr) -> Csr:
        """Each entry of a row adds the row of ``other`` that it names, scaled, to the result."""
        first = other.start[self.column]
        sizes = other.start[self.column + 1] - first
        shift = first - np.cumsum(sizes) + sizes
        at = np.repeat(shift, sizes) + np.arange(int(sizes.sum()))
        cell = np.repeat(self.rows() * np.int64(other.width), sizes) + other.column[at]
        value = np.repeat(self.value, sizes) * other.value[at]
        if (cell[1:] < cell[:-1]).any():
            order = np.argsort(cell, kind="stable")
            cell, value = cell[order], value[order]
        new = np.flatnonzero(np.concatenate((np.ones(min(len(cell), 1), bool), cell[1:] != cell[:-1])))
        row, column = np.divmod(cell[new], max(other.width, 1))
        start = np.searchsorted(row, np.arange(len(self.start)))
        total = np.add.reduceat(value, new) if len(new) else value
        return Csr(start, column, total, other.width)
