"""Exact integer matrix multiplication using Strassen's algorithm, from "Gaussian Elimination is not Optimal" (1969)."""

import numpy as np


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = 16
) -> np.ndarray:
    """Compute ``left @ right.T`` for two int64 matrices with the same number of columns.

    All three dimensions are zero-padded, then halved until the smallest is at most ``leaf_size``. The algorithm only
    adds, subtracts and multiplies, so intermediate overflow is harmless as long as the result fits in 64 bits.
    """
    depth = max(-(-min(*left.shape, len(right)) // leaf_size) - 1, 0).bit_length()
    padded = (
        np.pad(matrix, [(0, -size % 2**depth) for size in matrix.shape])
        for matrix in (left, right)
    )
    return _strassen_multiply(*padded, depth)[: len(left), : len(right)]


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )


def _strassen_multiply(left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    """Multiply using seven quadrant products instead of eight. The ``b`` quadrants are indexed as in ``right.T``."""
    if not depth:
        return left @ right.T
    (a11, a12, a21, a22), (b11, b21, b12, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = _strassen_multiply(a11 + a22, b11 + b22, depth - 1)
    m2 = _strassen_multiply(a21 + a22, b11, depth - 1)
    m3 = _strassen_multiply(a11, b12 - b22, depth - 1)
    m4 = _strassen_multiply(a22, b21 - b11, depth - 1)
    m5 = _strassen_multiply(a11 + a12, b22, depth - 1)
    m6 = _strassen_multiply(a21 - a11, b11 + b12, depth - 1)
    m7 = _strassen_multiply(a12 - a22, b21 + b22, depth - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
