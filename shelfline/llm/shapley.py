"""Compute Shapley values as the exact solution of a constrained least-squares problem (Charnes et al., 1988).

A coalition is a bitmask over the players. The Shapley values are the attributions whose sums best fit the values of all
coalitions, weighted by the Shapley kernel, under the constraint that they sum to the value of the grand coalition.
"""

from fractions import Fraction
from math import comb

Matrix = list[list[Fraction]]


def _solve_linear_system(augmented_matrix: Matrix) -> Matrix:
    """Solve a nonsingular square system with any number of right-hand sides by Gauss-Jordan elimination."""
    rows, size = list(augmented_matrix), len(augmented_matrix)
    for col in range(size):
        pivot_idx = next(i for i in range(col, size) if rows[i][col])
        rows[col], rows[pivot_idx] = rows[pivot_idx], rows[col]
        pivot_row = [value / rows[col][col] for value in rows[col]]
        rows = [
            [
                value - row[col] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[col] = pivot_row
    return [row[size:] for row in rows]


def shapley_coefficients(num_players: int) -> Matrix:
    """Return the coefficient of each coalition's value in each player's Shapley value. The empty coalition has value 0.

    The normal equations are augmented with the constraint and its Lagrange multiplier. Their matrix does not depend on
    the coalition values, so they are solved once, in exact rational arithmetic, with one right-hand side per coalition.
    """
    grand_coalition = 2**num_players - 1
    num_unknowns = num_players + 1
    equations = [
        [Fraction(0)] * (num_unknowns + grand_coalition + 1)
        for _ in range(num_unknowns)
    ]
    for coalition in range(1, grand_coalition):
        members = [player for player in range(num_players) if coalition >> player & 1]
        weight = Fraction(
            num_players - 1,
            comb(num_players, len(members))
            * len(members)
            * (num_players - len(members)),
        )
        for player in members:
            equations[player][num_unknowns + coalition] = weight
            for other_player in members:
                equations[player][other_player] += weight
    for player in range(num_players):
        equations[player][num_players] = equations[num_players][player] = Fraction(1)
    equations[num_players][num_unknowns + grand_coalition] = Fraction(1)
    return _solve_linear_system(equations)[:num_players]
