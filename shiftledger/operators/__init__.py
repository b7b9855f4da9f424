"""DataFrame transformations for loading and recalculation.

Operators do not modify tables. `shiftledger.plans` composes them into jobs that do.
"""
