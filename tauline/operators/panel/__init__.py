"""Operators on a panel of units observed over a fixed range of periods.

The panel has two formats. *Cells* is the long input format, with one row per unit and period.
*Units* has one row per valid unit, with its time series in the arrays ``outcomes`` and
``event_times``. Treatment is never reversed, so ``n_untreated`` fully determines a unit's mask.
"""
